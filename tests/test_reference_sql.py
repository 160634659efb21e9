"""Every job that has reference SQL returns exactly what the SQL states."""

import pytest

from compare import compare
from barwatch.plans import (
    analytics,
    analytics_sql,
    checks,
    checks_sql,
    detectors,
    detectors_sql,
    ingestion,
    ingestion_sql,
    streams,
    streams_sql,
)


def _pairs(jobs, sql_module):
    out = []
    for name in dir(sql_module):
        if name.endswith("_SQL") and not name.startswith("_"):
            job = name[: -len("_SQL")].lower()
            if hasattr(jobs, job):
                out.append(pytest.param(getattr(jobs, job), getattr(sql_module, name), id=job))
    return out


CASES = (
    _pairs(analytics, analytics_sql)
    + _pairs(checks, checks_sql)
    + _pairs(ingestion, ingestion_sql)
    + _pairs(detectors, detectors_sql)
    + _pairs(streams, streams_sql)
)


@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_reference_sql(spark, root, con, job, sql):
    compare(job(spark, root), con, sql)
