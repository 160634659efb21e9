"""The stored bar table: Parquet partitioned by UTC date, registered in the catalog.

Parquet files support neither DELETE nor MERGE, so keyed writes rewrite whole
date partitions:

* ``upsert`` merges a batch into only the dates it touches. The merged rows of
  those dates are staged first, then swapped in with a dynamic
  ``INSERT OVERWRITE``, so a failure before the swap leaves the table as it was.
* ``purge`` overwrites wholly expired dates with nothing and drops them, and
  rewrites the one boundary date, again through a staged copy.

One writer at a time is assumed, as for the hourly schedule.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.functions.exprs import hours_before, utc_date
from barwatch.schemas import BAR_COLUMNS, BAR_KEY

PARTITION = "bar_date"
FILES_PER_DATE = 8

# Winner order within a key: newest fetch, then the payload, NULL lowest.
TIE_BREAK = ["volume", "number_transactions", "close", "open", "high", "low", "volume_weighted_avg"]


def spread(date: str) -> list[Column]:
    """Partitioning that gives each date a few files, so that no single task writes all tickers of a day."""
    return [F.col(date), F.pmod(F.xxhash64("ticker"), F.lit(FILES_PER_DATE))]


def newest_per_key(rows: DataFrame, keep_fetch: bool = False) -> DataFrame:
    """One row per key: the newest ``fetch_time`` (NULL oldest), ties by ``TIE_BREAK``.

    A max over a struct is a plain hash aggregate with map-side partial
    aggregation, so repeated keys are combined before the shuffle. With
    ``keep_fetch`` the winner keeps its ``fetch_time`` column.
    """
    rank = F.struct(F.col("fetch_time").alias("_f"), *[F.col(c).alias(f"_r{i}") for i, c in enumerate(TIE_BREAK)])
    columns = BAR_COLUMNS + (["fetch_time"] if keep_fetch else [])
    best = F.max(F.struct(rank.alias("rank"), F.struct(*columns).alias("row"))).alias("best")
    return rows.groupBy(*BAR_KEY).agg(best).select("best.row.*")


class BarTable:
    """A date-partitioned bar table at ``location``, known to the session as ``name``.

    With ``track_fetch`` the table also stores each row's ``fetch_time``, so a
    later upsert compares against the stored row's real fetch time; without it
    stored rows count as older than any incoming message.
    """

    def __init__(self, spark: SparkSession, name: str, location: str, track_fetch: bool = False):
        self.spark = spark
        self.name = name
        self.location = location.rstrip("/")
        self.track_fetch = track_fetch
        self.columns = BAR_COLUMNS + (["fetch_time"] if track_fetch else [])

    # ---- lifecycle --------------------------------------------------------

    @classmethod
    def create(
        cls, spark: SparkSession, location: str, rows: DataFrame, name: str | None = None, track_fetch: bool = False
    ) -> "BarTable":
        """Write ``rows`` as a new table at ``location`` and register it."""
        name = name or f"bars_{uuid.uuid4().hex[:12]}"
        columns = BAR_COLUMNS + (["fetch_time"] if track_fetch else [])
        (
            rows.select(*columns, utc_date("time_stamp").alias(PARTITION))
            .repartition(*spread(PARTITION))
            .write.mode("errorifexists")
            .partitionBy(PARTITION)
            .parquet(location)
        )
        table = cls(spark, name, location, track_fetch)
        table.register()
        return table

    def register(self) -> None:
        cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.spark.read.parquet(self.location).schema)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({cols}) USING parquet "
            f"PARTITIONED BY ({PARTITION}) LOCATION '{self.location}'"
        )
        self.spark.sql(f"MSCK REPAIR TABLE {self.name}")

    def read(self) -> DataFrame:
        """All rows with the ``bar_date`` partition column."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def bars(self) -> DataFrame:
        return self.read().select(*BAR_COLUMNS)

    def scan_from(self, lower: str) -> DataFrame:
        """Rows with time_stamp >= lower; the date filter prunes partitions."""
        lo = hours_before(lower, 0)
        return self.read().filter((F.col(PARTITION) >= F.to_date(lo)) & (F.col("time_stamp") >= lo))

    def dates(self) -> list:
        """Partition dates present: one small row per date, not per bar."""
        return [r[0] for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()]

    # ---- writes -----------------------------------------------------------

    def _stage(self, rows: DataFrame, purpose: str) -> DataFrame:
        stage = f"{self.location}/_staging/{purpose}-{uuid.uuid4().hex}"
        rows = rows.select(*self.columns, PARTITION)
        rows.write.partitionBy(PARTITION).parquet(stage)
        return self.spark.read.schema(rows.schema).parquet(stage)  # no files to infer it from if there are no rows

    def _overwrite_dates(self, staged: DataFrame) -> None:
        view = f"staged_{uuid.uuid4().hex[:12]}"
        staged.createOrReplaceTempView(view)
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        cols = ", ".join(self.columns + [PARTITION])
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION ({PARTITION}) SELECT {cols} FROM {view}")
        self.spark.catalog.dropTempView(view)
        self.spark.catalog.refreshTable(self.name)

    def upsert(self, batch: DataFrame) -> int:
        """Merge loadable messages (bar columns + fetch_time) so each key keeps one row.

        Untracked table rows count as older than any batch row; a batch row
        without a fetch_time counts as old as them. With ``track_fetch`` the
        merge is order-free: merging the same batch again, or batches in another
        order, gives the same table. Returns the rows in touched dates.
        """
        batch = batch.select(*BAR_COLUMNS, "fetch_time").withColumn(PARTITION, utc_date("time_stamp"))
        touched = batch.select(PARTITION).distinct()
        current = self.read().join(touched, PARTITION, "left_semi")
        stored_fetch = F.col("fetch_time") if self.track_fetch else F.lit(None).cast("timestamp").alias("fetch_time")
        merged = newest_per_key(
            current.select(*BAR_COLUMNS, stored_fetch).unionByName(batch.select(*BAR_COLUMNS, "fetch_time")),
            keep_fetch=self.track_fetch,
        ).withColumn(PARTITION, utc_date("time_stamp"))
        staged = self._stage(merged, "upsert")
        self._overwrite_dates(staged)
        return staged.count()

    def purge(self, as_of: str, days: int = 7) -> tuple[int, int]:
        """Delete rows with time_stamp < as_of - days; returns (deleted, remaining)."""
        cutoff = hours_before(as_of, days * 24)
        deleted = self.read().filter(F.col("time_stamp") < cutoff).count()
        cutoff_date = self.spark.range(1).select(F.to_date(cutoff)).first()[0].isoformat()
        for part in self.dates():
            day = part.split("=", 1)[1]
            if day < cutoff_date:
                self._drop_date(day)
        boundary = self.read().filter(F.col(PARTITION) == F.lit(cutoff_date).cast("date"))
        if not boundary.filter(F.col("time_stamp") < cutoff).isEmpty():
            staged = self._stage(boundary.filter(F.col("time_stamp") >= cutoff), "purge")
            if staged.isEmpty():
                self._drop_date(cutoff_date)
            else:
                self._overwrite_dates(staged)
        return deleted, self.read().count()

    def _drop_date(self, day: str) -> None:
        """Overwrite a date with nothing and forget it: dropping it alone would leave its files, as the table is external."""
        nothing = f"SELECT {', '.join(['NULL'] * len(self.columns))} WHERE false"
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION ({PARTITION} = '{day}') {nothing}")
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({PARTITION} = '{day}')")


ANOMALY_KEY = ["ticker", "time_stamp", "anomaly_type"]
ANOMALY_COLUMNS = ANOMALY_KEY + ["metric", "threshold", "confidence"]
ANOMALY_PARTITION = "anomaly_date"
ANOMALY_SCHEMA = "ticker string, time_stamp timestamp, anomaly_type string, metric double, threshold double, confidence double"


class AnomalyTable:
    """Stored anomaly rows, Parquet partitioned by the UTC date of the bar.

    ``replace`` is keyed by bar: every stored row of a re-scored bar is dropped
    and the bar's new rows are added, so a bar that no longer fires loses its
    old rows and a rerun over the same bars leaves the same table. Each re-scored
    date also gets one row of NULLs, which readers skip: a dynamic overwrite only
    clears dates that have a new row.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.location)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(path)

    def read(self) -> DataFrame:
        if not self._exists():
            return self.spark.createDataFrame([], ANOMALY_SCHEMA)
        return self._stored(self.location).select(*ANOMALY_COLUMNS)

    def _stored(self, path: str) -> DataFrame:
        rows = self.spark.read.schema(f"{ANOMALY_SCHEMA}, {ANOMALY_PARTITION} date").parquet(path)
        return rows.filter(F.col("anomaly_type").isNotNull())

    def replace(self, scored_bars: DataFrame, rows: DataFrame) -> None:
        """Swap in ``rows`` for every bar in ``scored_bars`` (ticker, time_stamp)."""
        scored = scored_bars.select(*BAR_KEY).distinct().withColumn(ANOMALY_PARTITION, utc_date("time_stamp"))
        new_rows = rows.select(*ANOMALY_COLUMNS).withColumn(ANOMALY_PARTITION, utc_date("time_stamp"))
        touched = scored.select(ANOMALY_PARTITION).unionByName(new_rows.select(ANOMALY_PARTITION)).distinct()
        if self._exists():
            current = self._stored(self.location)
            kept = (
                current.join(touched, ANOMALY_PARTITION, "left_semi")
                .join(scored, BAR_KEY + [ANOMALY_PARTITION], "left_anti")
                .select(*ANOMALY_COLUMNS, ANOMALY_PARTITION)
            )
            merged = kept.unionByName(new_rows)
        else:
            merged = new_rows
        stage = f"{self.location}_staging/{uuid.uuid4().hex}"
        merged = merged.unionByName(touched, allowMissingColumns=True)
        merged.repartition(*spread(ANOMALY_PARTITION)).write.partitionBy(ANOMALY_PARTITION).parquet(stage)
        staged = self.spark.read.schema(merged.schema).parquet(stage)
        (
            staged.select(*ANOMALY_COLUMNS, ANOMALY_PARTITION)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(ANOMALY_PARTITION)
            .parquet(self.location)
        )
