"""Reconcile the stored bar table with the vendor's end-of-day refetch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwatch.functions.exprs import integrity_failed, is_finite
from barwatch.operators.bars import folded_bars
from barwatch.schemas import BAR_KEY, BAR_VALUES

# Compared columns in reporting order, and which are compared with a tolerance.
COMPARED = ["open", "close", "high", "low", "number_transactions", "volume", "volume_weighted_avg"]
DOUBLES = {"open", "close", "high", "low", "volume_weighted_avg"}
RELATIVE_TOLERANCE = 1e-9


def agree(a: Column, b: Column, tolerant: bool) -> Column:
    """Both NULL, or both present and equal (doubles within a relative tolerance)."""
    both_null = a.isNull() & b.isNull()
    if tolerant:
        near = F.abs(a - b) <= F.lit(RELATIVE_TOLERANCE) * F.greatest(F.abs(a), F.abs(b))
        equal = (a == b) | (is_finite(a) & is_finite(b) & near)
    else:
        equal = a == b
    return both_null | (a.isNotNull() & b.isNotNull() & F.coalesce(equal, F.lit(False)))


def reconcile(vendor_bars: DataFrame, table: DataFrame) -> DataFrame:
    """Keys that do not fully agree between vendor and table, with a status.

    One full outer join on (ticker, time_stamp); the table side is first folded
    to one row per key with a flag for keys holding differing rows.
    """
    table_side = folded_bars(table).select(*BAR_KEY, (~F.col("agrees")).alias("_conflict"), F.struct(*BAR_VALUES).alias("t"), F.lit(True).alias("_in_t"))
    vendor_side = vendor_bars.select(*BAR_KEY, F.struct(*BAR_VALUES).alias("v"), F.lit(True).alias("_in_v"))
    j = vendor_side.join(table_side, BAR_KEY, "full_outer")
    diffs = F.filter(
        F.array(*[F.when(~agree(F.col(f"v.{c}"), F.col(f"t.{c}"), c in DOUBLES), F.lit(c)) for c in COMPARED]),
        lambda x: x.isNotNull(),
    )
    status = (
        F.when(F.coalesce(F.col("_conflict"), F.lit(False)), F.lit("table_conflict"))
        .when(F.col("_in_t").isNull(), F.lit("vendor_only"))
        .when(F.col("_in_v").isNull(), F.lit("table_only"))
        .when(F.size(diffs) > 0, F.lit("mismatch"))
    )
    out = j.select(*BAR_KEY, status.alias("status"), diffs.alias("_diffs")).filter(F.col("status").isNotNull())
    empty = F.array().cast("array<string>")
    return out.select(
        *BAR_KEY, "status", F.when(F.col("status") == "mismatch", F.col("_diffs")).otherwise(empty).alias("diff_columns")
    )


def is_good() -> Column:
    """Whether a bar has finite prices and a volume and breaks no integrity test."""
    complete = F.col("volume").isNotNull()
    for price in ("open", "high", "low", "close"):
        complete = complete & F.coalesce(is_finite(price), F.lit(False))
    return complete & ~integrity_failed()


def repaired_bars(table: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """One row per key of either side with the bar to store, and ``action`` for what was done.

    A good bar of the table stays ('kept'), even where the vendor's values differ. Where its rows disagree or its bar
    is bad, the vendor's good bar takes its place ('replaced'); keys that it lacks are filled in ('added'). Keys
    without a good bar on either side have a null action and no values. Repairing the result again changes nothing.
    """
    stored = folded_bars(table).select(*BAR_KEY, F.when(F.col("agrees") & is_good(), F.struct(*BAR_VALUES)).alias("t"), F.lit(True).alias("_in_t"))
    fetched = vendor_bars.select(*BAR_KEY, F.when(is_good(), F.struct(*BAR_VALUES)).alias("v"))
    action = (
        F.when(F.col("t").isNotNull(), F.lit("kept"))
        .when(F.col("v").isNotNull() & F.col("_in_t"), F.lit("replaced"))
        .when(F.col("v").isNotNull(), F.lit("added"))
    )
    chosen = F.coalesce("t", "v")
    both = stored.join(fetched, BAR_KEY, "full_outer")
    return both.select(*BAR_KEY, *[chosen[c].alias(c) for c in BAR_VALUES], action.alias("action"))
