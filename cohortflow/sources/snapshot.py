"""As-of snapshots: the landed rows of every month up to a cutoff.

A snapshot takes months whole and compares month names as text, which for
``YYYYMM`` is calendar order.  The cutoff filter is a plain predicate on
``month``, so Spark prunes month partitions of landed tables and pushes the
filter into Parquet scans of the drop tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.months import require_calendar_month


class SnapshotError(ValueError):
    """A cutoff is invalid or selects nothing."""


def select_as_of(landed: DataFrame, cutoff: str) -> DataFrame:
    """Landed rows whose month is at most ``cutoff``."""
    cutoff = require_calendar_month(cutoff, "cutoff")
    return landed.where(F.col("month") <= F.lit(cutoff))


def _months(landed: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [df.select("month").distinct() for df in landed.values()],
    ).distinct()


def latest_cutoff(landed: dict[str, DataFrame]) -> str:
    """The greatest landed month over the given tables; an error if none."""
    row = _months(landed).agg(F.max("month").alias("m")).collect()[0]
    if row["m"] is None:
        raise SnapshotError("no landed month exists")
    return row["m"]


def resolve_cutoff(landed: dict[str, DataFrame], cutoff: str | None) -> str:
    """Validate ``cutoff`` (default: the latest month) and check it selects rows."""
    if cutoff is None:
        return latest_cutoff(landed)
    cutoff = require_calendar_month(cutoff, "cutoff")
    if all(select_as_of(df, cutoff).select("month").isEmpty() for df in landed.values()):
        raise SnapshotError(f"cutoff {cutoff} selects no landed month")
    return cutoff


def landed_month_list(landed: dict[str, DataFrame]) -> list[str]:
    """Sorted landed months across the given tables (a bounded, small list)."""
    return sorted(r["month"] for r in _months(landed).collect())


def snapshot_counts(landed: dict[str, DataFrame], cutoff: str) -> DataFrame:
    """Rows per (table_name, month) of snapshot ``cutoff``."""
    parts = [
        select_as_of(df, cutoff)
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit(name).alias("table_name"), "month", F.lit(cutoff).alias("as_of"), "rows"
        )
        for name, df in landed.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def latest_snapshot_sizes(landed: dict[str, DataFrame]) -> DataFrame:
    """Per table: the default cutoff, its landed months and rows."""
    cutoff = latest_cutoff(landed)
    parts = [
        select_as_of(df, cutoff).agg(
            F.count_distinct("month").alias("months"), F.count(F.lit(1)).alias("rows")
        ).select(F.lit(name).alias("table_name"), F.lit(cutoff).alias("as_of"), "months", "rows")
        for name, df in landed.items()
    ]
    return reduce(DataFrame.unionByName, parts)
