"""Landing monthly drops into month-partitioned raw tables.

Rules:

* Only calendar-month folders land; rows in folders such as ``v1``, ``20261``
  or ``202613`` never do.
* Delivery 0 creates a month; a later delivery appends to it.  In a month that
  received an append, tables with a row id (patients, encounters) keep one row
  per id: the first in file order ``(delivery, feed, line_no)``; null ids form
  one key.  Months without an append, and tables without a row id, keep every
  row.

Only the append months are shuffled: the other months pass straight through,
so landing costs one scan plus a shuffle of the (few) appended months.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.months import MONTH_PATTERN, is_calendar_month
from cohortflow.sources.tables import FILE_ORDER, PROVENANCE, TableSpec, hadoop_path

def _is_month(value: str) -> bool:
    return re.match(MONTH_PATTERN, value) is not None


class LandingError(RuntimeError):
    """A landing request conflicts with what is already landed."""


def valid_month_rows(df: DataFrame) -> DataFrame:
    return df.where(is_calendar_month(F.col("month")))


def invalid_month_rows(df: DataFrame) -> DataFrame:
    return df.where(~is_calendar_month(F.col("month")))


def append_months(df: DataFrame) -> list[str]:
    """Valid months of ``df`` that received a delivery above 0 (sorted)."""
    rows = (
        valid_month_rows(df)
        .where(F.col("delivery") > 0)
        .select("month")
        .distinct()
        .collect()
    )
    return sorted(r["month"] for r in rows)


def _first_per_key(rows: DataFrame, key: str) -> DataFrame:
    order = [F.col(c).asc_nulls_first() for c in FILE_ORDER]
    w = Window.partitionBy("month", key).orderBy(*order)
    return rows.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def landed_rows(df: DataFrame, spec: TableSpec, appended: list[str] | None = None) -> DataFrame:
    """The rows of ``df`` that landing keeps, with every column unchanged."""
    valid = valid_month_rows(df)
    if spec.key is None:
        return valid
    appended = append_months(df) if appended is None else appended
    if not appended:
        return valid
    months = F.col("month").isin(appended)
    untouched = valid.where(~months)
    deduped = _first_per_key(valid.where(months), spec.key)
    return untouched.unionByName(deduped)


def append_discards(df: DataFrame, spec: TableSpec, appended: list[str] | None = None) -> DataFrame:
    """Raw rows landing does not keep, with the reason and the kept row.

    ``reason`` is ``invalid_month`` or ``duplicate_id``; duplicates name the
    landed row of the same month and id in ``kept_*``.
    """
    id_col = F.col(spec.key) if spec.key else F.lit(None).cast("string")
    base_cols = [
        F.lit(spec.name).alias("table_name"), "month", "delivery", "feed", "line_no",
        id_col.alias("Id"),
    ]
    invalid = invalid_month_rows(df).select(
        *base_cols,
        F.lit("invalid_month").alias("reason"),
        F.lit(None).cast("int").alias("kept_delivery"),
        F.lit(None).cast("string").alias("kept_feed"),
        F.lit(None).cast("long").alias("kept_line_no"),
    )
    if spec.key is None:
        return invalid
    appended = append_months(df) if appended is None else appended
    if not appended:
        return invalid
    rows = valid_month_rows(df).where(F.col("month").isin(appended)).select(*base_cols)
    # The kept row per (month, id) is the least file position: an aggregate
    # whose partial (map-side) step collapses hot keys before the shuffle.
    kept = rows.groupBy("month", "Id").agg(
        F.min(F.struct(*FILE_ORDER)).alias("kept")
    )
    joined = rows.join(
        kept,
        (rows["month"] == kept["month"]) & rows["Id"].eqNullSafe(kept["Id"]),
        "inner",
    ).select(rows["*"], kept["kept"])
    dupes = joined.where(
        F.struct(*[rows[c] for c in FILE_ORDER]) != F.col("kept")
    ).select(
        "table_name", "month", "delivery", "feed", "line_no", "Id",
        F.lit("duplicate_id").alias("reason"),
        F.col("kept.delivery").alias("kept_delivery"),
        F.col("kept.feed").alias("kept_feed"),
        F.col("kept.line_no").alias("kept_line_no"),
    )
    return invalid.unionByName(dupes)


def month_report(landed: dict[str, DataFrame], specs: dict[str, TableSpec], missing: bool = False) -> DataFrame:
    """One row per (table_name, month): rows, distinct non-null ids, deliveries.

    With ``missing`` also the null cells, provenance left out.
    """
    parts = []
    for name, df in landed.items():
        spec = specs[name]
        distinct_ids = (
            F.count_distinct(spec.key) if spec.key else F.lit(None).cast("long")
        )
        columns = ["rows", "distinct_ids", "deliveries"]
        counts = [F.count(F.lit(1)), distinct_ids, F.count_distinct("delivery")]
        if missing:
            cells = [F.col(c).isNull().cast("long") for c in df.columns if c not in PROVENANCE]
            columns.append("missing_cells")
            counts.append(F.sum(reduce(Column.__add__, cells, F.lit(0))))
        parts.append(
            df.groupBy("month").agg(*[n.alias(c) for n, c in zip(counts, columns)])
            .select(F.lit(name).alias("table_name"), "month", *columns)
        )
    return reduce(DataFrame.unionByName, parts)


def _landed_months(spark: SparkSession, path: str) -> set[str]:
    """Month partitions already present under ``path``."""
    folder, fs = hadoop_path(spark, path)
    if not fs.exists(folder):
        return set()
    found = set()
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("month="):
            found.add(name[len("month="):])
    return found


def _refuse_changed_rows(rows: DataFrame, current: DataFrame, spec: TableSpec) -> None:
    """Fail when a row differs from the landed row at its place; a column that one side lacks is null there."""
    place = ["month", *FILE_ORDER]
    values = [c for c in dict.fromkeys([*current.columns, *rows.columns]) if c not in place]
    side = lambda df, name, c: F.col(f"{name}.`{c}`") if c in df.columns else F.lit(None)
    same = [side(rows, "new", c).eqNullSafe(side(current, "old", c)) for c in values]
    at_place = [F.col(f"new.{c}") == F.col(f"old.{c}") for c in place]
    changed = (
        rows.alias("new").join(current.alias("old"), reduce(Column.__and__, at_place))
        .where(~reduce(Column.__and__, same, F.lit(True)))
        .select(*[f"new.{c}" for c in place]).first()
    )
    if changed is not None:
        raise LandingError(
            f"{spec.name}: another row has landed at {changed.asDict()}; a different drop needs its own delivery number"
        )


def land_table(
    spark: SparkSession,
    rows: DataFrame,
    spec: TableSpec,
    path: str,
    overwrite: bool = False,
    append: bool = False,
    discards: str | None = None,
) -> list[str]:
    """Write delivered ``rows`` into the month-partitioned table at ``path``.

    An existing month is refused unless ``overwrite`` (replace it) or
    ``append`` (merge with it under the append rule) is given; the two exclude
    each other.  An append skips rows that have landed already at the same place
    in the drops, so repeating it changes nothing, and fails when the row landed
    there is a different one.  It keeps every column that either side has.  Only
    the months present in ``rows`` are replaced, through dynamic partition
    overwrite, so an interrupted run leaves the landed months as they were.
    Rows that the append rule leaves out are recorded at ``discards``, see
    :func:`record_discards`.  Returns the months written.
    """
    if overwrite and append:
        raise LandingError("overwrite and append exclude each other")
    # One pass gives every delivered month folder and whether it got an
    # append: one row per folder, a small and bounded result.
    folders = rows.groupBy("month").agg(F.max("delivery").alias("last")).collect()
    bad = sorted(str(r["month"]) for r in folders if r["month"] is None or not _is_month(r["month"]))
    if bad:
        raise LandingError(f"invalid month folders: {bad[:20]}")
    months = sorted(r["month"] for r in folders)
    appended = sorted(r["month"] for r in folders if r["last"] is not None and r["last"] > 0)
    existing = _landed_months(spark, path) & set(months)
    if existing and not (overwrite or append):
        raise LandingError(f"{spec.name}: months already landed: {sorted(existing)}")
    to_write, candidates = rows, rows
    if append and existing:
        # Merge with the landed rows, then cut the lineage so the target can be
        # overwritten while the merged result no longer reads from it.
        current = (
            spark.read.option("mergeSchema", True).parquet(path)
            .withColumn("month", F.col("month").cast("string"))
            .where(F.col("month").isin(sorted(existing)))
        )
        _refuse_changed_rows(rows, current, spec)
        place = ["month", *FILE_ORDER]
        new = rows.join(current.select(place), place, "left_anti").select(*rows.columns)
        merged = current.unionByName(new, allowMissingColumns=True)
        if spec.key is not None:
            gained = {r["month"] for r in new.select("month").distinct().collect()} & existing
            appended = sorted(set(appended) | gained)
            candidates = merged
            merged = landed_rows(merged, spec, appended)
        to_write = merged.checkpoint(eager=True)
    elif spec.key is not None:
        to_write = landed_rows(rows, spec, appended)
    if discards is not None and spec.key is not None:
        # Before the write, which replaces rows that the candidates are read from.
        record_discards(spark, append_discards(candidates, spec, appended), discards)
    (
        to_write.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )
    return months


def record_discards(spark: SparkSession, found: DataFrame, path: str) -> None:
    """Add rows that landing leaves out, with the reason, to the record at ``path``.

    What earlier runs recorded stays; a place in the drops is recorded once.
    """
    folder, fs = hadoop_path(spark, path)
    if fs.exists(folder):
        place = ["month", *FILE_ORDER]
        known = spark.read.schema(found.schema).parquet(path).select(F.struct(*place).alias("_place"))
        found = found.join(known, F.struct(*place) == F.col("_place"), "left_anti")
    found.write.mode("append").parquet(path)


def read_landed(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a landed table back with its own schema (``month`` stays text)."""
    return spark.read.schema(schema).parquet(path)
