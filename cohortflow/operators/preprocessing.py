"""Model inputs: feature selection, the exact stratified split, fitted statistics.

Statistics are fitted on the training rows only and frozen into plain values
(a handful per feature), which then become SQL expressions: the design matrix
is a projection, so it runs inside whole-stage code generation and scores a
stream exactly as it scores a table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.ordered import exact_medians, running_totals, value_range

CATEGORICAL = ("GENDER", "RACE", "ETHNICITY", "MARITAL", "STATE")
NUMERIC = (
    "age_years", "HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE", "INCOME",
    "encounter_count", "avg_enc_duration_days", "active_span_days", "condition_count",
)
TARGET = "readmit_30d"


class ModelInputError(ValueError):
    """The model input lacks the target, all features, or enough rows."""


def select_model_features(df: DataFrame, target: str = TARGET, keep: tuple[str, ...] = ()) -> DataFrame:
    """The categorical and numeric features present, plus the integer target."""
    if target not in df.columns:
        raise ModelInputError(f"target column {target!r} is missing")
    cats = [c for c in CATEGORICAL if c in df.columns]
    nums = [c for c in NUMERIC if c in df.columns]
    if not cats and not nums:
        raise ModelInputError("no model feature is present")
    return df.select(*cats, *nums, F.col(target).cast("int").alias(target), *keep)


def test_quotas(class_counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per class: ``ceil(test_size * n)`` shared by largest remainder.

    With exactly two classes each gets the floor of its proportional share and
    leftover places go to the largest fractional parts; otherwise the split is
    not stratified and the whole quota is returned under key ``None``.
    """
    n = sum(class_counts.values())
    # Exact arithmetic: 0.2 * 15 is 3, not 3.0000000000000004.
    n_test = math.ceil(Fraction(str(test_size)) * n)
    if len(class_counts) != 2:
        return {None: n_test}
    for c, k in class_counts.items():
        if k < 2:
            raise ModelInputError(f"label class {c} has {k} row(s); stratification needs at least 2")
    shares = {c: Fraction(n_test * k, n) for c, k in class_counts.items()}
    quotas = {c: math.floor(s) for c, s in shares.items()}
    left = n_test - sum(quotas.values())
    for c in sorted(shares, key=lambda c: (-(shares[c] - quotas[c]), c))[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    test_size: float = 0.2,
    seed: int = 42,
    target: str = TARGET,
    identity: list[str] | None = None,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') with exact per-class test quotas.

    Rows are ranked within their class by a seeded 64-bit hash of
    ``identity`` (default: every column), with the columns themselves as the
    tie-break; the lowest ranks go to test.  The choice depends only on the
    seed and the row values, never on partitioning or row order.  Only the
    rows near the last test rank are ranked, with :func:`running_totals`; all
    others stand clearly before or after it.
    """
    identity = identity or list(df.columns)
    counts = {r[target]: r["n"] for r in df.groupBy(target).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = test_quotas(counts, test_size)
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])).withColumn("_one", F.lit(1))
    stratified = None not in quotas
    group = (target,) if stratified else ()
    shares = [s for s in (test_size - 0.01, test_size + 0.01) if 0 < s < 1]
    placed = hashed.withColumn("_range", value_range(hashed, "_h", group, shares))
    # At most three ranges per class; in one of them lies the last test rank.
    sizes = sorted((r[target] if stratified else None, r["_range"], r["n"]) for r in placed.groupBy(*group, "_range").agg(
        F.count(F.lit(1)).alias("n")).collect())
    left, known, near = dict(quotas), F.lit("train"), F.lit(False)
    for c, place, n in sizes:
        here = (F.col("_range") == place) & (F.col(target) == c if stratified else F.lit(True))
        if n <= left[c]:
            known, left[c] = F.when(here, F.lit("test")).otherwise(known), left[c] - n
        elif left[c]:
            near, quotas[c], left[c] = near | here, left[c], 0
    ranked = running_totals(placed.where(near), ["_h", *identity], ["_one"], group)
    quota = F.lit(quotas.get(None, 0))
    for c, q in quotas.items() if stratified else ():
        quota = F.when(F.col(target) == F.lit(c), F.lit(q)).otherwise(quota)
    split = F.when(F.col("cum__one") <= quota, F.lit("test")).otherwise(F.lit("train"))
    return placed.where(~near).select(*df.columns, known.alias("split")).unionAll(
        ranked.select(*df.columns, split.alias("split")))


@dataclass
class FittedStats:
    """Frozen preprocessing: per numeric feature (median, mean, scale) and per
    categorical feature (fill, sorted levels)."""

    numeric: dict[str, tuple[float, float, float]] = field(default_factory=dict)
    categorical: dict[str, tuple[str, list[str]]] = field(default_factory=dict)

    def numeric_features(self) -> list[str]:
        return list(self.numeric)

    def categorical_features(self) -> list[str]:
        return [c for c in CATEGORICAL if c in self.categorical]

    def vector_size(self) -> int:
        return len(self.numeric) + sum(len(v[1]) for v in self.categorical.values())


def _long(df: DataFrame, cols: list[str], cast: str) -> DataFrame:
    stack = "stack({n}, {pairs}) as (feature, value)".format(
        n=len(cols), pairs=", ".join(f"'{c}', cast(`{c}` as {cast})" for c in cols)
    )
    return df.selectExpr(stack)


def fit_numeric(train: DataFrame, columns: tuple[str, ...] = NUMERIC) -> dict[str, tuple[float, float, float]]:
    """Exact median, then mean and population std after filling with it.

    A column with no value is dropped; a zero deviation scales by 1.  The
    result holds three numbers per feature.
    """
    cols = [c for c in columns if c in train.columns]
    if not cols:
        return {}
    medians = {r["feature"]: r["median"] for r in exact_medians(_long(train, cols, "double"), "feature", "value").collect()}
    kept = [c for c in cols if medians.get(c) is not None]
    if not kept:
        return {}
    aggs = []
    for c in kept:
        filled = F.coalesce(F.col(c).cast("double"), F.lit(medians[c]))
        aggs += [F.avg(filled).alias(f"m_{c}"), F.stddev_pop(filled).alias(f"s_{c}")]
    row = train.agg(*aggs).collect()[0]
    out = {}
    for c in kept:
        scale = row[f"s_{c}"]
        out[c] = (medians[c], row[f"m_{c}"], 1.0 if not scale else scale)
    return out


def fit_categorical(train: DataFrame) -> dict[str, tuple[str, list[str]]]:
    """Most frequent value (smallest on ties) and the sorted level list.

    Levels are the distinct values after nulls take the fill; comparison is
    by code point, which Spark's binary string order gives.  The collected
    table has one row per (feature, level).
    """
    cols = [c for c in CATEGORICAL if c in train.columns]
    if not cols:
        return {}
    counts = _long(train, cols, "string").where(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    rows = counts.collect()
    by_feature: dict[str, dict[str, int]] = {}
    for r in rows:
        by_feature.setdefault(r["feature"], {})[r["value"]] = r["n"]
    out = {}
    for c in cols:
        values = by_feature.get(c)
        if not values:
            continue
        fill = min(values, key=lambda v: (-values[v], v.encode("utf-8")))
        levels = sorted(values, key=lambda v: v.encode("utf-8"))
        out[c] = (fill, levels)
    return out


def fit_stats(train: DataFrame, numeric: tuple[str, ...] = NUMERIC) -> FittedStats:
    return FittedStats(numeric=fit_numeric(train, numeric), categorical=fit_categorical(train))


def numeric_table(spark, stats: FittedStats) -> DataFrame:
    rows = [
        (c, NUMERIC.index(c), *stats.numeric[c]) for c in stats.numeric_features()
    ]
    return spark.createDataFrame(rows, "feature string, position int, median double, mean double, scale double")


def category_table(spark, stats: FittedStats) -> DataFrame:
    rows = []
    for c in stats.categorical_features():
        fill, levels = stats.categorical[c]
        rows += [(c, lvl, i, lvl == fill) for i, lvl in enumerate(levels)]
    return spark.createDataFrame(rows, "feature string, level string, position int, is_fill boolean")


def _quote(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def design_columns_sql(stats: FittedStats) -> list[str]:
    """SQL expressions of the design vector entries, in model order."""
    exprs = []
    for c in stats.numeric_features():
        median, mean, scale = stats.numeric[c]
        exprs.append(f"((coalesce(cast(`{c}` as double), {median!r}D) - {mean!r}D) / {scale!r}D)")
    for c in stats.categorical_features():
        fill, levels = stats.categorical[c]
        value = f"coalesce(cast(`{c}` as string), {_quote(fill)})"
        exprs += [f"(CASE WHEN {value} = {_quote(lvl)} THEN 1.0D ELSE 0.0D END)" for lvl in levels]
    return exprs


def design_matrix(
    df: DataFrame, stats: FittedStats, target: str | None = TARGET, keep: tuple[str, ...] = (),
) -> DataFrame:
    """Rows as ``features array<double>`` (plus the target when present, and the columns to ``keep``)."""
    arr = F.array(*[F.expr(e) for e in design_columns_sql(stats)]).alias("features")
    cols = [arr]
    if target and target in df.columns:
        cols.append(F.col(target))
    return df.select(*cols, *keep)


def class_weights(train: DataFrame, target: str = TARGET) -> DataFrame:
    """Balanced weights ``n / (k * n_c)`` per class present."""
    counts = train.groupBy(target).agg(F.count(F.lit(1)).alias("rows"))
    # One row per class: the window over this table is tiny.
    whole = Window.partitionBy()
    return counts.select(
        target,
        "rows",
        (F.sum("rows").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("rows"))).alias("weight"),
    )
