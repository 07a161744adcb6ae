"""How the model inputs change while months are delivered.

A patient's features change only in months that deliver something about the
patient.  So each patient row gives a few periods of equal features, and each
period raises the counts of its values in one month and lowers them in another.
Statistics at a cutoff are sums of these changes; no patient, encounter or
condition is repeated per cutoff.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.dates import days_between
from cohortflow.operators.features import FEATURE_COLUMNS, demographics
from cohortflow.operators.ordered import at_cutoffs, medians_over_time
from cohortflow.operators.preprocessing import CATEGORICAL, NUMERIC


def feature_periods(patients: DataFrame, encounters: DataFrame, conditions: DataFrame, today: _dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 13 model features of each masked patient row over time.

    One row per patient row and period: the features hold for cutoffs from month
    ``since`` until before month ``until`` (null: to the last).  ``keep`` names
    further columns of the patient row, ``first_encounter`` or ``last_encounter``.
    """
    duration = days_between(F.col("START"), F.col("STOP"))
    delivered = [
        encounters.select("patient_token", "month", "START", duration.alias("days")),
        conditions.select("patient_token", "month", F.lit(1).alias("condition")),
        # Before all months, nothing is known of a patient.
        patients.select("patient_token", F.lit("").alias("month")),
    ]
    monthly = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), delivered).where(
        F.col("patient_token").isNotNull()
    ).groupBy("patient_token", "month").agg(
        F.count("START").alias("encounters"), F.sum("days").alias("days"), F.count("days").alias("timed"),
        F.min("START").alias("first"), F.max("START").alias("last"), F.count("condition").alias("conditions"),
    )
    ordered = Window.partitionBy("patient_token").orderBy("month")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda name: F.sum(name).over(so_far)
    history = monthly.select(
        "patient_token", F.col("month").alias("_since"), F.lead("month").over(ordered).alias("until"),
        total("encounters").alias("encounter_count"),
        F.try_divide(total("days"), total("timed")).alias("avg_enc_duration_days"),
        F.min("first").over(so_far).alias("first_encounter"), F.max("last").over(so_far).alias("last_encounter"),
        total("conditions").alias("condition_count"),
    ).withColumn("active_span_days", days_between(F.col("first_encounter"), F.col("last_encounter")))
    joined = demographics(patients, today).join(history, "patient_token", "left")
    return joined.where(F.col("until").isNull() | (F.col("until") > F.col("month"))).fillna(
        0, subset=["encounter_count", "avg_enc_duration_days", "active_span_days", "condition_count"]
    ).select(*keep, *NUMERIC, *CATEGORICAL, F.greatest("month", "_since").alias("since"), "until")


def features_at_cutoffs(periods: DataFrame, labels: DataFrame, cutoffs: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """The feature table of every cutoff, with a leading ``as_of``.

    ``periods`` comes from :func:`feature_periods` and ``labels`` holds
    ``as_of``, ``patient_token`` and ``readmit_30d``.  A patient's labels are
    joined all at once, so no row is moved after it is repeated per cutoff.
    """
    over_time = labels.groupBy("patient_token").agg(
        F.map_from_entries(F.collect_list(F.struct("as_of", "readmit_30d"))).alias("_labels"))
    holds = lambda c: (c >= F.col("since")) & (F.col("until").isNull() | (c < F.col("until")))
    rows = periods.join(over_time, "patient_token", "left").withColumn(
        "as_of", F.explode(F.filter(F.array(*map(F.lit, cutoffs)), holds)))
    label = F.coalesce(F.col("_labels")[F.col("as_of")], F.lit(0)).alias("readmit_30d")
    return rows.select("as_of", *(label if c == "readmit_30d" else c for c in FEATURE_COLUMNS), *keep)


def value_changes(periods: DataFrame) -> DataFrame:
    """By how much the count of each feature value changes in each month.

    A value stands in ``number`` or ``level``; missing values are null in both.
    """
    cells = [f"'{c}', cast(`{c}` as double), cast(null as string)" for c in NUMERIC]
    cells += [f"'{c}', cast(null as double), cast(`{c}` as string)" for c in CATEGORICAL]
    ends = F.array(F.struct(F.col("since").alias("month"), F.lit(1).alias("change")),
                   F.struct(F.col("until").alias("month"), F.lit(-1).alias("change")))
    return (
        periods.withColumn("_end", F.explode(ends)).where("_end.month is not null")
        .selectExpr("_end.month", "_end.change", f"stack({len(cells)}, {', '.join(cells)}) as (feature, number, level)")
        .groupBy("feature", "number", "level", "month").agg(F.sum("change").alias("change"))
        .where("change != 0")
    )


def feature_drift(changes: DataFrame, cutoffs: list[str]) -> DataFrame:
    """Fitted statistics and level shares of every feature at each cutoff.

    Numeric features have one row with ``median``, ``mean`` and ``scale`` as the
    model's preprocessing fits them; categorical ones have a row per ``level``
    with its ``share`` after missing values take the most frequent level.
    ``missing_share`` is the feature's share of missing values.  A feature
    without any value has one row with nulls.
    """
    return _numeric_drift(changes, cutoffs).unionByName(_category_drift(changes, cutoffs), allowMissingColumns=True).select(
        "as_of", "feature", "level", "missing_share", "median", "mean", "scale", "share")


def _numeric_drift(changes: DataFrame, cutoffs: list[str]) -> DataFrame:
    changes = changes.where(F.col("feature").isin(*NUMERIC))
    number, change = F.col("number"), F.col("change")
    # Whether a value is present changes when its count leaves or reaches zero.
    count = F.sum("change").over(Window.partitionBy("feature", "number").orderBy("month"))
    appears = (count > 0).cast("int") - (count > change).cast("int")
    totals = at_cutoffs(
        changes.withColumn("appears", F.when(number.isNotNull(), appears)), ["feature"],
        {"rows": change, "missing": F.when(number.isNull(), change).otherwise(0), "values": F.col("appears"),
         "total": number * change, "squares": number * number * change}, cutoffs)
    found = totals.where("rows > 0").join(medians_over_time(changes, "feature", "number", cutoffs), ["as_of", "feature"], "left")
    filled = lambda total, fill: (F.col(total) + F.col("missing") * fill) / F.col("rows")
    median = F.col("median")
    mean = filled("total", median)
    variance = filled("squares", median * median) - mean * mean
    return found.select(
        "as_of", "feature", (F.col("missing") / F.col("rows")).alias("missing_share"), "median", mean.alias("mean"),
        F.when(F.col("values") == 1, 1.0).otherwise(F.sqrt(F.greatest(variance, F.lit(0.0)) + median * 0)).alias("scale"))


def _category_drift(changes: DataFrame, cutoffs: list[str]) -> DataFrame:
    counts = at_cutoffs(changes.where(F.col("feature").isin(*CATEGORICAL)), ["feature", "level"], {"n": F.col("change")}, cutoffs)
    # One row per level: these windows hold a feature's levels at one cutoff.
    whole = Window.partitionBy("as_of", "feature")
    level = F.col("level")
    missing = F.coalesce(F.sum(F.when(level.isNull(), F.col("n"))).over(whole), F.lit(0))
    first = F.row_number().over(whole.orderBy(level.isNull(), F.desc("n"), level)) == 1
    rows = F.sum("n").over(whole)
    return counts.where("n > 0").select(
        "as_of", "feature", "level", (missing / rows).alias("missing_share"),
        F.when(level.isNotNull(), (F.col("n") + F.when(first, missing).otherwise(0)) / rows).alias("share"), first.alias("_first"),
    ).where(level.isNotNull() | F.col("_first")).drop("_first")
