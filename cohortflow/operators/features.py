"""Patient features: demographics, encounter and condition statistics, label.

Every per-patient statistic is aggregated before it is joined (one row per
token), and all of them are grouped on ``patient_token``; the three joins to
the patient rows then run on inputs already partitioned by that key, so the
patient rows are shuffled once and no aggregate is shuffled again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.dates import days_between

CATEGORICAL = ("GENDER", "RACE", "ETHNICITY", "MARITAL", "STATE")
MONEY = ("HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE", "INCOME")
FEATURE_COLUMNS = (
    "patient_token", "age_years", *CATEGORICAL, *MONEY,
    "encounter_count", "avg_enc_duration_days", "first_encounter", "last_encounter",
    "active_span_days", "condition_count", "readmit_30d",
)
ZERO_FILLED = ("encounter_count", "avg_enc_duration_days", "active_span_days", "condition_count", "readmit_30d")
ROW_KEY = ("month", "delivery", "feed", "line_no")


class LabelGuardError(RuntimeError):
    """The feature table holds fewer than two label classes."""


def age_years(birthdate, today: _dt.date):
    """Whole days from birth to ``today`` over 365.25, rounded to one decimal."""
    return F.round(F.datediff(F.lit(today), birthdate) / F.lit(365.25), 1)


def patient_age(masked_patients: DataFrame, today: _dt.date) -> DataFrame:
    return masked_patients.select(
        "patient_token", *ROW_KEY, age_years(F.col("BIRTHDATE"), today).alias("age_years")
    )


def demographics(masked_patients: DataFrame, today: _dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    """Token, age, the five categories and the money columns, one row per row."""
    return masked_patients.select(
        *keep,
        "patient_token",
        age_years(F.col("BIRTHDATE"), today).alias("age_years"),
        *CATEGORICAL,
        *MONEY,
        *ROW_KEY,
    )


def encounter_stats(masked_encounters: DataFrame, by: tuple[str, ...] = ("patient_token",)) -> DataFrame:
    """Per token over all classes: count, mean duration, first/last START, span."""
    duration = days_between(F.col("START"), F.col("STOP"))
    stats = (
        masked_encounters.where(F.col("patient_token").isNotNull())
        .groupBy(*by)
        .agg(
            F.count("START").alias("encounter_count"),
            F.avg(duration).alias("avg_enc_duration_days"),
            F.min("START").alias("first_encounter"),
            F.max("START").alias("last_encounter"),
        )
    )
    return stats.withColumn(
        "active_span_days", days_between(F.col("first_encounter"), F.col("last_encounter"))
    )


def condition_counts(masked_conditions: DataFrame, by: tuple[str, ...] = ("patient_token",)) -> DataFrame:
    """Condition rows per token (rows, not distinct codes)."""
    return (
        masked_conditions.where(F.col("patient_token").isNotNull())
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("condition_count"))
    )


def assemble_features(
    demo: DataFrame,
    stats: DataFrame,
    conditions: DataFrame,
    labels: DataFrame,
    keep_row_key: bool = False,
    by: tuple[str, ...] = ("patient_token",),
) -> DataFrame:
    """Left-join the per-token tables to the patient rows and fill the gaps.

    Patients with no history keep their row; counts, mean duration, span and
    label become 0, while first and last encounter stay null.
    """
    keys = list(by)
    joined = (
        demo.join(stats, keys, "left")
        .join(conditions, keys, "left")
        .join(labels, keys, "left")
    )
    filled = joined.fillna(0, subset=list(ZERO_FILLED))
    cols = [
        F.col(c).cast("bigint").alias(c) if c in ("encounter_count", "condition_count")
        else F.col(c).cast("int").alias(c) if c == "readmit_30d"
        else F.col(c)
        for c in FEATURE_COLUMNS
    ]
    if keep_row_key:
        cols += [F.col(c) for c in ROW_KEY]
    lead = [F.col(c) for c in by if c != "patient_token"]
    return filled.select(*lead, *cols)


def label_distribution(features: DataFrame) -> DataFrame:
    """Rows per label value, the table size and the share of each label."""
    counts = features.groupBy("readmit_30d").agg(F.count(F.lit(1)).alias("rows"))
    # The grouped table has one row per label class, so this window is tiny.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(
        "readmit_30d", "rows", total.alias("total"), (F.col("rows") / total).alias("share")
    )


def two_class_check(features: DataFrame) -> DataFrame:
    """One row: table size, distinct labels and whether both classes exist."""
    return features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("readmit_30d").alias("classes"),
    ).withColumn("passed", F.col("classes") >= 2)


def require_two_classes(distribution_rows: list) -> None:
    """Fail when the label distribution holds fewer than two classes."""
    classes = {r["readmit_30d"] for r in distribution_rows if r["readmit_30d"] is not None}
    if len(classes) < 2:
        total = sum(r["rows"] for r in distribution_rows)
        raise LabelGuardError(
            f"the feature table has {len(classes)} label class(es) over {total} rows; "
            "more patients are needed before features may be written or trained on"
        )
