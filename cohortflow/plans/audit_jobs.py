"""Monitoring and audit jobs over landed drops and the feature table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import settings
from cohortflow.functions.dates import days_between, parse_iso_date, parse_iso_timestamp
from cohortflow.operators import conflicts, stays
from cohortflow.operators.features import CATEGORICAL
from cohortflow.plans.cohort import Cohort
from cohortflow.sources.tables import CLINICAL_TABLES

# Relative accuracy 1/ACCURACY for percentile_approx: rank error well under 1%.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of approx_count_distinct: 0.5% keeps the 2% bound.
DISTINCT_RSD = 0.005
# An optional sign, digits, and optionally a point with more digits, up to the very end.
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def encounter_class_audit(spark: SparkSession, source: str) -> DataFrame:
    """Every stored encounter class spelling with volume and inpatient status."""
    landed = Cohort(spark, source).landed("encounters")
    return landed.groupBy(F.col("ENCOUNTERCLASS").alias("raw_class")).agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("counts_as_inpatient", stays.is_inpatient(F.col("raw_class")))


def monthly_encounter_volume(spark: SparkSession, source: str) -> DataFrame:
    """Encounters, distinct patients and mean duration per month and class."""
    landed = Cohort(spark, source).landed("encounters")
    start = parse_iso_timestamp(F.col("START"))
    stop = parse_iso_timestamp(F.col("STOP"))
    return landed.groupBy("month", F.lower("ENCOUNTERCLASS").alias("encounter_class")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_distinct("PATIENT").alias("patients"),
        F.avg(days_between(start, stop)).alias("mean_duration_days"),
    )


def stay_length_quantiles(spark: SparkSession, source: str, cutoff: str | None = None, secret: str | None = None) -> DataFrame:
    """Approximate p50, p90 and p99 of qualifying stay length per month."""
    cohort = Cohort(spark, source, secret=secret)
    cohort.resolved_secret()
    qualifying = stays.qualifying_stays(cohort.masked("encounters", cohort.cutoff(cutoff)))
    q = F.percentile_approx("los_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return qualifying.groupBy("month").agg(F.count(F.lit(1)).alias("stays"), q.alias("q")).select(
        "month", "stays", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def distinct_patients_approx(spark: SparkSession, source: str) -> DataFrame:
    """Rows and approximate distinct patients per month of landed observations.

    HyperLogLog sketches merge map-side, so the hot patient costs nothing
    extra: it is one register update per row, never a large group.
    """
    landed = Cohort(spark, source).landed("observations")
    return landed.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("PATIENT", DISTINCT_RSD).alias("approx_patients"),
    )


def readmission_rate_by_group(
    spark: SparkSession, source: str, cutoff: str | None = None, secret: str | None = None, today=None
) -> DataFrame:
    """Rows, positives and readmission rate per demographic attribute value.

    The five attributes are unpivoted into (attribute, value) pairs and
    aggregated once; null values form their own group.
    """
    cohort = Cohort(spark, source, secret=secret, today=today)
    cohort.resolved_secret()
    features = cohort.features(cohort.cutoff(cutoff))
    stack = "stack({n}, {pairs}) as (attribute, value)".format(
        n=len(CATEGORICAL), pairs=", ".join(f"'{c}', `{c}`" for c in CATEGORICAL)
    )
    long = features.selectExpr(stack, "readmit_30d")
    return long.groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("readmit_30d") == 1).cast("long")).alias("positives"),
    ).withColumn("rate", F.col("positives") / F.col("rows"))


def unparseable_dates(spark: SparkSession, source: str) -> DataFrame:
    """Date cells of landed tables that strict parsing turns into nulls.

    One row per (table_name, column_name, month) with the non-null cells
    (``cells``) and those that fail to parse (``unparseable``): a data-quality
    check on each delivery, since a failed parse silently nulls the value
    downstream (an age, a stay, a label).
    """
    cohort = Cohort(spark, source)
    parts = []
    for name, spec in CLINICAL_TABLES.items():
        landed = cohort.landed(name)
        for col in spec.date_cols + spec.timestamp_cols:
            parse = parse_iso_date if col in spec.date_cols else parse_iso_timestamp
            cell = F.col(col)
            parts.append(
                landed.where(cell.isNotNull()).groupBy("month").agg(
                    F.count(F.lit(1)).alias("cells"),
                    F.sum(parse(cell).isNull().cast("long")).alias("unparseable"),
                ).select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), "month", "cells", "unparseable")
            )
    return reduce(DataFrame.unionByName, parts)


__all__ = [
    "distinct_patients_approx", "encounter_class_audit", "monthly_encounter_volume",
    "readmission_rate_by_group", "stay_length_quantiles", "unparseable_dates",
]


def observation_numeric_summary(spark: SparkSession, source: str, cutoff: str | None = None, secret: str | None = None) -> DataFrame:
    """Numeric results of each observation code per delivery month: counts, mean and approximate quantiles.

    Only plain decimal numbers count as numeric, whatever type the row states.
    """
    cohort = Cohort(spark, source, secret=secret)
    cohort.resolved_secret()
    value = F.when(F.col("VALUE").rlike(DECIMAL_TEXT), F.col("VALUE").try_cast("double"))
    found = cohort.masked("observations", cohort.cutoff(cutoff)).groupBy("CODE", "month").agg(
        F.count(F.lit(1)).alias("observations"), F.count(value).alias("numeric_values"), F.avg(value).alias("mean"),
        F.percentile_approx(value, [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias("q"))
    return found.select("CODE", "month", "observations", "numeric_values", "mean",
                        *(F.col("q")[i].alias(n) for i, n in enumerate(("p05", "p50", "p95"))))


def record_conflicts(spark: SparkSession, source: str, cutoff: str | None = None, output: str | None = None) -> DataFrame:
    """Landed rows that contradict others, set aside for the delivering site.

    They are written by month to ``output``, replacing what an earlier run found
    there, and read back.  The landed tables stay as they are.
    """
    cohort = Cohort(spark, source)
    cutoff = cohort.cutoff(cutoff)
    output = output or settings.new_run_folder(spark, "conflicts")
    found = conflicts.record_conflicts({name: cohort.typed_snapshot(name, cutoff) for name in CLINICAL_TABLES})
    found.write.mode("overwrite").partitionBy("month").parquet(output)
    return spark.read.schema(found.schema).parquet(output).select(*found.columns)
