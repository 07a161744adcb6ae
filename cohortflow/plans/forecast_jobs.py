"""Readmission as a forecast: features known at discharge, and a test on later months.

Settings as in :mod:`cohortflow.plans.feature_jobs`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import settings
from cohortflow.operators import discharges, logistic, metrics, stays
from cohortflow.operators import preprocessing as prep
from cohortflow.operators.features import CATEGORICAL, LabelGuardError
from cohortflow.operators.training import METADATA_SCHEMA
from cohortflow.plans.cohort import Cohort

TARGET = "readmit"
NUMERIC = ("age_years", "los_days", "encounter_count", "avg_enc_duration_days", "condition_count")


def _discharges(cohort: Cohort, cutoff: str) -> DataFrame:
    encounters = cohort.masked("encounters", cutoff)
    events = stays.readmission_events(stays.next_admission(stays.qualifying_stays(encounters)))
    return discharges.discharge_features(
        cohort.masked("patients", cutoff), encounters, cohort.masked("conditions", cutoff), events)


def discharge_features(
    spark: SparkSession, source: str, cutoff: str | None = None, secret: str | None = None, output: str | None = None,
) -> DataFrame:
    """One training row per discharge of a snapshot, written to ``<output>/as_of=<cutoff>``.

    A table written there earlier for the same cutoff is replaced.
    """
    cohort = Cohort(spark, source, secret=secret)
    cohort.resolved_secret()
    cutoff = cohort.cutoff(cutoff)
    path = f"{output or settings.new_run_folder(spark, 'discharges')}/as_of={cutoff}"
    rows = _discharges(cohort, cutoff)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def forecast_backtest(
    spark: SparkSession, source: str, trained_to: str = "202606", cutoff: str | None = None, secret: str | None = None,
    output: str | None = None, experiment: str | None = None, max_iter: int = 500,
) -> DataFrame:
    """Train on the discharges known in month ``trained_to`` and judge the model on each later month.

    Everything that the model learns comes from the snapshot of that month, so
    later deliveries change the test rows only.  The model is saved under
    ``output`` with its training month, in the form that
    :func:`cohortflow.operators.training.load_trained` reads.
    """
    cohort = Cohort(spark, source, secret=secret)
    cohort.resolved_secret()
    trained_to, cutoff = cohort.cutoff(trained_to), cohort.cutoff(cutoff)
    train = _discharges(cohort, trained_to).select(*CATEGORICAL, *NUMERIC, TARGET).checkpoint(eager=True)
    weights = {r[TARGET]: r["weight"] for r in prep.class_weights(train, TARGET).collect()}
    if len(weights) < 2:
        raise LabelGuardError(f"the discharges up to {trained_to} hold {len(weights)} label class(es); training needs both")
    stats = prep.fit_stats(train, NUMERIC)
    model = logistic.fit_pipeline(train, stats, weights, max_iter=max_iter, target=TARGET)
    folder = output or settings.new_run_folder(spark, "forecasts")
    model.write().overwrite().save(f"{folder}/model")
    row = (uuid.uuid4().hex, settings.resolve_experiment(spark, experiment), f"{folder}/model", TARGET,
           stats.categorical_features() + stats.numeric_features(), max_iter, "balanced", 0.0, None)
    spark.createDataFrame([row], METADATA_SCHEMA).withColumn("trained_to", F.lit(trained_to)).write.mode("overwrite").json(
        f"{folder}/metadata")
    test = _discharges(cohort, cutoff).where(F.col("month") > trained_to)
    scored = logistic.positive_probability(model, test).select("month", TARGET, "probability").checkpoint(eager=True)
    means = scored.groupBy("month").agg(F.avg("probability").alias("mean_probability"))
    found = metrics.classification_metrics(scored, TARGET, group_cols=("month",))
    return found.join(means, "month").select(
        F.lit(trained_to).alias("trained_to"), "month", F.col("rows").alias("discharges"), "positives",
        "mean_probability", "roc_auc", "average_precision")
