"""Feature and label jobs on masked snapshots.

Settings as in :mod:`cohortflow.plans.privacy_jobs`, plus ``today`` (the day
ages are computed for; argument, ``spark.cohortflow.today`` or
``COHORTFLOW_TODAY``, else the current UTC date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import settings
from cohortflow.operators import comorbidity, drift, episodes, stays
from cohortflow.operators import features as feat
from cohortflow.plans.cohort import Cohort, features_from_masked
from cohortflow.plans.privacy_jobs import read_masked, write_masked


def _cohort(spark, source, secret=None, today=None, max_days=365) -> Cohort:
    cohort = Cohort(spark, source, secret=secret, today=today, max_days=max_days)
    cohort.resolved_secret()
    return cohort


def encounter_durations(spark: SparkSession, source: str, cutoff: str | None = None, secret: str | None = None) -> DataFrame:
    """Signed duration in days of every masked encounter row."""
    cohort = _cohort(spark, source, secret)
    return stays.encounter_durations(cohort.masked("encounters", cohort.cutoff(cutoff)))


def patient_age(spark: SparkSession, source: str, cutoff: str | None = None, secret: str | None = None, today=None) -> DataFrame:
    """Age in years on ``today`` of each masked patient row."""
    cohort = _cohort(spark, source, secret, today)
    return feat.patient_age(cohort.masked("patients", cohort.cutoff(cutoff)), cohort.resolved_today())


def demographics(spark: SparkSession, source: str, cutoff: str | None = None, secret: str | None = None, today=None) -> DataFrame:
    """Token, age, categories and money columns of each masked patient row."""
    cohort = _cohort(spark, source, secret, today)
    return feat.demographics(cohort.masked("patients", cohort.cutoff(cutoff)), cohort.resolved_today())


def encounter_stats(spark: SparkSession, source: str, cutoff: str | None = None, secret: str | None = None) -> DataFrame:
    """Per-token encounter count, mean duration, first and last start, span."""
    cohort = _cohort(spark, source, secret)
    return feat.encounter_stats(cohort.masked("encounters", cohort.cutoff(cutoff)))


def condition_counts(spark: SparkSession, source: str, cutoff: str | None = None, secret: str | None = None) -> DataFrame:
    """Condition rows per token."""
    cohort = _cohort(spark, source, secret)
    return feat.condition_counts(cohort.masked("conditions", cohort.cutoff(cutoff)))


def qualifying_stays(spark: SparkSession, source: str, cutoff: str | None = None, secret: str | None = None, min_los: float = 2.0) -> DataFrame:
    """Inpatient stays of at least ``min_los`` days with both times and a token."""
    cohort = _cohort(spark, source, secret)
    return stays.qualifying_stays(cohort.masked("encounters", cohort.cutoff(cutoff)), min_los)


def next_admission(spark: SparkSession, source: str, cutoff: str | None = None, secret: str | None = None) -> DataFrame:
    """Qualifying stays with the start of the same patient's next qualifying stay."""
    cohort = _cohort(spark, source, secret)
    return stays.next_admission(stays.qualifying_stays(cohort.masked("encounters", cohort.cutoff(cutoff))))


def readmission_events(spark: SparkSession, source: str, cutoff: str | None = None, secret: str | None = None) -> DataFrame:
    """Qualifying stays flagged when readmitted within 2 to 30 days."""
    cohort = _cohort(spark, source, secret)
    enc = cohort.masked("encounters", cohort.cutoff(cutoff))
    return stays.readmission_events(stays.next_admission(stays.qualifying_stays(enc)))


def readmission_labels(spark: SparkSession, source: str, cutoff: str | None = None, secret: str | None = None) -> DataFrame:
    """One 0/1 readmission label per patient with a qualifying stay."""
    cohort = _cohort(spark, source, secret)
    return cohort.labels(cohort.cutoff(cutoff))


def patient_features(spark: SparkSession, source: str, cutoff: str | None = None, secret: str | None = None, today=None) -> DataFrame:
    """The 17-column feature table of a snapshot (lazy; nothing is written)."""
    cohort = _cohort(spark, source, secret, today)
    return cohort.features(cohort.cutoff(cutoff))


def build_patient_features(
    spark: SparkSession,
    source: str,
    cutoff: str | None = None,
    secret: str | None = None,
    today=None,
    output: str | None = None,
) -> DataFrame:
    """Whole feature job: mask, build features, report and guard, then write.

    The two-class guard comes before any write.  Then the masked tables it uses
    (patients, encounters, conditions) are written and the features are built
    from them, as the de-identification boundary requires.  The label
    distribution is kept in ``<output>/label_distribution``; the result is the
    written feature table read back.
    """
    cohort = _cohort(spark, source, secret, today)
    c = cohort.cutoff(cutoff)
    # The distribution has one row per label class; collecting it is bounded.
    distribution = feat.label_distribution(cohort.features(c))
    counted = distribution.collect()
    feat.require_two_classes(counted)
    output = output or settings.new_run_folder(spark, "features")
    paths = write_masked(spark, cohort, c, f"{output}/masked", tables=("patients", "encounters", "conditions"))
    features = features_from_masked(
        read_masked(spark, paths["patients"], c),
        read_masked(spark, paths["encounters"], c),
        read_masked(spark, paths["conditions"], c),
        cohort.resolved_today(),
    )
    spark.createDataFrame(counted, distribution.schema).write.mode("overwrite").parquet(f"{output}/label_distribution")
    path = f"{output}/patient_features"
    features.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def label_distribution(spark: SparkSession, source: str, cutoff: str | None = None, secret: str | None = None, today=None) -> DataFrame:
    """Rows per readmission label with the table size and share."""
    return feat.label_distribution(patient_features(spark, source, cutoff, secret, today))


def require_two_classes(spark: SparkSession, source: str, cutoff: str | None = None, secret: str | None = None, today=None) -> DataFrame:
    """Guard row: size, distinct labels and whether both classes are present."""
    return feat.two_class_check(patient_features(spark, source, cutoff, secret, today))


def patient_features_backfill(spark: SparkSession, source: str, secret: str | None = None, today=None) -> DataFrame:
    """The feature table for every landed month taken as cutoff.

    One plan follows every patient over the months and gives the rows of all
    cutoffs; a patient delivered after a cutoff is not among its rows, exactly
    as in a snapshot built on its own.
    """
    cohort = _cohort(spark, source, secret, today)
    months = cohort.months(("patients", "encounters", "conditions"))
    return cohort.features_all_cutoffs(months)


def readmission_backfill_by_cutoff(spark: SparkSession, source: str, secret: str | None = None) -> DataFrame:
    """Per landed month as cutoff: patients, labelled patients, positives, rate."""
    cohort = _cohort(spark, source, secret)
    months = cohort.months(("patients", "encounters"))
    by = ("as_of", "patient_token")
    patients = (
        cohort.masked_all_cutoffs("patients", months)
        .where(F.col("patient_token").isNotNull())
        .groupBy("as_of")
        .agg(F.count_distinct("patient_token").alias("patients"))
    )
    labels = (
        stays.label_patients(cohort.masked_all_cutoffs("encounters", months), by=by)
        .groupBy("as_of")
        .agg(
            F.count(F.lit(1)).alias("labelled"),
            F.sum("readmit_30d").cast("long").alias("positives"),
        )
    )
    cutoffs = spark.createDataFrame([(m,) for m in months], "as_of string")
    joined = cutoffs.join(patients, "as_of", "left").join(labels, "as_of", "left")
    labelled = F.coalesce(F.col("labelled"), F.lit(0)).cast("long")
    positives = F.coalesce(F.col("positives"), F.lit(0)).cast("long")
    return joined.select(
        "as_of", F.coalesce("patients", F.lit(0)).cast("long").alias("patients"), labelled.alias("labelled"), positives.alias("positives"),
        F.when(labelled > 0, positives / labelled).alias("rate"),
    )


def feature_drift_by_cutoff(spark: SparkSession, source: str, secret: str | None = None, today=None) -> DataFrame:
    """Medians, means, scales and level shares of the model inputs for every landed month as cutoff."""
    cohort = _cohort(spark, source, secret, today)
    names = ("patients", "encounters", "conditions")
    last = cohort.cutoff(names=names)
    periods = drift.feature_periods(*(cohort.masked(n, last) for n in names), cohort.resolved_today())
    changes = drift.value_changes(periods).checkpoint(eager=True)
    return drift.feature_drift(changes, cohort.months(names))


def readmission_gap_histogram(spark: SparkSession, source: str, cutoff: str | None = None, secret: str | None = None) -> DataFrame:
    """Stays per delivery month and whole days to the next admission, to check the readmission window."""
    return readmission_events(spark, source, cutoff, secret).groupBy(
        "month", F.floor("gap_days").cast("int").alias("gap_day"), "readmit").agg(F.count(F.lit(1)).alias("stays"))


def latest_observations(spark: SparkSession, source: str, cutoff: str | None = None, secret: str | None = None) -> DataFrame:
    """The newest value of every observation code per patient, and at how many times it was measured.

    Of rows with equal time the one first in file order counts.  Rows are reduced
    per patient, code and time before they are reduced per patient and code, so
    even a patient with a large share of all rows is spread over many tasks.
    """
    cohort = _cohort(spark, source, secret)
    rows = cohort.masked("observations", cohort.cutoff(cutoff)).dropna(subset=["patient_token", "DATE", "VALUE"])
    times = rows.groupBy("patient_token", "CODE", "DATE").agg(
        F.min_by(F.struct("VALUE", "UNITS"), F.struct(*feat.ROW_KEY)).alias("result"))
    newest = times.groupBy("patient_token", "CODE").agg(
        F.max(F.struct("DATE", "result")).alias("last"), F.count(F.lit(1)).alias("measured_times"))
    return newest.select("patient_token", "CODE", "last.DATE", "last.result.VALUE", "last.result.UNITS", "measured_times")


def hospital_episodes(spark: SparkSession, source: str, cutoff: str | None = None, secret: str | None = None) -> DataFrame:
    """Whole hospital episodes: stays that overlap or follow each other closely, joined."""
    cohort = _cohort(spark, source, secret)
    return episodes.hospital_episodes(cohort.masked("encounters", cohort.cutoff(cutoff)))


def comorbidity_readmission(spark: SparkSession, source: str, cutoff: str | None = None, secret: str | None = None) -> DataFrame:
    """Readmission rate of patients with each condition and each pair of conditions."""
    cohort = _cohort(spark, source, secret)
    cutoff = cohort.cutoff(cutoff)
    return comorbidity.comorbidity_readmission(cohort.masked("conditions", cutoff), cohort.labels(cutoff))
