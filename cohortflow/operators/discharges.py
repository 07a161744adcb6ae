"""Training rows per hospital discharge, from what was known at that moment.

The patient features count a patient's whole history, so they also see the
readmission that they should predict.  Here each discharge counts only the
encounters and conditions up to it.

Encounters, conditions and discharges form one timeline per patient.  It is
first aggregated to one row per patient and moment, and running sums over it
give every discharge its counts.  As with the next admission, the sums run
within time slices of a patient, and a table with one row per patient and slice
carries them on, so that no patient's history is one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.dates import MICROS_PER_DAY, utc_date
from cohortflow.operators.features import CATEGORICAL, ROW_KEY
from cohortflow.operators.stays import SLICE_DAYS

COUNTS = ("encounters", "ended", "ended_micros", "conditions")


def _timeline(encounters: DataFrame, conditions: DataFrame, discharges: DataFrame) -> DataFrame:
    """One row per token and moment ``at`` (microseconds) with what happened then."""
    start, stop = F.unix_micros("START"), F.unix_micros("STOP")
    known = encounters.where(F.col("patient_token").isNotNull() & F.col("START").isNotNull())
    none = F.lit(0).cast("long")

    def moments(rows, at, discharge=False, **counts):
        return rows.select(
            "patient_token", at.alias("at"), *[counts.get(c, none).cast("long").alias(c) for c in COUNTS],
            F.lit(discharge).alias("discharge"))

    one = F.lit(1)
    started = moments(known, start, encounters=one)
    # An encounter counts toward the mean once both its times have passed.
    ended = moments(known.where(F.col("STOP").isNotNull()), F.greatest(start, stop), ended=one, ended_micros=stop - start)
    # A condition counts from the start of its day on.
    day = F.unix_date("START").cast("long") * int(MICROS_PER_DAY)
    found = moments(conditions.where(F.col("patient_token").isNotNull() & F.col("START").isNotNull()), day, conditions=one)
    asked = moments(discharges, F.unix_micros("discharged_at"), discharge=True)
    return started.unionAll(ended).unionAll(found).unionAll(asked).groupBy("patient_token", "at").agg(
        *[F.sum(c).alias(c) for c in COUNTS], F.max("discharge").alias("discharge"))


def _running(timeline: DataFrame, slice_days: int) -> DataFrame:
    """The timeline's discharges with each count summed up to and including their moment."""
    keys = ["patient_token", "slice"]
    sliced = timeline.withColumn("slice", F.floor(F.col("at") / (slice_days * int(MICROS_PER_DAY)))).repartition(*keys)
    within = Window.partitionBy(*keys).orderBy("at")
    local = sliced.select(*keys, "at", "discharge", *[F.sum(c).over(within).alias(c) for c in COUNTS]).where("discharge")
    earlier = Window.partitionBy("patient_token").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sliced.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in COUNTS]).select(
        *keys, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in COUNTS])
    return local.join(before, keys).select(
        "patient_token", F.timestamp_micros("at").alias("discharged_at"),
        *[(F.col(c) + F.col(f"before_{c}")).alias(c) for c in COUNTS])


def discharge_features(
    patients: DataFrame, encounters: DataFrame, conditions: DataFrame, events: DataFrame, slice_days: int = SLICE_DAYS
) -> DataFrame:
    """One row per patient and discharge time, from masked tables and readmission events.

    Stays that end at the same time are one discharge: it takes the smallest
    month and the longest stay, and ``readmit`` is 1 if a readmission followed
    any of them.  A patient delivered repeatedly is described by the row first
    in file order.  ``slice_days`` changes only how the work is spread.
    """
    discharges = events.groupBy("patient_token", F.col("STOP").alias("discharged_at")).agg(
        F.min("month").alias("month"), F.max("los_days").alias("los_days"), F.max(F.col("readmit").cast("int")).alias("readmit"))
    counts = _running(_timeline(encounters, conditions, discharges), slice_days)
    person = patients.where(F.col("patient_token").isNotNull()).groupBy("patient_token").agg(
        F.min_by(F.struct("BIRTHDATE", *CATEGORICAL), F.struct(*ROW_KEY)).alias("person"))
    age = F.round(F.datediff(utc_date(F.col("discharged_at")), F.col("person.BIRTHDATE")) / F.lit(365.25), 1)
    return discharges.join(counts, ["patient_token", "discharged_at"]).join(person, "patient_token", "left").select(
        "patient_token", "discharged_at", "month", "los_days", age.alias("age_years"),
        *[F.col(f"person.{c}").alias(c) for c in CATEGORICAL], F.col("encounters").alias("encounter_count"),
        F.try_divide(F.col("ended_micros") / F.lit(MICROS_PER_DAY), F.col("ended")).alias("avg_enc_duration_days"),
        F.col("conditions").alias("condition_count"), "readmit")
