"""Hospital episodes: inpatient stays that overlap or follow each other closely, joined.

A transfer between wards or hospitals ends one stay and starts another.  Read
stay by stay it can look like a readmission, or hide one, so stays that belong
together are one episode here.

An episode opens at a stay that starts long enough after every earlier stay of
the patient has ended.  That takes a running maximum over the patient's stays,
which is built from time slices (see :mod:`cohortflow.operators.stays`), so that
no patient's history is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.dates import MICROS_PER_DAY, days_between
from cohortflow.operators.stays import SLICE_DAYS, is_inpatient

KEYS = ("patient_token", "_slice")


def _highest_so_far(rows: DataFrame, value: str, name: str, including: bool) -> DataFrame:
    """Add the greatest ``value`` among the patient's rows before each row, or up to it if ``including``."""
    within = Window.partitionBy(*KEYS).orderBy("START").rowsBetween(Window.unboundedPreceding, 0 if including else -1)
    earlier = Window.partitionBy("patient_token").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*KEYS).agg(F.max(value).alias("_top")).select(*KEYS, F.max("_top").over(earlier).alias("_before"))
    return rows.withColumn("_local", F.max(value).over(within)).join(before, list(KEYS)).withColumn(
        name, F.greatest("_local", "_before")).drop("_local", "_before")


def hospital_episodes(
    encounters: DataFrame, gap_days: float = 2.0, min_days: float = 2.0, readmit_days: float = 30.0, slice_days: int = SLICE_DAYS,
) -> DataFrame:
    """One row per episode of at least ``min_days``, from masked encounters.

    Stays with less than ``gap_days`` between them belong together.  Stays without
    a token, a start or an end, or that end before they start, take no part;
    equal stays count once.  ``readmit`` tells whether the patient's next episode
    starts within ``readmit_days`` of discharge.  ``slice_days`` changes only how
    the work is spread.
    """
    known = encounters.where(is_inpatient(F.col("ENCOUNTERCLASS")) & F.col("patient_token").isNotNull() & (F.col("STOP") >= F.col("START")))
    width = F.lit(int(slice_days) * int(MICROS_PER_DAY))
    # Stays that start together are one row, which ends with the last of them.
    starts = known.groupBy("patient_token", "START").agg(F.max("STOP").alias("STOP"), F.count_distinct("STOP").alias("stays"))
    sliced = starts.withColumn("_slice", F.floor(F.unix_micros("START") / width)).repartition(*KEYS)
    followed = _highest_so_far(sliced, "STOP", "_ended", including=False)
    opens = F.col("_ended").isNull() | (days_between(F.col("_ended"), F.col("START")) >= float(gap_days))
    marked = _highest_so_far(followed.withColumn("_opening", F.when(opens, F.col("START"))), "_opening", "admitted_at", including=True)
    episodes = marked.groupBy("patient_token", "admitted_at").agg(
        F.max("STOP").alias("discharged_at"), F.sum("stays").alias("stays"),
    ).where(days_between(F.col("admitted_at"), F.col("discharged_at")) >= float(min_days))
    # Episodes are days long and days apart, so a patient has only as many as the time covered allows.
    following = F.lead("admitted_at").over(Window.partitionBy("patient_token").orderBy("admitted_at"))
    return episodes.withColumn("next_admitted_at", following).withColumn(
        "readmit", F.coalesce(days_between(F.col("discharged_at"), F.col("next_admitted_at")) <= float(readmit_days), F.lit(False)))
