"""Inpatient stays and the 30-day readmission label.

The label is computed from masked encounters only: dates are shifted by a
constant per patient, so every duration and gap, and hence every label, is the
same as on the raw times.

Plan shape: filter to qualifying stays first (the filter is part of the
label's meaning: short and non-inpatient stays are invisible), then the next
admission, then a ``bool_or`` grouped by patient (partial aggregation runs
before its exchange).

The next admission is not a plain ``lead`` over a window partitioned by
patient: one patient may own a large share of all stays, and such a window
sorts that patient's stays in a single task.  Stays are cut into time slices
of START instead.  ``lead`` runs within (patient, slice); the last stay of a
slice takes the first START of the patient's next non-empty slice, found by a
second ``lead`` over one row per (patient, slice).  That table has at most one
row per patient per slice, so even the busiest patient's row count there is
bounded by the covered time span, not by its stay count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.dates import MICROS_PER_DAY, days_between

INPATIENT = "inpatient"
# Width of the START slices that split each patient's stays across tasks.
SLICE_DAYS = 30


def encounter_durations(encounters: DataFrame) -> DataFrame:
    """``duration_days`` = STOP minus START in signed fractional days."""
    return encounters.select(
        "patient_token", "Id", "month", "delivery", "feed", "line_no",
        days_between(F.col("START"), F.col("STOP")).alias("duration_days"),
    )


def is_inpatient(encounter_class) -> object:
    """Lower-cased class equals ``inpatient`` exactly (no trimming); null is false."""
    return F.coalesce(F.lower(encounter_class) == F.lit(INPATIENT), F.lit(False))


def qualifying_stays(
    encounters: DataFrame, min_los: float = 2.0, keep: tuple[str, ...] = ("patient_token",)
) -> DataFrame:
    """Inpatient rows with a token, both times, and ``los_days >= min_los``."""
    extra = [c for c in keep if c != "patient_token"]
    stays = encounters.where(
        is_inpatient(F.col("ENCOUNTERCLASS"))
        & F.col("patient_token").isNotNull()
        & F.col("START").isNotNull()
        & F.col("STOP").isNotNull()
    ).select(
        *extra, "patient_token", "Id", "START", "STOP",
        days_between(F.col("START"), F.col("STOP")).alias("los_days"),
        "month",
    )
    return stays.where(F.col("los_days") >= F.lit(float(min_los)))


def next_admission(
    stays: DataFrame, by: tuple[str, ...] = ("patient_token",), slice_days: int = SLICE_DAYS
) -> DataFrame:
    """Each stay with the START of the patient's following stay (by START, STOP).

    Id and month only break ties between stays with equal START and STOP,
    which makes the result deterministic.  The order within a patient is the
    order of slices and then the order within each slice, because the slice
    is a non-decreasing function of START; stays with equal START always share
    a slice.  ``slice_days`` changes only how the work is spread, not the result.
    """
    width = F.lit(int(slice_days) * int(MICROS_PER_DAY))
    keys = [*by, "_slice"]
    # One shuffle on (patient, slice) feeds both the window and the per-slice
    # minimum; the two branches share it instead of each reading the stays.
    sliced = stays.withColumn("_slice", F.floor(F.unix_micros("START") / width)).repartition(*keys)
    within = Window.partitionBy(*keys).orderBy("START", "STOP", "Id", "month")
    local = sliced.withColumn("_next_local", F.lead("START").over(within))
    # The slice's first stay by the window's own order.  Reading exactly the
    # window's columns keeps this branch's input identical to the window's
    # when the caller needs no more, so the shuffle above runs once and is
    # reused for both.
    first = F.min(F.struct("START", "STOP", "Id", "month"))["START"]
    firsts = sliced.groupBy(*keys).agg(first.alias("_first"))
    across = Window.partitionBy(*by).orderBy("_slice")
    following = firsts.select(*keys, F.lead("_first").over(across).alias("_next_slice_first"))
    # Every stay has a START, so a null local lead marks the last stay of its slice.
    return (
        local.join(following, keys, "left")
        .withColumn("next_start", F.coalesce("_next_local", "_next_slice_first"))
        .select(*stays.columns, "next_start")
    )


def readmission_events(stays_with_next: DataFrame, lo: float = 2.0, hi: float = 30.0) -> DataFrame:
    """``readmit`` when the next admission follows discharge by ``lo..hi`` days."""
    gap = days_between(F.col("STOP"), F.col("next_start"))
    return stays_with_next.withColumn("gap_days", gap).withColumn(
        "readmit",
        F.coalesce(F.col("gap_days").between(float(lo), float(hi)), F.lit(False)),
    )


def readmission_labels(events: DataFrame, by: tuple[str, ...] = ("patient_token",)) -> DataFrame:
    """One 0/1 label per patient with a qualifying stay."""
    return events.groupBy(*by).agg(
        F.bool_or("readmit").cast("int").alias("readmit_30d")
    )


def label_patients(
    masked_encounters: DataFrame,
    min_los: float = 2.0,
    lo: float = 2.0,
    hi: float = 30.0,
    by: tuple[str, ...] = ("patient_token",),
) -> DataFrame:
    """Masked encounters to readmission labels: stays, next stay, events, any.

    ``by`` names the patient key; a backfill passes ``("as_of",
    "patient_token")`` to label every cutoff in the same plan.
    """
    stays = qualifying_stays(masked_encounters, min_los, keep=by)
    return readmission_labels(readmission_events(next_admission(stays, by), lo, hi), by)
