"""Records that contradict each other: impossible times, and links that lead nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.dates import utc_date
from cohortflow.sources.tables import PROVENANCE


def _life_dates(patients: DataFrame) -> DataFrame:
    """Birth and death of each patient, from the row first in file order."""
    return patients.where(F.col("Id").isNotNull()).groupBy(F.col("Id").alias("_person")).agg(
        F.min_by(F.struct("BIRTHDATE", "DEATHDATE"), F.struct(*PROVENANCE)).alias("_life"))


def _with_encounter_links(rows: DataFrame, encounters: DataFrame) -> DataFrame:
    """Add ``_known`` (the encounter exists) and ``_own`` (it exists for this patient)."""
    ids = encounters.select(F.col("Id").alias("_id")).distinct().withColumn("_known", F.lit(True))
    pairs = encounters.select(F.col("Id").alias("_id2"), F.col("PATIENT").alias("_patient")).distinct().withColumn("_own", F.lit(True))
    return rows.join(ids, F.col("ENCOUNTER") == F.col("_id"), "left").join(
        pairs, (F.col("ENCOUNTER") == F.col("_id2")) & (F.col("PATIENT") == F.col("_patient")), "left")


def record_conflicts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per encounter, condition or observation row and problem it has.

    ``tables`` holds the four clinical tables with typed dates.  Problems are
    ``stop_before_start``, ``unknown_encounter``, ``other_patient`` (the encounter
    belongs to somebody else), ``before_birth`` and ``after_death``.  A missing
    date or patient is no conflict; a missing encounter id is an unknown one.
    Only ids, dates and the place in the drops are shuffled.
    """
    life = _life_dates(tables["patients"])
    found = []
    for name in ("encounters", "conditions", "observations"):
        rows = tables[name]
        problems = {}
        start, stop = ("DATE", None) if name == "observations" else ("START", "STOP")
        day = F.col("START") if name == "conditions" else utc_date(F.col(start))
        rows = rows.select(*PROVENANCE, "PATIENT", *[c for c in ("ENCOUNTER", start, stop) if c in rows.columns])
        if stop:
            problems["stop_before_start"] = F.col(stop) < F.col(start)
        if name != "encounters":
            rows = _with_encounter_links(rows, tables["encounters"])
            problems["unknown_encounter"] = F.col("_known").isNull()
            problems["other_patient"] = F.col("_known").isNotNull() & F.col("_own").isNull()
        problems["before_birth"] = day < F.col("_life.BIRTHDATE")
        problems["after_death"] = day > F.col("_life.DEATHDATE")
        named = F.array_compact(F.array(*[F.when(wrong, F.lit(problem)) for problem, wrong in problems.items()]))
        found.append(rows.join(life, F.col("PATIENT") == F.col("_person"), "left").select(
            F.lit(name).alias("table_name"), *PROVENANCE, F.explode(named).alias("problem")))
    return reduce(DataFrame.unionByName, found)
