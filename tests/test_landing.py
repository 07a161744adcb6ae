"""Landing rules, write modes, snapshots and cutoffs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortflow.functions.months import MonthError
from cohortflow.sources import landing, snapshot
from cohortflow.sources.tables import CONDITIONS, PATIENTS

SCHEMA = "Id string, HEALTHCARE_EXPENSES double, INCOME double, month string, delivery int, feed string, line_no bigint"


def _patients(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_append_rule_keeps_first_row_per_id(spark):
    rows = [
        ("a", 1.0, 10.0, "202501", 0, "s1", 1),
        ("b", 2.0, 20.0, "202501", 0, "s1", 2),
        # Re-sent in an append with another value: the earlier row wins.
        ("a", 9.0, None, "202501", 1, "s1", 1),
        ("c", 3.0, 30.0, "202501", 1, "s2", 1),
        (None, 4.0, 40.0, "202501", 1, "s2", 2),
        (None, 5.0, 50.0, "202501", 1, "s2", 3),
        # No append in 202502: repeats stay.
        ("d", 6.0, 60.0, "202502", 0, "s1", 1),
        ("d", 7.0, 70.0, "202502", 0, "s1", 2),
        # Stray folders never land.
        ("e", 8.0, 80.0, "v1", 0, "s1", 1),
        ("e", 8.0, 80.0, "202613", 0, "s1", 1),
        ("e", 8.0, 80.0, "20261", 0, "s1", 1),
    ]
    raw = _patients(spark, rows)
    landed = landing.landed_rows(raw, PATIENTS)
    got = sorted(((r["Id"], r["HEALTHCARE_EXPENSES"], r["month"]) for r in landed.collect()), key=str)
    assert got == sorted([
        ("a", 1.0, "202501"), ("b", 2.0, "202501"), ("c", 3.0, "202501"), (None, 4.0, "202501"),
        ("d", 6.0, "202502"), ("d", 7.0, "202502"),
    ], key=str)
    discards = landing.append_discards(raw, PATIENTS).collect()
    reasons = sorted(((r["reason"], r["month"], r["kept_line_no"]) for r in discards), key=str)
    assert reasons == sorted([
        ("duplicate_id", "202501", 1), ("duplicate_id", "202501", 2),
        ("invalid_month", "v1", None), ("invalid_month", "202613", None), ("invalid_month", "20261", None),
    ], key=str)
    # Landed and discarded rows together are the raw rows, each once.
    assert landed.count() + len(discards) == raw.count()


def test_tables_without_an_id_keep_every_row(spark):
    rows = [("2024-01-01", "p", "e", "c", "d", "202501", 0, "s", 1), ("2024-01-01", "p", "e", "c", "d", "202501", 1, "s", 1)]
    df = spark.createDataFrame(rows, "START string, PATIENT string, ENCOUNTER string, CODE string, DESCRIPTION string, month string, delivery int, feed string, line_no bigint")
    assert landing.landed_rows(df, CONDITIONS).count() == 2


def test_write_modes(spark, scratch):
    path = f"{scratch}/patients"
    first = _patients(spark, [("a", 1.0, 1.0, "202501", 0, "s", 1), ("b", 2.0, 2.0, "202502", 0, "s", 1)])
    assert landing.land_table(spark, first, PATIENTS, path) == ["202501", "202502"]
    with pytest.raises(landing.LandingError):
        landing.land_table(spark, first, PATIENTS, path)
    with pytest.raises(landing.LandingError):
        landing.land_table(spark, first, PATIENTS, path, overwrite=True, append=True)
    late = _patients(spark, [("a", 9.0, None, "202501", 1, "s", 1), ("z", 3.0, 3.0, "202501", 1, "s", 2)])
    landing.land_table(spark, late, PATIENTS, path, append=True)
    back = landing.read_landed(spark, path, first.schema)
    got = sorted((r["Id"], r["HEALTHCARE_EXPENSES"], r["month"]) for r in back.collect())
    assert got == [("a", 1.0, "202501"), ("b", 2.0, "202502"), ("z", 3.0, "202501")]
    # Overwrite replaces only the months it brings.
    again = _patients(spark, [("q", 5.0, 5.0, "202501", 0, "s", 1)])
    landing.land_table(spark, again, PATIENTS, path, overwrite=True)
    got = sorted((r["Id"], r["month"]) for r in landing.read_landed(spark, path, first.schema).collect())
    assert got == [("b", "202502"), ("q", "202501")]
    bad = _patients(spark, [("x", 1.0, 1.0, "202613", 0, "s", 1)])
    with pytest.raises(landing.LandingError):
        landing.land_table(spark, bad, PATIENTS, path, overwrite=True)


def test_cutoffs(spark):
    df = _patients(spark, [("a", 1.0, 1.0, "202503", 0, "s", 1), ("b", 1.0, 1.0, "202505", 0, "s", 1)])
    tables = {"patients": df}
    assert snapshot.latest_cutoff(tables) == "202505"
    assert snapshot.resolve_cutoff(tables, "202504") == "202504"
    assert snapshot.select_as_of(df, "202504").count() == 1
    with pytest.raises(MonthError):
        snapshot.resolve_cutoff(tables, "202513")
    with pytest.raises(snapshot.SnapshotError):
        snapshot.resolve_cutoff(tables, "202412")
    empty = df.where(F.lit(False))
    with pytest.raises(snapshot.SnapshotError):
        snapshot.latest_cutoff({"patients": empty})


def test_snapshot_filter_reaches_the_scan(spark, sf001):
    from cohortflow.plans.cohort import Cohort

    cohort = Cohort(spark, sf001)
    plan = cohort.snapshot("observations", "202506")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "202506" in plan


def test_repeated_append_changes_nothing_and_keeps_all_columns(spark, scratch):
    path = f"{scratch}/patients"
    columns = "Id string, NOTE string, month string, delivery int, feed string, line_no long"
    first = spark.createDataFrame([("a", "kept", "202501", 0, "x", 1), ("a", "copy", "202501", 0, "x", 2)], columns)
    late = spark.createDataFrame([("b", "202501", 1, "x", 1)], "Id string, month string, delivery int, feed string, line_no long")
    landing.land_table(spark, first, PATIENTS, path)
    landing.land_table(spark, first, PATIENTS, path, append=True)
    assert spark.read.parquet(path).count() == 2
    for _ in range(2):
        landing.land_table(spark, late, PATIENTS, path, append=True)
        rows = {(r["Id"], r["NOTE"]) for r in spark.read.parquet(path).collect()}
        assert rows == {("a", "kept"), ("b", None)}
        assert spark.read.parquet(path).count() == 2


def test_discards_stay_on_record(spark, scratch):
    path, record = f"{scratch}/patients", f"{scratch}/discards"
    first = _patients(spark, [("a", 1.0, 1.0, "202501", 0, "s", 1), ("a", 2.0, 2.0, "202501", 0, "s", 2), ("b", 1.0, 1.0, "202502", 0, "s", 1)])
    late = _patients(spark, [("a", 9.0, None, "202501", 1, "s", 1), ("c", 3.0, 3.0, "202501", 1, "s", 2)])
    later = _patients(spark, [("b", 4.0, 4.0, "202502", 1, "s", 1)])
    expected = []
    for rows, left_out in ((first, []), (late, [("202501", 0, 2, 1), ("202501", 1, 1, 1)]), (late, []), (later, [("202502", 1, 1, 1)])):
        landing.land_table(spark, rows, PATIENTS, path, append=True, discards=record)
        expected += left_out
        found = spark.read.parquet(record).select("month", "delivery", "line_no", "kept_line_no").collect()
        assert sorted(tuple(r) for r in found) == expected
    assert spark.read.parquet(path).count() == 3
