"""Episodes of linked stays, conflicting records, condition pairs and explained scores on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cohortflow.functions.dates import parse_iso_timestamp
from cohortflow.operators import episodes
from cohortflow.operators.comorbidity import comorbidity_readmission
from cohortflow.plans.cohort import Cohort
from cohortflow.sources import landing

DAY0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
STAYS = "patient_token string, ENCOUNTERCLASS string, START timestamp, STOP timestamp"


def _at(days: float) -> dt.datetime:
    return DAY0 + dt.timedelta(days=days)


def _plain_episodes(stays: set[tuple[float, float]]) -> list[tuple[float, float, int]]:
    found: list[list] = []
    for start, stop in sorted(stays):
        if found and start - found[-1][1] < 2:
            found[-1][1:] = [max(found[-1][1], stop), found[-1][2] + 1]
        else:
            found.append([start, stop, 1])
    return [tuple(e) for e in found if e[1] - e[0] >= 2]


def test_episodes_equal_a_plain_merge_however_the_work_is_sliced(spark):
    rng = random.Random(5)
    stays = {p: {(s := rng.randrange(4000) / 4, s + rng.choice((0, 0.5, 2, 3, 45))) for _ in range(n)} for p, n in (("busy", 90), ("calm", 4))}
    rows = [(p, "Inpatient", _at(a), _at(b)) for p, found in stays.items() for a, b in found]
    # Repeated, unfinished, reversed, unowned and outpatient stays change nothing.
    rows += rows[:20] + [
        ("calm", "inpatient", _at(1), None), ("calm", "inpatient", _at(9), _at(1)),
        (None, "inpatient", _at(1), _at(9)), ("calm", "wellness", _at(0), _at(999)), ("calm", None, _at(0), _at(999))]
    df = spark.createDataFrame(rows, STAYS)
    expected = sorted((p, _at(a), _at(b), n) for p, found in stays.items() for a, b, n in _plain_episodes(found))
    for slice_days in (1, 30, 5000):
        got = episodes.hospital_episodes(df, slice_days=slice_days).select(
            "patient_token", *[F.unix_micros(c).alias(c) for c in ("admitted_at", "discharged_at")], "stays", "next_admitted_at", "readmit").collect()
        micros = lambda t: int(t.timestamp() * 1_000_000)
        assert sorted((r[0], r[1], r[2], r[3]) for r in got) == [(p, micros(a), micros(b), n) for p, a, b, n in expected]
        assert sum(r["next_admitted_at"] is None for r in got) == len(stays)


def test_a_gap_of_exactly_two_days_separates_and_thirty_readmits(spark):
    rows = [("a", "inpatient", _at(a), _at(b)) for a, b in ((0, 3), (5, 8), (38, 41), (71.5, 80))]
    got = episodes.hospital_episodes(spark.createDataFrame(rows, STAYS)).orderBy("admitted_at").collect()
    assert [r["readmit"] for r in got] == [True, True, False, False]


def test_condition_pairs_count_each_patient_once(spark):
    conditions = spark.createDataFrame(
        [("a", "x"), ("a", "x"), ("a", "y"), ("b", "x"), ("c", "y"), (None, "x"), ("a", None)], "patient_token string, CODE string")
    labels = spark.createDataFrame([("a", 1), ("b", 0), ("d", 0), ("e", 0)], "patient_token string, readmit_30d int")
    got = {(r[0], r[1]): tuple(r)[2:] for r in comorbidity_readmission(conditions, labels).collect()}
    assert got == {("x", "x"): (2, 1, 0.5, 2.0), ("x", "y"): (1, 1, 1.0, 4.0), ("y", "y"): (1, 1, 1.0, 4.0)}
    none = comorbidity_readmission(conditions, labels.where("readmit_30d = 0")).collect()
    assert [tuple(r) for r in none] == [("x", "x", 1, 0, 0.0, None)]
    assert comorbidity_readmission(conditions, labels.limit(0)).count() == 0


def test_times_in_utc_parse_in_both_spellings(spark):
    texts = ["2024-03-05T10:12:00Z", "2024-03-05T10:12:00+00:00", "2024-03-05T10:12:00.5+00:00", "2024-03-05T10:12:00+02:00", "2024-03-05T10:12:00"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(F.unix_micros(parse_iso_timestamp(F.col("t")))).collect()]
    assert got[0] == got[1] == got[2] - 500_000 and got[3:] == [None, None]


def test_a_snapshot_reads_its_own_months_only(spark, sf001, monkeypatch):
    seen = []
    original = landing.append_months
    monkeypatch.setattr(landing, "append_months", lambda df: seen.append(original(df)) or seen[-1])
    cohort = Cohort(spark, sf001)
    rows = cohort.snapshot("encounters", cohort.cutoff("202504"))
    assert rows.agg(F.max("month")).first()[0] == "202504"
    # Also the search for appended months stops at the cutoff.
    assert seen == [["202504"]]
