"""Readmission labels on hand-built stays, including the boundary cases."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortflow.operators import stays

BASE = dt.datetime(2024, 1, 1)
SECOND = dt.timedelta(seconds=1)


def _t(days):
    return BASE + dt.timedelta(days=days) if days is not None else None


CASES = [
    ("gap and stay exactly 2 days", [(0, 2), (4, 6)], 1),
    ("gap exactly 30 days", [(0, 2), (32, 34)], 1),
    ("gap one second too long", [(0, 2), ((32, 1), 35)], 0),
    ("gap one second too short", [(0, 2), ((4, -1), 7)], 0),
    ("first stay too short", [(0, (2, -1)), (10, 13)], 0),
    ("return stay too short", [(0, 3), (10, 11)], 0),
    ("short stay in between is skipped", [(0, 3), (4, 5), (10, 13)], 1),
    ("single stay", [(0, 3)], 0),
    ("nested stay hides the pair", [(0, 40), (5, 8), (45, 48)], 0),
    ("only adjacent stays count", [(0, 3), (4, 7), (8, 11)], 0),
    ("duplicate row", [(0, 3), (0, 3), (10, 13)], 1),
    ("equal starts ordered by stop", [(0, 3), (0, 9), (10, 13)], 0),
    ("return stay still open", [(0, 3), (10, None)], 0),
]


def _time(v):
    if isinstance(v, tuple):
        return _t(v[0]) + v[1] * SECOND
    return _t(v)


@pytest.fixture(scope="module")
def labels(spark):
    rows = []
    for i, (name, stay_list, _) in enumerate(CASES):
        for j, (a, b) in enumerate(stay_list):
            rows.append((f"tok{i}", f"e{i}-{j}", _time(a), _time(b), "inpatient", "202401"))
    # Odd rows: other classes and spellings never qualify, nor does a null token.
    rows.append(("tok0", "x1", _t(1), _t(1.5), "ambulatory", "202401"))
    rows.append(("tok1", "x2", _t(3), _t(5), "inpatient ", "202401"))
    rows.append((None, "x3", _t(0), _t(3), "inpatient", "202401"))
    rows.append(("tokU", "x4", _t(0), _t(3), "INPATIENT", "202401"))
    rows.append(("tokU", "x5", _t(5), _t(8), "Inpatient", "202401"))
    df = spark.createDataFrame(
        rows, "patient_token string, Id string, START timestamp, STOP timestamp, ENCOUNTERCLASS string, month string"
    )
    return {r["patient_token"]: r["readmit_30d"] for r in stays.label_patients(df).collect()}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_label_case(labels, index):
    name, _, expected = CASES[index]
    assert labels[f"tok{index}"] == expected, name


def test_case_insensitive_class_and_no_null_token(labels):
    assert labels["tokU"] == 1
    assert None not in labels


def test_labels_survive_repartitioning(spark, sf0001):
    from cohortflow.plans.cohort import Cohort

    cohort = Cohort(spark, sf0001)
    enc = cohort.masked("encounters", cohort.cutoff())
    a = sorted(stays.label_patients(enc).collect())
    b = sorted(stays.label_patients(enc.repartition(7, "Id")).collect())
    assert a == b


def _plain_next(df):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    w = Window.partitionBy("patient_token").orderBy("START", "STOP", "Id", "month")
    return df.withColumn("next_start", F.lead("START").over(w))


def _next_rows(df):
    return sorted(
        (r["patient_token"], r["Id"], r["month"], r["START"], r["STOP"], r["next_start"]) for r in df.collect()
    )


@pytest.fixture(scope="module")
def busy_stays(spark):
    """One patient with most stays, spread over years; ties, equal starts, pre-1970 starts."""
    import random

    rng = random.Random(7)
    rows = []
    for k in range(600):
        start = BASE + dt.timedelta(days=rng.randint(-20000, 900), hours=rng.randint(0, 23))
        rows.append(("hot", f"h{k}", start, start + dt.timedelta(days=rng.choice([2, 3, 5])), "202401"))
    # Repeated starts, one of them repeated whole in another month.
    rows.append(("hot", "r1", _t(10), _t(12), "202401"))
    rows.append(("hot", "r2", _t(10), _t(14), "202401"))
    rows.append(("hot", "r1", _t(10), _t(12), "202402"))
    # Stays on both sides of a slice edge and a patient with a single stay.
    rows += [("cold", "c1", _t(29.9), _t(32), "202401"), ("cold", "c2", _t(30.1), _t(33), "202401")]
    rows.append(("lone", "l1", _t(5), _t(8), "202401"))
    return spark.createDataFrame(rows, "patient_token string, Id string, START timestamp, STOP timestamp, month string")


@pytest.mark.parametrize("slice_days", [1, 7, 30, 100000])
def test_sliced_next_admission_equals_one_window(busy_stays, slice_days):
    expected = _next_rows(_plain_next(busy_stays))
    got = _next_rows(stays.next_admission(busy_stays, slice_days=slice_days))
    assert got == expected


def test_sliced_next_admission_on_sample_tables(spark, sf0001):
    from cohortflow.plans.cohort import Cohort

    cohort = Cohort(spark, sf0001)
    qualifying = stays.qualifying_stays(cohort.masked("encounters", cohort.cutoff()))
    assert _next_rows(stays.next_admission(qualifying)) == _next_rows(_plain_next(qualifying))
