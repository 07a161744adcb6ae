"""Statistics of the model inputs over time, against each cutoff computed by itself."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortflow.operators import drift
from cohortflow.operators import preprocessing as prep
from cohortflow.plans import audit_jobs, feature_jobs
from cohortflow.plans.cohort import Cohort


def _expected(features) -> dict:
    """Statistics of one feature table: (feature, level) to missing share, median, mean, scale and share."""
    rows = features.select(*prep.NUMERIC, *prep.CATEGORICAL).checkpoint(eager=True)
    stats, total = prep.fit_stats(rows), rows.count()
    found = {}
    for name in (*prep.NUMERIC, *prep.CATEGORICAL):
        counts = Counter(r[0] for r in rows.select(name).collect())
        missing = counts.pop(None, 0)
        if name in stats.numeric:
            found[name, None] = (missing / total, *stats.numeric[name], None)
        elif name in stats.categorical:
            fill, levels = stats.categorical[name]
            for level in levels:
                found[name, level] = (missing / total, None, None, None, (counts[level] + missing * (level == fill)) / total)
        else:
            found[name, None] = (1.0, None, None, None, None)
    return found


def _by_cutoff(table) -> dict:
    found = defaultdict(dict)
    for r in table.collect():
        assert (r["feature"], r["level"]) not in found[r["as_of"]]
        found[r["as_of"]][r["feature"], r["level"]] = (r["missing_share"], r["median"], r["mean"], r["scale"], r["share"])
    return found


def _assert_equal(found: dict, expected: dict) -> None:
    assert set(found) == set(expected)
    for key, values in expected.items():
        assert [v is None for v in found[key]] == [v is None for v in values], key
        assert [v for v in found[key] if v is not None] == pytest.approx([v for v in values if v is not None], rel=1e-9), key


def test_each_cutoff_equals_its_own_snapshot(spark, sf0001):
    found = _by_cutoff(feature_jobs.feature_drift_by_cutoff(spark, sf0001))
    months = sorted(found)
    assert len(months) > 10
    for month in (months[0], months[7], months[-1]):
        _assert_equal(found[month], _expected(Cohort(spark, sf0001).features(month)))


def test_late_patients_constant_and_missing_values(spark):
    # Made-up patients: one is delivered after its encounters, one again later, and no income is known.
    people = spark.createDataFrame(
        [("a", "202502", None, 5.0), ("b", "202501", "M", 5.0), ("b", "202503", "S", 7.0), (None, "202503", "S", 5.0)],
        "patient_token string, month string, MARITAL string, HEALTHCARE_EXPENSES double",
    ).selectExpr("*", "date'1980-01-01' as BIRTHDATE", "'F' as GENDER", "'r' as RACE", "'e' as ETHNICITY", "'s' as STATE",
                 "0.1D as HEALTHCARE_COVERAGE", "cast(null as double) as INCOME", "0 as delivery", "'f' as feed", "1L as line_no")
    encounters = spark.createDataFrame(
        [("a", "202501", 1, 2), ("a", "202503", 9, None), ("b", "202503", 4, 6), (None, "202501", 1, 3)],
        "patient_token string, month string, start int, stop int",
    ).selectExpr("patient_token", "month", "timestamp'2024-01-01' + make_dt_interval(start) as START",
                 "timestamp'2024-01-01' + make_dt_interval(stop) as STOP")
    conditions = spark.createDataFrame([("b", "202502")] * 3, "patient_token string, month string")
    changes = drift.value_changes(drift.feature_periods(people, encounters, conditions, dt.date(2025, 1, 1))).checkpoint()
    found = _by_cutoff(drift.feature_drift(changes, ["202412", "202501", "202502", "202503"]))
    assert set(found) == {"202501", "202502", "202503"}
    one, two, three = (found[m] for m in sorted(found))
    assert one["encounter_count", None] == (0, 0, 0, 1, None) and one["HEALTHCARE_COVERAGE", None] == (0, 0.1, 0.1, 1, None)
    assert two["encounter_count", None] == (0, 0.5, 0.5, 0.5, None)
    assert two["condition_count", None] == (0, 1.5, 1.5, 1.5, None)
    assert two["MARITAL", "M"] == (0.5, None, None, None, 1) and two["INCOME", None] == (1, None, None, None, None)
    assert three["MARITAL", "S"] == (0.25, None, None, None, 0.75)
    assert three["encounter_count", None][:3] == (0, 1, 1) and three["avg_enc_duration_days", None][1:3] == (1.5, 1.25)


def test_gap_histogram_counts_every_stay(spark, sf001):
    expected = Counter(
        (r["month"], None if r["gap_days"] is None else math.floor(r["gap_days"]), r["readmit"])
        for r in feature_jobs.readmission_events(spark, sf001).collect())
    found = feature_jobs.readmission_gap_histogram(spark, sf001).collect()
    assert {(r["month"], r["gap_day"], r["readmit"]): r["stays"] for r in found} == expected and len(found) == len(expected)


def test_numeric_summary_of_observations(spark, sf0001, scratch):
    for name in ("patients", "encounters", "conditions"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    rows = spark.read.parquet(f"{sf0001}/observations.parquet")
    # Made-up results that are easily mistaken for numbers.
    odd = F.array(*map(F.lit, ["NaN", "1e3", " 5", "5\n", "-2", "+.5", "3.", "+4.25", "٣"]))
    rows = rows.withColumn("VALUE", F.when(F.col("line_no") % 5 == 0, odd[(F.col("line_no") % 9).cast("int")]).otherwise(F.col("VALUE")))
    rows.write.parquet(f"{scratch}/observations.parquet")
    groups = defaultdict(list)
    for r in Cohort(spark, scratch).landed("observations").select("CODE", "month", "VALUE").collect():
        groups[r["CODE"], r["month"]].append(r["VALUE"])
    found = {(r["CODE"], r["month"]): r for r in audit_jobs.observation_numeric_summary(spark, scratch).collect()}
    assert set(found) == set(groups)
    for key, texts in groups.items():
        numbers = sorted(float(t) for t in texts if t is not None and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t))
        row = found[key]
        assert (row["observations"], row["numeric_values"]) == (len(texts), len(numbers))
        if not numbers:
            assert row["mean"] is row["p05"] is row["p50"] is row["p95"] is None
            continue
        assert row["mean"] == pytest.approx(sum(numbers) / len(numbers))
        for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            rank, slack = math.ceil(q * len(numbers)), max(1, 0.01 * len(numbers))
            low, high = max(1, math.ceil(rank - slack)), min(len(numbers), math.floor(rank + slack))
            assert numbers[low - 1] <= row[name] <= numbers[high - 1]
