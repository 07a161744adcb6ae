"""Keyed tokens, keyed date offsets, masking and the leak audit."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F
from cohortflow.functions.hashing import hmac_sha256_hex, shift_offset_days
from cohortflow.operators import privacy
from cohortflow.plans import feature_jobs
from cohortflow.sources.tables import PATIENTS
from tests.conftest import SECRET

TOKEN_123 = "9de09bed1fdf3b020a272e77c545e5674a1bcb7639802126453b18ec4b1c10df"
TOKEN_P1 = "94e2008976434845328a957898a2fbda701908831241a01259a6b3a32919d72e"


def test_known_tokens_and_offsets(spark):
    df = spark.createDataFrame([("123",), ("p1",), (None,)], "Id string")
    out = df.select(
        "Id", hmac_sha256_hex(F.col("Id"), SECRET).alias("t")
    ).withColumn("o", shift_offset_days(F.col("t"), SECRET, 365))
    got = {r["Id"]: (r["t"], r["o"]) for r in out.collect()}
    assert got["123"] == (TOKEN_123, 332)
    assert got["p1"] == (TOKEN_P1, 358)
    assert got[None] == (None, None)


@pytest.mark.parametrize("secret", ["k", "x" * 64, "long-" * 30, "ключ-ü"])
def test_hmac_matches_standard_library(spark, secret):
    ids = ["123", "p1", "", "ünïcödé", "a" * 200]
    df = spark.createDataFrame([(i,) for i in ids], "Id string")
    got = {r["Id"]: r["t"] for r in df.select("Id", hmac_sha256_hex(F.col("Id"), secret).alias("t")).collect()}
    for i in ids:
        assert got[i] == hmac.new(secret.encode(), i.encode(), hashlib.sha256).hexdigest()


def test_masking_one_row_drops_identifiers(spark):
    # A made-up patient row for the test.
    row = ("p1", "John", "Doe", "111-22-3333", "D123", "P123", "X", 1.0, 2.0, "2000-01-01", "M", "MA", "202601", 0, "s", 1)
    cols = "Id string, FIRST string, LAST string, SSN string, DRIVERS string, PASSPORT string, ADDRESS string, LAT double, LON double, BIRTHDATE string, GENDER string, STATE string, month string, delivery int, feed string, line_no bigint"
    df = spark.createDataFrame([row], cols)
    from cohortflow.sources.typed import typed

    masked = privacy.mask_patients(typed(df, PATIENTS), PATIENTS, SECRET, "202601")
    assert masked.columns == [
        "patient_token", "BIRTHDATE", "GENDER", "STATE", "month", "delivery", "feed", "line_no", "as_of"
    ]
    r = masked.collect()[0]
    assert r["patient_token"] == TOKEN_P1
    # 2000-01-01 moved forward by the offset of p1 (358 days).
    assert str(r["BIRTHDATE"]) == "2000-12-24"


def test_leak_check_counts_a_planted_identifier(spark):
    # Made-up identifier values for the test.
    masked = {"notes": spark.createDataFrame([("ssn-1",), ("ok",), ("ssn-1",)], "note string")}
    ids = spark.createDataFrame([("ssn-1",)], "value string")
    got = privacy.leaked_cells(spark, masked, ids).collect()
    assert [(r["column_name"], r["leaked_cells"]) for r in got] == [("note", 2)]


def test_shifting_preserves_durations(spark, sf0001):
    masked = feature_jobs.encounter_durations(spark, sf0001)
    from cohortflow.functions.dates import days_between, parse_iso_timestamp
    from cohortflow.plans.cohort import Cohort

    cohort = Cohort(spark, sf0001)
    raw = cohort.snapshot("encounters", cohort.cutoff()).select(
        "month", "delivery", "feed", "line_no",
        days_between(parse_iso_timestamp(F.col("START")), parse_iso_timestamp(F.col("STOP"))).alias("raw_days"),
        "PATIENT",
    )
    joined = masked.join(raw, ["month", "delivery", "feed", "line_no"])
    with_token = joined.where(F.col("patient_token").isNotNull() & F.col("raw_days").isNotNull())
    assert with_token.count() > 0
    assert with_token.where(F.abs(F.col("duration_days") - F.col("raw_days")) > 1e-9).count() == 0
    # Orphans keep their rows but lose their dates.
    orphans = joined.where(F.col("patient_token").isNull())
    assert orphans.where(F.col("duration_days").isNotNull()).count() == 0
