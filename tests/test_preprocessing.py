"""Fitted statistics, the exact split and the design matrix."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F
from cohortflow.operators import preprocessing as prep


def test_median_mean_scale(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "age_years double")
    median, mean, scale = prep.fit_numeric(df)["age_years"]
    assert median == 2.5
    no_null = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "age_years double")
    _, mean, scale = prep.fit_numeric(no_null)["age_years"]
    assert mean == pytest.approx(4.0) and scale == pytest.approx(3.535534, abs=1e-6)


def test_constant_and_empty_columns(spark):
    df = spark.createDataFrame([(5.0, None), (5.0, None)], "INCOME double, age_years double")
    stats = prep.fit_numeric(df)
    assert stats == {"INCOME": (5.0, 5.0, 1.0)}


def test_lowest_hashes_go_to_test(spark):
    rows = spark.range(3000).select("id", (F.col("id") % 7 == 0).cast("int").alias("readmit_30d"))
    split = prep.stratified_split(rows, identity=["id"]).withColumn("hash", F.xxhash64(F.lit(42), "id")).collect()
    assert sorted(r["id"] for r in split) == list(range(3000))
    for label, quota in prep.test_quotas({0: 2571, 1: 429}, 0.2).items():
        ordered_rows = sorted((r["hash"], r["split"]) for r in split if r["readmit_30d"] == label)
        assert [s for _, s in ordered_rows] == ["test"] * quota + ["train"] * (len(ordered_rows) - quota)


def test_mode_and_levels(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), (None,), (None,)], "GENDER string")
    fill, levels = prep.fit_categorical(df)["GENDER"]
    assert fill == "a" and levels == ["a", "b"]


def test_one_hot_unseen_is_all_zeros(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",)], "GENDER string")
    stats = prep.fit_stats(train)
    test = spark.createDataFrame([("a",), ("c",), ("z",)], "GENDER string")
    got = [r["features"] for r in prep.design_matrix(test, stats, target=None).collect()]
    assert got == [[1.0, 0.0, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, 0.0]]


def test_levels_keep_case_and_space_in_code_point_order(spark):
    # Made-up category spellings for the test.
    df = spark.createDataFrame([("ohio",), ("Ohio",), ("Ohio ",), ("Ö",), ("Z",)], "STATE string")
    _, levels = prep.fit_categorical(df)["STATE"]
    assert levels == sorted(["ohio", "Ohio", "Ohio ", "Ö", "Z"])


def test_quotas():
    assert prep.test_quotas({0: 90, 1: 10}, 0.2) == {0: 18, 1: 2}
    assert sum(prep.test_quotas({0: 8, 1: 7}, 0.2).values()) == 3
    assert prep.test_quotas({0: 5}, 0.2) == {None: 1}
    with pytest.raises(prep.ModelInputError):
        prep.test_quotas({0: 10, 1: 1}, 0.2)


def _split(spark, rows):
    df = spark.createDataFrame(rows, "k string, x double, readmit_30d int")
    return df


def test_split_is_exact_disjoint_and_stable(spark):
    rng = random.Random(5)
    rows = [(f"r{i}", rng.random(), int(rng.random() < 0.15)) for i in range(997)]
    # A block of identical rows: they are interchangeable but counted exactly.
    rows += [("dup", 0.5, 0)] * 40
    df = _split(spark, rows)
    n = len(rows)
    a = prep.stratified_split(df, 0.2, 42)
    counts = {(r["readmit_30d"], r["split"]): r["c"] for r in a.groupBy("readmit_30d", "split").agg(F.count("*").alias("c")).collect()}
    pos = sum(1 for r in rows if r[2] == 1)
    quotas = prep.test_quotas({0: n - pos, 1: pos}, 0.2)
    assert counts[(1, "test")] == quotas[1] and counts[(0, "test")] == quotas[0]
    assert a.count() == n
    b = prep.stratified_split(df.repartition(5).orderBy(F.rand(1)), 0.2, 42)
    assert sorted(a.collect()) == sorted(b.collect())
    c = prep.stratified_split(df, 0.2, 43)
    assert sorted(a.collect()) != sorted(c.collect())


def test_class_weights(spark):
    df = spark.createDataFrame([(0,)] * 8 + [(1,)] * 2, "readmit_30d int")
    got = {r["readmit_30d"]: r["weight"] for r in prep.class_weights(df).collect()}
    assert got[0] == pytest.approx(10 / 16) and got[1] == pytest.approx(10 / 4)


def test_select_requires_target(spark):
    with pytest.raises(prep.ModelInputError):
        prep.select_model_features(spark.createDataFrame([(1.0,)], "age_years double"))
    with pytest.raises(prep.ModelInputError):
        prep.select_model_features(spark.createDataFrame([(1,)], "readmit_30d int"))
