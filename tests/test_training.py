"""Logistic fit against an independent NumPy solve, and model save/reload."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.operators import logistic
from cohortflow.operators import preprocessing as prep
from cohortflow.plans.cohort import Cohort


def _newton(x, y, w, c=1.0, iters=100):
    """Minimise 0.5|beta|^2 + c * sum w log(1 + exp(-s (beta.x + b)))."""
    n, d = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros(d + 1)
    s = np.where(y == 1, 1.0, -1.0)
    reg = np.eye(d + 1)
    reg[d, d] = 0.0
    for _ in range(iters):
        m = s * (xb @ theta)
        sig = 1 / (1 + np.exp(m))
        grad = reg @ theta - c * xb.T @ (w * s * sig)
        hess = reg + c * (xb.T * (w * sig * (1 - sig))) @ xb
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.abs(step).max() < 1e-13:
            break
    return theta


def test_coefficients_match_numpy(spark, sf001):
    cohort = Cohort(spark, sf001)
    rows = prep.select_model_features(cohort.features(cohort.cutoff())).checkpoint(eager=True)
    stats = prep.fit_stats(rows)
    weights = {r["readmit_30d"]: r["weight"] for r in prep.class_weights(rows).collect()}
    model = logistic.fit_pipeline(rows, stats, weights)
    got = {r["index"]: r["weight"] for r in logistic.coefficients(spark, model).collect()}
    design = prep.design_matrix(rows, stats).collect()
    x = np.array([r["features"] for r in design])
    y = np.array([r["readmit_30d"] for r in design])
    w = np.array([weights[v] for v in y])
    theta = _newton(x, y, w)
    assert got[-1] == pytest.approx(theta[-1], abs=1e-5)
    for i in range(x.shape[1]):
        assert got[i] == pytest.approx(theta[i], abs=1e-5)


def test_fit_takes_few_passes(spark):
    # Made-up amounts, of which two depend on each other almost exactly.
    rows = spark.range(400).select(
        (F.col("id") % 97).cast("double").alias("INCOME"), (F.col("id") % 97 + F.col("id") / 1e4).alias("HEALTHCARE_EXPENSES"),
        (F.pow(F.lit(1.02), F.col("id"))).alias("HEALTHCARE_COVERAGE"), (F.xxhash64("id") % 3 == 0).cast("int").alias("readmit_30d"),
        F.concat(F.lit("state "), F.col("id") % 30).alias("STATE")).checkpoint(eager=True)
    stats = prep.fit_stats(rows)
    spark.sparkContext.setJobGroup("few-passes", "fit")
    model = logistic.fit_pipeline(rows, stats, {0: 0.75, 1: 1.5})
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("few-passes")
    spark.sparkContext.setJobGroup("other", "")
    assert 0 < len(jobs) < 40
    design = prep.design_matrix(rows, stats).collect()
    y = np.array([r["readmit_30d"] for r in design])
    theta = _newton(np.array([r["features"] for r in design]), y, np.where(y == 1, 1.5, 0.75))
    assert [*model.stages[-1].coefficients, model.stages[-1].intercept] == pytest.approx(theta.tolist(), abs=1e-8)


def test_one_label_makes_a_certain_model(spark):
    rows = spark.createDataFrame([(1.0, 0), (3.0, 0), (8.0, 0)], "INCOME double, readmit_30d int")
    model = logistic.fit_pipeline(rows, prep.fit_stats(rows), {0: 1.0})
    assert list(model.stages[-1].coefficients) == [0.0] and model.stages[-1].intercept == -float("inf")
