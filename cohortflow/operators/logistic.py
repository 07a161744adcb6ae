"""Class-weighted L2 logistic regression, as a saved Spark ML pipeline.

The objective is ``0.5 |beta|^2 + C * sum_i w_i * log(1 + exp(-s_i (beta.x_i + b)))``
with an unpenalised intercept.  It is strictly convex, so Newton steps reach its
one optimum in a few passes over the rows, however the features are correlated.
A pass adds up the loss, its gradient and its second derivatives in every task;
only their sums, whose number depends on the features alone, reach the driver.

The fitted pipeline is ``SQLTransformer`` (the frozen design expressions) ->
``VectorAssembler`` -> ``LogisticRegressionModel``: built-in stages only, so
it saves, loads and scores batch or streaming DataFrames unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.preprocessing import TARGET, FittedStats, design_columns_sql, design_matrix

#: A Newton step this small, relative to the coefficients, is the last: the error left is about its square.
LAST_STEP = 1e-6


def design_stages(stats: FittedStats) -> list:
    exprs = design_columns_sql(stats)
    names = [f"_x{i}" for i in range(len(exprs))]
    statement = "SELECT *, " + ", ".join(f"{e} AS {n}" for e, n in zip(exprs, names)) + " FROM __THIS__"
    return [
        SQLTransformer(statement=statement),
        VectorAssembler(inputCols=names, outputCol="features"),
    ]


def loss_sums(rows: DataFrame, theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Weighted log loss of ``rows`` at ``theta`` (coefficients, then intercept), its gradient and second derivatives.

    ``rows`` holds ``features``, a 0/1 ``label`` and its ``weight``.
    """
    n = len(theta)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, gradient, curvature = 0.0, np.zeros(n), np.zeros((n, n))
        for batch in batches:
            x = np.ones((batch.num_rows, n))
            x[:, :-1] = batch.column(0).flatten().to_numpy().reshape(-1, n - 1)
            label, weight = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            margin = x @ theta
            loss += weight @ (np.logaddexp(0, margin) - label * margin)
            probability = 0.5 * (1 + np.tanh(0.5 * margin))
            gradient += (weight * (probability - label)) @ x
            curvature += (x * (weight * probability * (1 - probability))[:, None]).T @ x
        sums = np.concatenate([[loss], gradient, curvature.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["cell", "value"])

    found = rows.select("features", "label", "weight").mapInArrow(add, "cell long, value double").groupBy("cell").agg(
        F.sum("value").alias("value")).toArrow()
    sums = np.zeros(1 + n + n * n)
    sums[found["cell"].to_numpy()] = found["value"].to_numpy()
    return sums[0], sums[1 : n + 1], sums[n + 1 :].reshape(n, n)


def solve(rows: DataFrame, size: int, c: float = 1.0, max_iter: int = 500) -> np.ndarray:
    """The ``size`` coefficients and the intercept that minimise the objective over ``rows``."""
    theta, step, reached = np.zeros(size + 1), np.zeros(size + 1), np.inf
    penalised = np.append(np.ones(size), 0.0)
    for _ in range(max_iter):
        tried = theta - step
        loss, gradient, curvature = loss_sums(rows, tried)
        value = c * loss + 0.5 * (penalised * tried) @ tried
        if not np.isfinite(value):
            raise ValueError("the features or weights hold values that are not finite")
        if value > reached + 1e-9 * abs(reached):
            step = step / 2
            continue
        theta, reached = tried, value
        step = np.linalg.solve(c * curvature + np.diag(penalised), c * gradient + penalised * theta)
        if np.abs(step).max() <= LAST_STEP * max(1.0, np.abs(theta).max()):
            return theta - step
    return theta


def as_model(spark, size: int, theta: np.ndarray | None, labels: list[int], target: str = TARGET) -> LogisticRegressionModel:
    """A Spark ML model of ``size`` features with the coefficients and intercept ``theta``.

    Spark ML only makes models by fitting, so bounds leave the fit no other
    values; its two rows let every feature vary.  With a single label there is
    no ``theta``: the model is then certain of that label.
    """
    rows = [(Vectors.dense([float(k)] * size), float(labels[k % len(labels)])) for k in (0, 1)]
    fit = LogisticRegression(
        featuresCol="features",
        labelCol=target,
        standardization=False,
        maxIter=0,
        family="binomial",
        probabilityCol="_probability",
        rawPredictionCol="_raw",
        predictionCol="_prediction",
    )
    if theta is not None:
        own, intercept = DenseMatrix(1, size, theta[:-1].tolist()), Vectors.dense([theta[-1]])
        fit.setLowerBoundsOnCoefficients(own).setUpperBoundsOnCoefficients(own)
        fit.setLowerBoundsOnIntercepts(intercept).setUpperBoundsOnIntercepts(intercept)
    return fit.fit(spark.createDataFrame(rows, ["features", target]))


def fit_pipeline(
    train: DataFrame,
    stats: FittedStats,
    weights: dict[int, float],
    c: float = 1.0,
    max_iter: int = 500,
    target: str = TARGET,
) -> PipelineModel:
    """Fit the weighted logistic regression on ``train``, behind its design stages."""
    weight = F.lit(0.0)
    for label, w in weights.items():
        weight = F.when(F.col(target) == F.lit(label), F.lit(float(w))).otherwise(weight)
    rows = design_matrix(train.withColumn("weight", weight), stats, target, keep=("weight",)).withColumn(
        "label", F.col(target).cast("double"))
    size = stats.vector_size()
    theta = solve(rows, size, c, max_iter) if len(weights) > 1 else None
    return PipelineModel([*design_stages(stats), as_model(train.sparkSession, size, theta, sorted(weights), target)])


def coefficients(spark, model: PipelineModel) -> DataFrame:
    """One row per coefficient: index -1 for the intercept, else its position."""
    lr = model.stages[-1]
    rows = [(-1, "intercept", float(lr.intercept))]
    rows += [(i, "coefficient", float(w)) for i, w in enumerate(lr.coefficients.toArray())]
    return spark.createDataFrame(rows, "index int, term string, weight double")


def positive_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` plus ``probability``, the model's probability of label 1."""
    scored = model.transform(df)
    p = vector_to_array(F.col("_probability"))[1]
    drop = [c for c in scored.columns if c.startswith("_x")] + ["features", "_probability", "_raw", "_prediction"]
    return scored.withColumn("probability", p).drop(*drop)
