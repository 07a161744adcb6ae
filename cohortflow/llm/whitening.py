"""PCA whitening of vectors of whole numbers, by shifted CholeskyQR.

The centred vectors are a tall matrix that no machine holds.  Each pass adds up
its Gram matrix over all partitions and factors it; dividing the rows by that
triangular factor makes them nearly orthonormal, and the next pass mends the
rest.  The product of the factors is the R of the matrix's QR decomposition,
and the singular vectors of R are the principal components.  The first pass
adds a shift, so that it also succeeds where a plain factorisation breaks down.

Means come from exact sums of whole numbers, so neither a large common offset
nor the layout of the table costs digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.common import read_table, stored

#: Rounding unit of a double.
UNIT = 2.0**-53
#: Passes after which the rows are orthonormal, whatever their condition.
MOST_PASSES = 6


@dataclass(frozen=True)
class Mean:
    """Exact mean ``sums / rows``, kept as a whole part and a rest."""

    rows: int
    sums: tuple[int, ...]

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole = np.array([s // self.rows for s in self.sums], dtype=np.int64)
        return (x - whole).astype(np.float64) - np.array([s % self.rows / self.rows for s in self.sums])

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Exact sum of ``(rows * x - sums) ** 2``, null beyond the range of a long."""
        about = ((self.centred(x) * self.rows) ** 2).sum(axis=1)
        low = np.array([(s + 2**63) % 2**64 - 2**63 for s in self.sums], dtype=np.int64)
        # Whole-number arithmetic wraps around, so the low 64 bits are right whenever the result fits into them.
        exact = ((x * np.int64(self.rows) - low) ** 2).sum(axis=1)
        return pa.array(exact, pa.int64(), mask=about >= 2.0**63 * (1 - 1e-9))


@dataclass(frozen=True)
class Whitening:
    """Components (columns) with their variances, falling.

    ``total`` is the variance of all components, and ``error`` the largest
    difference between the covariance of the whitened vectors and the identity.
    """

    mean: Mean
    components: np.ndarray
    variances: np.ndarray
    total: float
    error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.mean.centred(x) @ self.components / np.sqrt(self.variances)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0), dtype=np.int64)


def _sums(vectors: DataFrame) -> Mean:
    def add(batches):
        rows, total = 0, None
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                # In two halves, so that a batch of any long values cannot overflow.
                part = [(int(h) << 32) + int(l) for h, l in zip((x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0))]
                total = part if total is None else [a + b for a, b in zip(total, part)]
                rows += len(x)
        if rows:
            yield pa.RecordBatch.from_pydict({
                "place": pa.array(range(-1, len(total)), pa.int32()),
                "value": pa.array([rows, *total], pa.decimal128(38, 0)),
            })

    found = vectors.mapInArrow(add, "place int, value decimal(38,0)").groupBy("place").agg(F.sum("value")).orderBy("place").collect()
    rows, *sums = [int(r[1]) for r in found] or [0]
    return Mean(rows, tuple(sums))


def _gram(vectors: DataFrame, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Gram matrix of ``function`` of all rows; matrices of the partitions are added up row by row."""

    def multiply(batches):
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                rows = function(_matrix(batch.column(0)))
                total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({
                "place": pa.array(range(len(total)), pa.int32()), "line": pa.array(list(total), pa.list_(pa.float64()))})

    def add(table: pa.Table) -> pa.Table:
        line = _matrix(table["line"].combine_chunks()).sum(axis=0)
        return pa.table({"place": table["place"].slice(0, 1), "line": pa.array([line], pa.list_(pa.float64()))})

    schema = "place int, line array<double>"
    lines = vectors.mapInArrow(multiply, schema).groupBy("place").applyInArrow(add, schema)
    return np.array([r["line"] for r in sorted(lines.collect())])


def _divided(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each upper triangular factor in turn."""
    for upper in factors:
        found = np.empty_like(rows)
        for j in range(rows.shape[1]):
            found[:, j] = (rows[:, j] - found[:, :j] @ upper[:j, j]) / upper[j, j]
        rows = found
    return rows


def fit_whitening(vectors: DataFrame, column: str, limit: int) -> Whitening | None:
    """Fit up to ``limit`` components to the distinct vectors in ``column`` (arrays of longs of one length).

    Repeated vectors count once.  Components whose variance is lost in the
    rounding of the total are left out.  Without two distinct vectors there is
    nothing to fit, and the result is None.
    """
    distinct = stored(vectors.select(column).distinct())
    mean = _sums(distinct)
    if mean.rows < 2 or not mean.sums:
        return None
    size = len(mean.sums)
    gram = _gram(distinct, mean.centred)
    total = float(np.trace(gram))
    # As many more rows as columns, too short to matter, keep the matrix at full rank.
    ridge = size * UNIT * total
    shift = 11 * (mean.rows * size + size * (size + 1)) * UNIT * total
    factors = [np.linalg.cholesky(gram + (ridge + shift) * np.eye(size)).T]
    for _ in range(MOST_PASSES):
        added = _divided(np.sqrt(ridge) * np.eye(size), factors)
        gram = _gram(distinct, lambda x: _divided(mean.centred(x), factors)) + added.T @ added
        if np.abs(gram - np.eye(size)).max() < 1e-12:
            break
        factors = [*factors, np.linalg.cholesky(gram).T]
    upper = np.linalg.multi_dot([*factors[::-1], np.eye(size)])
    _, lengths, turned = np.linalg.svd(upper)
    squares = lengths**2 - ridge
    kept = np.flatnonzero(squares > 10 * ridge)[:limit]
    model = Whitening(mean, turned[kept].T, squares[kept] / mean.rows, total / mean.rows)
    gram = _gram(distinct, lambda x: np.column_stack([model.apply(x), np.ones(len(x))])) / mean.rows
    means = gram[-1, :-1]
    return replace(model, error=float(np.abs(gram[:-1, :-1] - np.outer(means, means) - np.eye(len(means))).max()))


def whitened(column: Column, model: Whitening) -> Column:
    """Struct of ``values``, one per component, and ``deviation``, the exact squared distance from the mean times rows squared."""

    @F.arrow_udf("struct<values: array<double>, deviation: bigint>")
    def apply(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors)
        values = pa.array(list(model.apply(x)) if len(x) else [], pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([values, model.mean.deviation(x) if len(x) else pa.array([], pa.int64())], ["values", "deviation"])

    return apply(column)


def finite_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has only finite entries and the most frequent length (of equally frequent ones, the longest)."""
    rows = rows.where(F.forall(column, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))))
    lengths = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(column) == (lengths["length"] if lengths else 0))


def fixed_point(column: str) -> Column:
    """Entries in 64ths, rounded down, from 1,000,000 on; entries beyond 2**60 of them stop there."""
    edge = F.lit(2.0**60)
    return F.transform(column, lambda c: F.floor(F.greatest(-edge, F.least(edge, c.cast("double") * 64))) + 1_000_000)


def whitened_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Whiten every embedding with up to 16 components; no rows if all embeddings are equal."""
    rows = finite_vectors(read_table(spark, source, "embeddings"), "embedding").select("vec_id", fixed_point("embedding").alias("x"))
    model = fit_whitening(rows, "x", 16)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], columns)
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    return rows.select("vec_id", whitened(F.col("x"), model).alias("found")).select(
        "vec_id", F.col("found.deviation").alias("deviation"), F.posexplode("found.values").alias("place", "whitened")
    ).select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.mean.rows).cast("long").alias("n"), "deviation",
             "whitened", explained[F.col("place")].alias("explained"), F.lit(model.error).alias("identity_error"))
