"""Labelled texts, and how the text classifiers learn from all of them."""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.common import likely_matches

#: Times that the results of all tasks are averaged while a model is fitted.
ROUNDS = 8
#: Texts from which one task learns in a round.
TASK_ROWS = 4096
#: Rows over which an array is dealt while it is added up.
PIECES = 64
_PARTS = "name string, piece int, numbers binary"


def labelled_texts(docs: DataFrame, labels: DataFrame, target: str, training: Column) -> DataFrame:
    """``text``, ``lang`` and 0/1 ``label`` of every labelled document.

    ``training`` is a condition on ``doc_id``.  ``place`` puts the texts in an
    order that has nothing to do with what they hold.
    """
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    known = labels.where(training).select("doc_id", F.col(target).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang"))
    return likely_matches(rows, known, ["doc_id"], ["doc_id"]).join(known, "doc_id").select(F.xxhash64("doc_id", "text").alias("place"), "text", "lang", "label")


def parts_of(name: str, numbers: np.ndarray) -> pa.RecordBatch:
    """An array as rows for :func:`summed`; for a mean, each line is a value times its weight, and the weight."""
    return pa.RecordBatch.from_pydict({
        "name": pa.array([name] * PIECES), "piece": pa.array(range(PIECES), pa.int32()),
        "numbers": [p.tobytes() for p in np.array_split(numbers.astype(np.float32), PIECES)]})


def summed(rows: DataFrame, function, mean: bool = False) -> dict[str, np.ndarray]:
    """Sum or weighted mean by name of the arrays that ``function`` gives for each task's ``rows`` (see :func:`parts_of`)."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(row, dtype=np.float32).astype(np.float64) for row in table["numbers"].to_pylist())
        if mean:
            total = total[::2] / np.maximum(total[1::2], 1e-9)
        return pa.table({"name": table["name"].slice(0, 1), "piece": table["piece"].slice(0, 1), "numbers": [total.astype(kind).tobytes()]})

    kind = np.float32 if mean else np.float64
    found: dict[str, list[bytes]] = {}
    for r in sorted(rows.mapInArrow(function, _PARTS).groupBy("name", "piece").applyInArrow(add, _PARTS).collect()):
        found.setdefault(r["name"], []).append(r["numbers"])
    return {name: np.frombuffer(b"".join(parts), dtype=kind) for name, parts in found.items()}


def fit_in_rounds(rows: DataFrame, model, readings: int) -> None:
    """Fit ``model.values`` to all ``rows``, from which many tasks learn at once.

    In each round every task starts from the same values and learns from its
    own rows; then the changes are averaged.  ``model.learn(batches, rate)``
    returns how much each value's change counts.  Every row is read at least
    once, and in small tables up to :data:`ROUNDS` times, for about ``readings`` in all.
    """
    count, slices = rows.count(), 1
    while slices < ROUNDS and count * ROUNDS > slices * readings:
        slices *= 2
    tasks = -(-count // (slices * TASK_ROWS))
    for turn in range(ROUNDS if count else 0):
        shared = rows.sparkSession.sparkContext.broadcast(model)
        rate = 1.1 - turn / ROUNDS

        def learn(batches: Iterator[pa.RecordBatch], shared=shared, rate=rate) -> Iterator[pa.RecordBatch]:
            own = copy.deepcopy(shared.value)
            counts = own.learn(batches, rate)
            for name, value in own.values.items():
                weight = np.broadcast_to(np.asarray(counts[name], dtype=np.float32), value.shape)
                change = (value - shared.value.values[name]) * weight
                yield parts_of(name, np.stack([change.ravel(), weight.ravel()], axis=1))

        own = rows.where(F.pmod("place", F.lit(slices)) == turn % slices).repartition(tasks, "place").sortWithinPartitions("place", "label")
        for name, change in summed(own, learn, mean=True).items():
            model.values[name] = model.values[name] + change.reshape(model.values[name].shape)
        shared.destroy()


class Adam:
    """Adam steps on a dict of arrays."""

    def __init__(self, values: dict[str, np.ndarray], rate: float):
        self.values, self.rate, self.step = values, rate, 0
        self.first = {k: np.zeros_like(v) for k, v in values.items()}
        self.second = {k: np.zeros_like(v) for k, v in values.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        for k, g in gradients.items():
            self.first[k] += 0.1 * (g - self.first[k])
            self.second[k] += 0.001 * (g * g - self.second[k])
            mean = self.first[k] / (1 - 0.9**self.step)
            scale = np.sqrt(self.second[k] / (1 - 0.999**self.step)) + 1e-8
            self.values[k] -= (self.rate * mean / scale).astype(self.values[k].dtype)
