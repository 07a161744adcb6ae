"""Score text quality with a byte-level convolutional network.

A text is read as overlapping chunks of bytes that cover all of it.  Learned
filters slide over each chunk, each filter keeps its strongest response there,
and the mean over the chunks gives one probability for the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.common import fold, read_table, stored, text_slices
from cohortflow.llm.labelled import Adam, fit_in_rounds, labelled_texts

FILTERS = 32
WIDTH = 5
#: Bytes per chunk, and bytes from one chunk's start to the next one's.
CHUNK = 512
STEP = 448
#: Texts per gradient step, and how many texts are read in all while fitting, if there are not more.
BATCH = 16
READINGS = 40_000
#: Chunks convolved together.
CHUNKS_AT_ONCE = 64


def chunks_of(text: str) -> np.ndarray:
    """Overlapping chunks that cover every byte; the last one is filled with zeros."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    n = 1 + max(0, -(-(len(data) - CHUNK) // STEP))
    padded = np.zeros((n - 1) * STEP + CHUNK + WIDTH - 1, dtype=np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK + WIDTH - 1)[::STEP]


class QualityModel:
    """Filters ``taps[j, byte]`` summed over the bytes of a window, then a logistic layer."""

    def __init__(self, seed: int = 7):
        #: Whether the model has seen both labels.
        self.fitted = False
        rng = np.random.default_rng(seed)
        self.values = {
            "taps": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
            "shift": np.zeros(FILTERS, dtype=np.float32),
            "out": rng.normal(0, 0.1, FILTERS).astype(np.float32),
            "bias": np.zeros(1, dtype=np.float32),
        }

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Filter responses at each position (chunks, positions, filters)."""
        taps = self.values["taps"]
        total = taps[0][chunks[:, :CHUNK]]
        for j in range(1, WIDTH):
            total += taps[j][chunks[:, j : j + CHUNK]]
        return total

    def strongest(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter in each chunk, and where it is."""
        best, where = [], []
        for i in range(0, len(chunks), CHUNKS_AT_ONCE):
            response = self.responses(chunks[i : i + CHUNKS_AT_ONCE])
            where.append(response.argmax(axis=1))
            best.append(np.take_along_axis(response, where[-1][:, None, :], axis=1)[:, 0])
        return np.concatenate(best), np.concatenate(where)

    def learn(self, batches: Iterator[pa.RecordBatch], rate: float) -> dict[str, int]:
        """Minimise the log loss of whole texts by gradient steps on small batches."""
        adam, values, count = Adam(self.values, 0.01 * rate), self.values, 0
        for part, texts in text_slices(batches, rows=BATCH):
            label = part.column(part.schema.get_field_index("label")).to_numpy()
            picked = [chunks_of(t) for t in texts]
            sizes = np.array([len(p) for p in picked])
            owner, chunks = np.repeat(np.arange(len(texts)), sizes), np.concatenate(picked)
            best, at = self.strongest(chunks)
            pooled = best + values["shift"]
            mean = np.add.reduceat(np.maximum(pooled, 0), np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]
            probability = 1 / (1 + np.exp(-(mean @ values["out"] + values["bias"])))
            error = ((probability - label) / len(texts)).astype(np.float32)
            back = (error / sizes)[owner][:, None] * values["out"] * (pooled > 0)
            taps = np.zeros_like(values["taps"])
            row, column = np.arange(len(chunks))[:, None], np.arange(FILTERS)[None, :]
            for j in range(WIDTH):
                np.add.at(taps[j], (chunks[row, at + j], column), back)
            adam.update({"taps": taps + 1e-5 * values["taps"], "shift": back.sum(axis=0),
                         "out": mean.T @ error + 1e-4 * values["out"], "bias": error.sum(keepdims=True)})
            count += len(texts)
        return dict.fromkeys(values, count)

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of good quality for each whole text."""
        chunks = [chunks_of(t) for t in texts]
        sizes = np.array([len(c) for c in chunks])
        joined = np.concatenate(chunks)
        pooled = np.concatenate([self.responses(joined[i : i + CHUNKS_AT_ONCE]).max(axis=1)
                                 for i in range(0, len(joined), CHUNKS_AT_ONCE)])
        kept = np.maximum(pooled + self.values["shift"], 0).astype(np.float64)
        mean = np.add.reduceat(kept, np.concatenate([[0], np.cumsum(sizes)[:-1]]), axis=0) / sizes[:, None]
        return 1 / (1 + np.exp(-(mean @ self.values["out"] + self.values["bias"])))


def fit_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> QualityModel:
    """Fit on every labelled document outside the held-out fold.

    Without any labelled document the model is left as it starts.
    """
    rows = stored(labelled_texts(docs, labels, "quality", fold(F.col("doc_id"), folds) != held_out))
    model = QualityModel()
    model.fitted = rows.select("label").distinct().count() == 2
    fit_in_rounds(rows, model, READINGS)
    return model


def with_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """Add ``column``, the probability that a text is good, to every row of ``docs``.

    Whole texts are scored; a null text counts as empty.  All other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [shared.value.score([t or "" for t in texts.iloc[i : i + 64]]) for i in range(0, len(texts), 64)]
            yield pd.Series(np.concatenate(found) if found else [], dtype="float64")

    return docs.withColumn(column, score("text"))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality of every document, learnt from two folds of three."""
    docs = read_table(spark, source, "documents")
    model = fit_quality(docs, read_table(spark, source, "labels"))
    return with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
