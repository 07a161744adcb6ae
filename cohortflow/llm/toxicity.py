"""Score toxicity with a convolutional network over hashed words.

Words become embeddings by the hashes of the whole word and of its first
letters, so that inflected forms share what their stem tells.  Filters of several widths slide over
the text, and each keeps its strongest response.  A logistic layer combines
them, and a threshold fitted per language is moved to probability 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.common import WordHashes, fold, read_table, stored, text_slices, words_of
from cohortflow.llm.labelled import Adam, fit_in_rounds, labelled_texts, parts_of, summed

BUCKETS = 1 << 16
DIMENSIONS = 12
WIDTHS = (1, 2, 3)
FILTERS = 8
#: Texts per gradient step, and how many texts are read in all while fitting, if there are not more.
BATCH = 64
READINGS = 80_000
#: One in so many labelled texts sets the thresholds; the others fit the network.
THRESHOLD_FOLDS = 4
#: Steps per unit of log odds in which thresholds are set, and the largest log odds told apart.
STEPS = 256
MOST = 32
#: Leading bytes of a word that get an embedding of their own, besides the whole word.
STEMS = (4, 5)
_MARKS = b".,;:!?\"'()[]*#$%&|"


class ToxicityModel:
    """Embeddings, filters, output layer and one offset per language."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.values = {"out": np.full(len(WIDTHS) * FILTERS, 0.3, dtype=np.float32),
                       "shift": np.full(len(WIDTHS) * FILTERS, -0.5, dtype=np.float32),
                       "bias": np.full(1, -1.0, dtype=np.float32),
                       "words": rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)}
        for width in WIDTHS:
            filters = rng.normal(0, 0.2, (width, DIMENSIONS, FILTERS)).astype(np.float32)
            filters[:, 0] = np.abs(filters[:, 0]) + 0.5 / width
            self.values[f"filters{width}"] = filters
        self.offsets = np.zeros(1)
        self.language_words = np.zeros((BUCKETS, 1), dtype=np.float32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("hashes", "taps")}

    def buckets(self, text: str) -> np.ndarray:
        """Buckets of each word and its stems, without marks at its ends; padded so that every filter fits."""
        if not hasattr(self, "hashes"):
            self.hashes = WordHashes()
        words = [w.strip(_MARKS) for w in words_of(text)]
        forms = [words, *([w[:n] + b"-" for w in words] for n in STEMS)]
        found = np.zeros((len(words) + max(WIDTHS), len(forms)), dtype=np.int64)
        for k, form in enumerate(forms):
            found[: len(words), k] = self.hashes.of(form) % np.uint64(BUCKETS - 1) + np.uint64(1)
        return found

    def pooled(self, responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter, and where it starts.

        ``responses`` holds, per word, what it adds at each place of each filter.
        """
        best, where, column = [], [], 0
        n = len(responses) - max(WIDTHS) + 1
        for width in WIDTHS:
            total = sum(responses[j : j + n, column + j * FILTERS : column + (j + 1) * FILTERS] for j in range(width))
            column += width * FILTERS
            at = total.argmax(axis=0)
            best.append(total[at, np.arange(FILTERS)])
            where.append(at)
        return np.concatenate(best) + self.values["shift"], np.concatenate(where)

    def places(self) -> np.ndarray:
        """All places of all filters side by side (dimensions by places)."""
        return np.concatenate([f for w in WIDTHS for f in self.values[f"filters{w}"]], axis=1)

    def start(self, rows: DataFrame) -> None:
        """Count the words of all ``rows`` by label and by language.

        The first dimension starts at each word's log odds.  The log share of
        each word per language tells a text's language from its words.
        """

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found, held = {}, np.zeros(BUCKETS + 1, dtype=bool)
            for buckets, label, lang in _bucketed(batches):
                held[buckets] = held[BUCKETS] = True
                found.setdefault(f"label {label}", np.zeros(BUCKETS + 1))[:] += held
                held[buckets] = False
                if lang is not None:
                    np.add.at(found.setdefault(f"lang {lang}", np.zeros(BUCKETS)), buckets[:, 0], 1)
            for name, counts in found.items():
                yield parts_of(name, counts)

        total = summed(rows, count)
        seen = np.stack([total[f"label {y}"] for y in (0, 1)])
        share = (seen[:, :-1] + 0.5) / (seen[:, -1:] + 1)
        evidence = np.log(share[1] / share[0]) * np.minimum(1, seen[:, :-1].sum(axis=0) / 5)
        self.values["words"][:, 0] = np.clip(evidence, -2, 4) / (1 + len(STEMS))
        self.values["words"][0] = 0
        known = [counts for name, counts in sorted(total.items()) if name.startswith("lang ")]
        counts = np.stack(known or [np.zeros(BUCKETS)], axis=1) + 0.1
        counts[0] = 1
        self.language_words = np.log(counts / counts.sum(axis=0)).astype(np.float32)
        self.offsets = np.zeros(counts.shape[1])

    def learn(self, batches: Iterator[pa.RecordBatch], rate: float) -> dict[str, np.ndarray | int]:
        """Follow the log loss by gradient steps; a word's vector counts by how often the texts hold it."""
        values, adam = self.values, Adam(self.values, 0.004 * rate)
        held, count, rows = np.zeros(BUCKETS), 0, _bucketed(batches)
        while batch := list(islice(rows, BATCH)):
            gradient = {k: np.zeros_like(v) for k, v in values.items()}
            places = self.places()
            for buckets, label, _ in batch:
                np.add.at(held, buckets.ravel(), 1.0)
                vectors = values["words"][buckets].sum(axis=1)
                pooled, where = self.pooled(vectors @ places)
                kept = np.maximum(pooled, 0)
                error = 1 / (1 + np.exp(-(kept @ values["out"] + values["bias"][0]))) - label
                error = np.float32(error / len(batch))
                back = error * values["out"] * (pooled > 0)
                gradient["out"] += error * kept
                gradient["bias"] += error
                gradient["shift"] += back
                for k, width in enumerate(WIDTHS):
                    own = slice(k * FILTERS, (k + 1) * FILTERS)
                    for j in range(width):
                        at = where[own] + j
                        gradient[f"filters{width}"][j] += vectors[at].T * back[own]
                        np.add.at(gradient["words"], buckets[at], (values[f"filters{width}"][j] * back[own]).T[:, None])
            adam.update(gradient)
            values["words"][0] = 0
            count += len(batch)
        return {**dict.fromkeys(values, count), "words": held[:, None]}

    def logit(self, buckets: np.ndarray) -> tuple[float, int]:
        """Log odds before the offset, and the language read from the words."""
        if not hasattr(self, "taps"):
            self.taps = self.values["words"] @ self.places()
        responses = self.taps[buckets[:, 0]]
        for k in range(1, buckets.shape[1]):
            responses += self.taps[buckets[:, k]]
        pooled, _ = self.pooled(responses)
        language = int(self.language_words[buckets[:, 0]].sum(axis=0).argmax())
        return float(np.maximum(pooled, 0) @ self.values["out"] + self.values["bias"][0]), language

    def fit_thresholds(self, rows: DataFrame) -> None:
        """Per language, the offset with the fewest errors over ``rows``; too few cases use all languages."""
        shared = rows.sparkSession.sparkContext.broadcast(self)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: dict[str, list[int]] = {"language": [], "step": [], "label": []}
            for buckets, label, _ in _bucketed(batches):
                logit, language = shared.value.logit(buckets)
                found["language"].append(language), found["label"].append(label)
                found["step"].append(round(float(np.clip(logit, -MOST, MOST)) * STEPS))
            yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in found.items()})

        counted = rows.mapInArrow(place, "language long, step long, label long").groupBy("language", "step").agg(
            F.sum("label").alias("toxic"), F.count("*").alias("texts"))
        found = np.array([tuple(r) for r in counted.orderBy("step", "language").collect()], dtype=np.int64)

        def threshold(rows: np.ndarray) -> float:
            steps, first = np.unique(rows[:, 1], return_index=True)
            cost = np.concatenate([[0], np.cumsum(np.add.reduceat(2 * rows[:, 2] - rows[:, 3], first))])
            edges = np.concatenate([[steps[0] - STEPS], (steps[1:] + steps[:-1]) / 2, [steps[-1] + STEPS]]) / STEPS
            least = np.flatnonzero(cost == cost.min())
            return float(edges[least[len(least) // 2]])

        everyone = threshold(found)
        for k in range(len(self.offsets)):
            own = found[found[:, 0] == k]
            toxic, texts = own[:, 2].sum(), own[:, 3].sum()
            self.offsets[k] = threshold(own) if texts >= 40 and 5 <= toxic <= texts - 5 else everyone

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of toxicity for each whole text; 0.5 is the threshold of its language."""
        found = [self.logit(self.buckets(t)) for t in texts]
        return np.array([1 / (1 + np.exp(-np.clip(x - self.offsets[k], -500, 500))) for x, k in found], dtype=np.float64)


def _bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, int, str | None]]:
    """Buckets, label and language of each stored text."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            part = batch.slice(start, BATCH).to_pydict()
            for buckets, label, lang in zip(part["buckets"], part["label"], part["lang"]):
                yield np.frombuffer(buckets, dtype="<u2").reshape(-1, 1 + len(STEMS)).astype(np.int64), label, lang


def fit_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> ToxicityModel:
    """Fit on every labelled document outside the held-out fold.

    Without labelled documents of both kinds the model is left as it starts.
    """
    model = ToxicityModel()

    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel()
        for part, texts in text_slices(batches):
            buckets = pa.array([own.buckets(t).astype("<u2").tobytes() for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), buckets, part.column(2), part.column(3)],
                                             names=["place", "buckets", "lang", "label"])

    rows = stored(labelled_texts(docs, labels, "toxic", fold(F.col("doc_id"), folds) != held_out).mapInArrow(
        bucket, "place long, buckets binary, lang string, label int"))
    setting = F.pmod(F.shiftright("place", 8), F.lit(THRESHOLD_FOLDS)) == 0
    sizes = {(r["setting"], r["label"]): r["count"] for r in rows.groupBy(setting.alias("setting"), "label").count().collect()}
    if len({label for _, label in sizes}) < 2:
        return model
    apart = sum(sizes.values()) >= 40 and len(sizes) == 4
    fitting = rows.where(~setting) if apart else rows
    model.start(fitting)
    fit_in_rounds(fitting, model, READINGS)
    model.fit_thresholds(rows.where(setting) if apart else rows)
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """Add ``column``, the probability that a text is toxic, to every row of ``docs``.

    Whole texts are scored; a null text counts as empty.  All other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score([t or "" for t in texts]), dtype="float64")

    return docs.withColumn(column, score("text"))


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of every document, learnt from four folds of five."""
    docs = read_table(spark, source, "documents")
    model = fit_toxicity(docs, read_table(spark, source, "labels"))
    return with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
