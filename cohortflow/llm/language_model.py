"""Score texts with a log-bilinear language model.

The two words before a token predict a vector.  Its products with the class
vectors give the probability of the token's class, and its products with the
output vectors of that class give the token's share of it.  Training is
noise-contrastive: the vectors learn to tell each token from words drawn by
frequency, so no step adds up all words.  Scores are normalised exactly.  Each
task fits the vectors over all of its training text, and the tasks' results are
averaged.

Every frequent word has vectors of its own, and more words are frequent in a
larger corpus.  All others share one output, within which a word's share is its
share of their counts.  Words that training never saw have the share of those
seen once, times the probability of their spelling.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.common import fold, read_table, stored, text_slices, words_of

#: A word has vectors of its own if its count is at least the square root of all tokens over this number.
FREQUENT_SHARE = 50
#: Words whose counts every task holds, unless more have vectors; the rest are joined.
COUNTED = 200_000
#: Class ``k`` of the words by falling count ends after this number times ``k * k`` words.
CLASS_GROWTH = 2.5
#: Training tokens per modelled word that each task reads at least, which bounds the vectors passed on.
TOKENS_PER_WORD = 100
DIMENSIONS = 32
BATCH = 16_384
RATE = 0.3
#: Noise samples that each token is told from, drawn once for all tokens of a batch that share a class.
NOISE = 50
#: Distinct words that a task counts before it passes them on.
COUNTED_AT_ONCE = 300_000
#: Rows of byte counts that the spelling of words is learnt in.
CONTEXTS = 1 << 14
#: Stands for the end of a text among the words, which never hold white space.
END = b"\n"


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``count`` over all texts, each text closed by one end token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def passed_on() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "count"])
            found.clear()
            return batch

        for _, texts in text_slices(batches):
            for text in texts:
                found.update(words_of(text))
            found[END] += len(texts)
            if len(found) > COUNTED_AT_ONCE:
                yield passed_on()
        yield passed_on()

    return docs.select("text").mapInArrow(count, "word binary, count long").groupBy("word").agg(
        F.sum("count").alias("count"))


class LogBilinear:
    """Context vectors for two positions, and vectors and biases of classes and words.

    Word 0 is every word without vectors of its own, and a class by itself; the
    context after the last word stands for the start of a text.
    """

    def __init__(self, word_counts: np.ndarray, seed: int = 13):
        n, rng = len(word_counts), np.random.default_rng(seed)
        ends = 1 + (CLASS_GROWTH * np.arange(int((n / CLASS_GROWTH) ** 0.5) + 2) ** 2).astype(np.int64)
        self.edges = np.unique(np.concatenate([[0], np.minimum(ends, n)]))
        share = (word_counts + 0.5) / (word_counts + 0.5).sum()
        group_share = np.add.reduceat(share, self.edges[:-1])
        out_share = share / np.repeat(group_share, np.diff(self.edges))
        #: Running totals of how often noise brings each word within its class, and each class.
        self.out_upto, self.group_upto = np.cumsum(out_share), np.cumsum(group_share)
        self.near = rng.normal(0, 0.3, (n + 1, DIMENSIONS)).astype(np.float32)
        self.far = rng.normal(0, 0.3, (n + 1, DIMENSIONS)).astype(np.float32)
        self.out = np.zeros((n, DIMENSIONS), dtype=np.float32)
        self.out_bias = np.log(out_share).astype(np.float32)
        self.group = np.zeros((len(self.edges) - 1, DIMENSIONS), dtype=np.float32)
        self.group_bias = np.log(group_share).astype(np.float32)
        #: Logarithm of how many of the noise samples each is expected to be.
        self.out_level, self.group_level = (b + np.float32(np.log(NOISE)) for b in (self.out_bias, self.group_bias))

    def _block(self, k: int) -> list[np.ndarray]:
        """Views of all values of the words of class ``k``, or after the last class, of what all tokens share."""
        if k == len(self.group):
            return [self.near[-1], self.far[-1], self.group, self.group_bias]
        words = slice(self.edges[k], self.edges[k + 1])
        return [self.near[words], self.far[words], self.out[words], self.out_bias[words]]

    def block(self, k: int) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self._block(k)])

    def set_block(self, k: int, flat: np.ndarray) -> None:
        at = 0
        for part in self._block(k):
            part[...] = flat[at : at + part.size].reshape(part.shape)
            at += part.size

    def contexts(self, tokens: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Joined tokens of several texts with the token before each and the one before that."""
        start = len(self.out)
        near = np.concatenate([np.concatenate([[start], t[:-1]]) for t in tokens])
        far = np.concatenate([np.concatenate([[start, start], t[:-2]])[: len(t)] for t in tokens])
        return np.concatenate(tokens), near, far

    def _classes(self, ordered: np.ndarray) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
        """Class of each of the ascending tokens; tokens and words of each class that has several words."""
        bounds = np.searchsorted(ordered, self.edges)
        several = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(self.edges) > 1))
        return np.repeat(np.arange(len(self.edges) - 1), np.diff(bounds)), [
            (slice(bounds[k], bounds[k + 1]), slice(self.edges[k], self.edges[k + 1])) for k in several.tolist()]

    def _step(self, state: dict, name: str, rows: slice | np.ndarray, gradient: np.ndarray) -> None:
        """Gradient step on some rows, scaled by each value's past gradients."""
        values = getattr(self, name)
        if name not in state:
            state[name] = np.ones_like(values)
        past = state[name][rows] + gradient * gradient
        state[name][rows] = past
        values[rows] -= RATE * gradient / np.sqrt(past)

    def fit(self, tokens: np.ndarray, near: np.ndarray, far: np.ndarray, state: dict, rng: np.random.Generator) -> None:
        """One pass of noise-contrastive gradient steps, for classes and for the words of each class."""
        for low in range(0, len(tokens), BATCH):
            order = low + np.argsort(tokens[low : low + BATCH])
            w, a, b = tokens[order], near[order], far[order]
            predicted = self.near[a] + self.far[b]
            group, several = self._classes(w)
            back = self._contrast(state, "group", slice(0, len(self.group)), predicted, group, rng)
            for own, words in several:
                back[own] += self._contrast(state, "out", words, predicted[own], w[own] - words.start, rng)
            self._step(state, "near", *_summed(a, back))
            self._step(state, "far", *_summed(b, back))

    def _contrast(self, state: dict, name: str, rows: slice, predicted: np.ndarray, chosen: np.ndarray,
                  rng: np.random.Generator) -> np.ndarray:
        """Step on the vectors of ``rows``, told from noise among them; returns the gradient of the predictions.

        ``chosen`` is ascending.
        """
        upto = getattr(self, f"{name}_upto")[rows]
        times = np.bincount(np.searchsorted(upto, upto[-1] - rng.random(NOISE)), minlength=len(upto))
        noise = np.flatnonzero(times)
        vectors, surplus = getattr(self, name)[rows], getattr(self, f"{name}_bias")[rows] - getattr(self, f"{name}_level")[rows]
        own, other = vectors[chosen], vectors[noise]
        error, noise_error = contrast_errors(own, surplus[chosen], other, surplus[noise], times[noise], predicted)
        back = noise_error.T @ other
        own *= error[:, None]
        back += own
        gradient, bias = np.zeros_like(vectors), np.zeros_like(surplus)
        gradient[noise], bias[noise] = noise_error @ predicted, noise_error.sum(axis=1)
        first = _starts(chosen)
        gradient[chosen[first]] += np.add.reduceat(predicted * error[:, None], first, axis=0)
        bias[chosen[first]] += np.add.reduceat(error, first)
        self._step(state, name, rows, gradient)
        self._step(state, f"{name}_bias", rows, bias)
        return back

    def log_probabilities(self, tokens: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Natural log-probabilities, normalised over all classes and over the words of each class."""
        found = np.empty(len(tokens))
        for low in range(0, len(tokens), BATCH):
            order = low + np.argsort(tokens[low : low + BATCH])
            w, predicted = tokens[order], self.near[near[order]] + self.far[far[order]]
            group, several = self._classes(w)
            value = _log_share(self.group, self.group_bias, predicted, group)
            for own, words in several:
                value[own] += _log_share(self.out[words], self.out_bias[words], predicted[own], w[own] - words.start)
            found[order] = value
        return found


def contrast_errors(
    own: np.ndarray, own_surplus: np.ndarray, noise: np.ndarray, noise_surplus: np.ndarray, times: np.ndarray, predicted: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Derivatives of the noise-contrastive loss by the score of each token's own vector, and of each noise vector (rows).

    A vector passes for a real token with the logistic function of its score
    less the logarithm of how often noise brings it.  A ``surplus`` is the bias
    less that logarithm; ``times`` says how often each noise vector was drawn.
    """
    real = np.einsum("ij,ij->i", own, predicted)
    real += own_surplus
    false = noise @ predicted.T
    false += noise_surplus[:, None]
    np.negative(false, out=false)
    return -_logistic(real), _logistic(false) * times.astype(np.float32)[:, None]


def _logistic(negated: np.ndarray) -> np.ndarray:
    """Logistic function of the negated values, in their place."""
    np.minimum(negated, 60, out=negated)
    np.exp(negated, out=negated)
    negated += 1
    return np.reciprocal(negated, out=negated)


def _log_share(vectors: np.ndarray, bias: np.ndarray, predicted: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Logarithm of the chosen vector's softmax for each prediction."""
    scores = vectors @ predicted.T
    scores += bias[:, None]
    scores -= scores.max(axis=0)
    own = scores[chosen, np.arange(len(chosen))]
    return own - np.log(np.exp(scores, out=scores).sum(axis=0))


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))


def _summed(index: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct indexes and the sum of the rows for each."""
    order = np.argsort(index)
    ordered = index[order]
    first = _starts(ordered)
    return ordered[first], np.add.reduceat(rows[order], first, axis=0)


class Vocabulary(dict):
    """Number of each frequent word by falling count, from 1; 0 for all others."""

    def __init__(self, words: list[bytes], counts: list[int]):
        super().__init__(zip(words, range(1, len(words) + 1)))
        self.counts = np.array([0, *counts], dtype=np.int64)

    def __missing__(self, word: bytes) -> int:
        return 0

    def __reduce__(self):
        return Vocabulary, (list(self), self.counts[1:].tolist())

    def numbers(self, text: str) -> tuple[list[bytes], np.ndarray]:
        words = [*words_of(text), END]
        return words, np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))


class Spelling:
    """Probability of the bytes of a word, each given up to three bytes before it.

    Contexts share ``CONTEXTS`` rows of counts by a hash, so the table has a fixed
    size.  Longer contexts are mixed with shorter ones by how many different bytes
    followed them.
    """

    def __init__(self, cells: np.ndarray, counts: np.ndarray):
        self.counts = np.zeros(CONTEXTS * 256, dtype=np.float32)
        self.counts[cells] = counts
        table = self.counts.reshape(CONTEXTS, 256)
        self.total, self.kinds = table.sum(axis=1), np.maximum((table > 0).sum(axis=1), 1)

    @staticmethod
    def cells(words: list[bytes]) -> list[np.ndarray]:
        """Cell of every byte of the words and of each word's end, for contexts of one, two and three bytes."""
        data = np.frombuffer(3 * END + b"".join(w + 3 * END for w in words), dtype=np.uint8).astype(np.int64)
        at = 3 + np.flatnonzero((data[3:] != END[0]) | (data[2:-1] != END[0]))
        context, found = np.zeros(len(at), dtype=np.int64), []
        for back in (1, 2, 3):
            context += (data[at - back] + 1) << (9 * (back - 1))
            found.append((context * 0x9E3779B1 >> 12) % CONTEXTS * 256 + data[at])
        return found

    def log10(self, words: list[bytes]) -> np.ndarray:
        if not words:
            return np.empty(0)
        share = 1 / 256
        for cell in self.cells(words):
            row = cell >> 8
            share = (self.counts[cell] + self.kinds[row] * share) / (self.total[row] + self.kinds[row])
        return np.add.reduceat(np.log10(share), np.cumsum([0, *(len(w) + 1 for w in words[:-1])]))


def fit_spelling(words: DataFrame) -> Spelling:
    """Learn from every ``word`` of a table, each counted once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(CONTEXTS * 256, dtype=np.int32)
        for batch in batches:
            for cells in Spelling.cells(batch.column(0).to_pylist()):
                np.add.at(found, cells, 1)
        cells = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(found[cells], pa.int64())], names=["cell", "n"])

    # At most one row per cell of the table, whatever the number of words.
    rows = words.select("word").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return Spelling(rows["cell"].to_numpy(), rows["n"].to_numpy())


def fit_model(docs: DataFrame, vocabulary: Vocabulary, word_counts: np.ndarray) -> LogBilinear:
    """Fit on all texts of ``docs``: each task makes one pass over its own.

    Then the vectors of each class of words are averaged by the tokens of that
    class which the tasks read, and the class vectors by all tokens.
    """
    model, modelled = LogBilinear(word_counts), len(word_counts)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, word_counts))
    tasks = max(1, int(word_counts.sum() / (TOKENS_PER_WORD * modelled)))
    names = ["block", "seen", "total"]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = shared.value
        own, state, seen = LogBilinear(counts), {}, np.zeros(modelled, dtype=np.int64)
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for _, texts in text_slices(batches):
            numbers = [words.numbers(t)[1] for t in texts]
            tokens, near, far = own.contexts([np.where(n < modelled, n, 0) for n in numbers])
            order = rng.permutation(len(tokens))
            own.fit(tokens[order], near[order], far[order], state, rng)
            seen += np.bincount(tokens, minlength=modelled)
        for block, weight in enumerate([*np.add.reduceat(seen, own.edges[:-1]).tolist(), int(seen.sum())]):
            if weight:
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([weight], pa.int64()),
                                                  pa.array([own.block(block) * weight], pa.list_(pa.float32()))], names=names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for k, seen, total in zip(*(batch.column(i).to_pylist() for i in range(2)), batch.column(2)):
                held = sums.setdefault(k, [0, 0.0])
                held[0] += seen
                held[1] = held[1] + total.values.to_numpy().astype(np.float64)
        for k, (seen, total) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([seen], pa.int64()),
                                              pa.array([total / seen], pa.list_(pa.float32()))], names=names)

    schema = "block int, seen long, total array<float>"
    found = docs.select("text").coalesce(tasks).mapInArrow(fit, schema).repartition("block").mapInArrow(add, schema).toArrow()
    for block, mean in zip(found["block"].to_pylist(), found["total"]):
        model.set_block(block, mean.values.to_numpy())
    return model


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every text, from a model of the ``training`` rows.

    Words are split at ASCII white space with A-Z in lower case, and each text
    ends with an end token; a null text counts as empty.  Returns per row
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (add-one unigrams) and ``score`` (the
    model).  For the base, all unseen words are one further outcome; the model
    tells them apart by their spelling.  Repeated rows are scored each; other
    columns are ignored.
    """
    spark = docs.sparkSession
    counts = stored(count_words(docs.where(training)))
    types, total, once = counts.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0)),
                                    F.count_if(F.col("count") == 1)).first()
    modelled = counts.where(F.col("count") >= total**0.5 / FREQUENT_SHARE).count()
    top = counts.orderBy(F.desc("count"), "word").limit(max(COUNTED, modelled)).toArrow()
    vocabulary = Vocabulary(top["word"].to_pylist(), top["count"].to_pylist())
    own = vocabulary.counts[: modelled + 1]
    tail = total - int(own.sum()) + max(1, once)
    word_counts = np.concatenate([[tail], own[1:]]).astype(np.float64)
    model = fit_model(docs.where(training), vocabulary, word_counts)
    shared = spark.sparkContext.broadcast((vocabulary, model, fit_spelling(counts)))
    outputs, divisor = len(word_counts), float(total + types + 1)
    unseen_share, base_unseen = np.log10(max(1, once) / tail), -np.log10(divisor)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, bilinear, spelling = shared.value
        base = np.log10((words.counts + 1) / divisor)
        within = np.log10(np.maximum(words.counts, 1) / tail)
        within[:outputs] = 0
        base[0] = within[0] = 0
        row = TaskContext.get().partitionId() << 33
        for part, texts in text_slices(batches):
            found = [words.numbers(t) for t in texts]
            tokens, near, far = bilinear.contexts([np.where(n < outputs, n, 0) for _, n in found])
            starts = np.concatenate([[0], np.cumsum([len(n) for _, n in found])[:-1]])
            numbers = np.concatenate([n for _, n in found])
            context = bilinear.log_probabilities(tokens, near, far) / np.log(10)
            rare = [w for ws, n in found for w, k in zip(ws, n.tolist()) if not k]
            ends = np.cumsum([0, *(np.count_nonzero(n == 0) for _, n in found)])
            spelt = pa.StructArray.from_arrays([pa.array(rare, pa.binary()), pa.array(spelling.log10(rare))], names=["word", "spelling"])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(range(row, row + len(texts)), pa.int64()),
                 pa.array([len(n) for _, n in found], pa.int64()),
                 pa.array(np.add.reduceat((numbers > 0).astype(np.int64), starts)),
                 pa.array(np.add.reduceat(base[numbers], starts)),
                 pa.array(np.add.reduceat(context + within[numbers], starts)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spelt)],
                names=["doc_id", "row", "n_tokens", "n_known", "base_score", "score", "rare"])
            row += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, row long, n_tokens long, n_known long, base_score double, score double, rare array<struct<word: binary, spelling: double>>"))
    rare = scored.select("row", F.inline("rare")).join(counts, "word", "left").groupBy("row").agg(
        F.count("count").alias("known"),
        F.sum(F.coalesce(F.log10((F.col("count") + 1) / divisor), F.lit(float(base_unseen)))).alias("base"),
        F.sum(F.coalesce(F.log10(F.col("count") / float(tail)), F.col("spelling") + float(unseen_share))).alias("within"))
    plus = lambda a, b: (F.col(a) + F.coalesce(F.col(b), F.lit(0))).alias(a)
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        plus("base_score", "base"), plus("score", "within"))


def document_scores(spark: SparkSession, source: str) -> DataFrame:
    """Log-probability of every document, learnt from six folds of seven."""
    held_out = fold(F.col("doc_id"), 7) == 2
    scored = score_texts(read_table(spark, source, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *(c for c in scored.columns if c != "doc_id"))
