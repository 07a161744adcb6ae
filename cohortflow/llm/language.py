"""Identify the language of each text by cross-parsing entropy.

For each language, a suffix automaton of labelled text tells how far a text can
be read before it leaves every substring of that language's sample.  Reading
greedily cuts the text into longest known phrases; the language that needs the
fewest phrases explains the text best.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.common import fold, read_table, text_slices

#: Labelled characters kept per language, and the most taken from one text.
SAMPLE_CHARS = 24_000
EXCERPT_CHARS = 400
#: Letters with a symbol of their own; all other letters of the sample are written with several symbols.
LETTERS = 62
#: Symbols parsed as one lane; phrases never cross the end of a lane.
LANE = 1024
#: Lanes stepped through together.
LANES_AT_ONCE = 2048
UNDETERMINED = "und"


def labelled_excerpts(docs: DataFrame, training: Column) -> dict[str, str]:
    """A bounded sample of each language: excerpts of the documents with the smallest hashes."""
    wanted = -(-SAMPLE_CHARS // EXCERPT_CHARS)
    text = F.col("text")
    order = F.xxhash64("text")
    spread = F.greatest(F.length(text) - EXCERPT_CHARS, F.lit(0)) + 1
    rows = (
        docs.where(training & F.col("lang").isNotNull() & (F.length(text) > 0))
        .select("lang", order.alias("order"),
                F.substring(text, (F.pmod(order, spread) + 1).cast("int"), F.lit(EXCERPT_CHARS)).alias("excerpt"))
        .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("order", "excerpt")))
        .where(F.col("n") <= wanted).orderBy("lang", "n").collect()
    )
    sample: dict[str, str] = {}
    for row in rows:
        sample[row["lang"]] = sample.get(row["lang"], "") + " " + row["excerpt"]
    return sample


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring of ``symbols``."""
    following: list[dict[int, int]] = [{}]
    longest, link, last = [0], [-1], 0
    for symbol in symbols:
        state = len(following)
        following.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = following[at][symbol]
            if longest[at] + 1 == longest[target]:
                link[state] = target
            else:
                split = len(following)
                following.append(dict(following[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                link[target] = link[state] = split
                while at >= 0 and following[at].get(symbol) == target:
                    following[at][symbol] = split
                    at = link[at]
        last = state
    return following


class PhraseModel:
    """Phrase counters of all languages over one alphabet.

    ``steps[l][state * width + symbol]`` holds twice the next state, plus one
    where the phrase ends and the symbol starts the next phrase.
    """

    def __init__(self, sample: dict[str, str]):
        self.languages = sorted(sample)
        letters = Counter(c for text in sample.values() for c in text.lower() if c.isalpha())
        self.alphabet = "".join(c for c, _ in sorted(letters.items(), key=lambda x: (-x[1], x[0])))
        #: Symbols that follow the first one of a letter without its own symbol.
        self.digits = next(n for n in range(9) if LETTERS**n > len(self.alphabet) - LETTERS)
        self.width = LETTERS + 2
        self.steps = [self._table(suffix_automaton(self.symbols(sample[l]).tolist())) for l in self.languages]

    def _codes(self) -> np.ndarray:
        """Symbols of each code point, filled up with 255.

        0 is a space, 1 a letter outside the sample, and the next ones are the
        most frequent letters.  Any other letter is 1 and its number in digits.
        """
        codes = np.full((0x110000, 1 + self.digits), 255, dtype=np.uint8)
        codes[:, 0] = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=np.uint8, count=0x110000)
        for k, letter in enumerate(self.alphabet):
            own = [k + 2] if k < LETTERS else [1, *((k - LETTERS) // LETTERS**n % LETTERS + 2 for n in range(self.digits))]
            for form in {letter, letter.upper()}:
                if len(form) == 1:
                    codes[ord(form), : len(own)] = own
        return codes

    def symbols(self, text: str) -> np.ndarray:
        if not hasattr(self, "codes"):
            self.codes = self._codes()
        found = self.codes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)].ravel()
        return found[found != 255] if self.digits else found

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "codes"}

    def _table(self, following: list[dict[int, int]]) -> np.ndarray:
        first = np.zeros(self.width, dtype=np.int32)
        for symbol, state in following[0].items():
            first[symbol] = 2 * state
        table = np.tile(first + 1, (len(following), 1))
        for state, moves in enumerate(following):
            table[state, list(moves)] = [2 * s for s in moves.values()]
        return table.ravel()

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases that each language needs for each text (texts by languages)."""
        symbols = [self.symbols(t) for t in texts]
        lanes = [-(-len(s) // LANE) for s in symbols]
        owner = np.repeat(np.arange(len(texts)), lanes)
        cells = np.zeros((len(owner), LANE), dtype=np.uint8)
        ends = np.zeros(len(owner), dtype=np.int64)
        at = 0
        for s, n in zip(symbols, lanes):
            cells[at : at + n].reshape(-1)[: len(s)] = s
            ends[at : at + n] = LANE
            if n:
                ends[at + n - 1] = len(s) - LANE * (n - 1)
            at += n
        counts = np.zeros((len(texts), len(self.languages)))
        order = np.argsort(-ends, kind="stable")
        for low in range(0, len(order), LANES_AT_ONCE):
            chosen = order[low : low + LANES_AT_ONCE]
            columns, left = np.ascontiguousarray(cells[chosen].T), ends[chosen]
            active = len(chosen) - np.searchsorted(left[::-1], np.arange(LANE), side="right")
            for k, steps in enumerate(self.steps):
                state = np.zeros(len(chosen), dtype=np.int32)
                phrases = np.ones(len(chosen), dtype=np.int32)
                for column, n in zip(columns[: left[0]], active):
                    move = steps[state[:n] * self.width + column[:n]]
                    phrases[:n] += move & 1
                    state[:n] = move >> 1
                counts[:, k] += np.bincount(owner[chosen], phrases, len(texts))
        return counts

    def identify(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; the first language in order wins ties."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        counts = self.phrases(texts)
        best = counts.argmin(axis=1)
        share = np.exp(-(counts - counts.min(axis=1, keepdims=True)))
        score = 1 / share.sum(axis=1)
        known = np.array([any(map(str.isalpha, t)) for t in texts], dtype=bool)
        return ([self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
                np.where(known, score, 0.0))


def identify_languages(docs: DataFrame, model: PhraseModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each ``doc_id``, reading whole texts.

    A null text, or one without a letter, gives ``und`` and score 0.  Repeated
    rows are scored each; columns besides ``doc_id`` and ``text`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, rows=1024):
            language, score = shared.value.identify(texts)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(language, pa.string()), pa.array(score)],
                                             names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(identify, schema)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Language of every document, learnt from the three training folds of four."""
    docs = read_table(spark, source, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = PhraseModel(labelled_excerpts(docs, ~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
