"""Find documents that hold benchmark items.

The items form an inverted index with BM25 weights.  Every passage of every
document queries it, and block-max WAND skips items that cannot reach the
threshold.  A retrieved item counts once its question and its answer are both
found around the passage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.common import WordHashes, read_table, shingle_hashes, text_slices, words_of

#: Words per passage; each starts half a passage after the one before.
PASSAGE_WORDS = 64
#: Share of the least score that half a passage of an item's own words gets.
THRESHOLD = 0.8
#: Share of the five-word runs of question and answer that must be found.
OVERLAP = 0.8
SHINGLE = 5
K1, B = 1.2, 0.75
BLOCK_POSTINGS = 32
#: Ranges of items whose largest weights bound a whole passage at once.
RANGES = 32
#: Items per broadcast index; a larger benchmark is searched one shard after another.
SHARD_ITEMS = 20_000
_MARKS = b".,;:!?\"'()[]*#$%&|"


def split_item(text: str) -> tuple[str, str]:
    """Question and answer of an item: the last sentence is the answer.

    An item of one sentence gives its last fifth, one word at least.
    """
    sentences = re.findall(r"[^.!?\n]*[.!?\n]+|[^.!?\n]+$", text)
    sentences = [s for s in sentences if re.search(r"\w", s)]
    if len(sentences) > 1:
        return "".join(sentences[:-1]), sentences[-1]
    words = text.split()
    cut = len(words) - max(1, len(words) // 5)
    return " ".join(words[:cut]), " ".join(words[cut:])


class Terms(dict):
    """Number of a word's term, without marks at its ends; 0 for terms of no item."""

    def __init__(self, number: dict[bytes, int], limit: int = 150_000):
        super().__init__()
        self.number, self.limit = number, limit

    def __missing__(self, word: bytes) -> int:
        found = self.number.get(word.strip(_MARKS), 0)
        if len(self) < self.limit:
            self[word] = found
        return found


class ItemIndex:
    """BM25 weights of the items' terms, relative to what half a passage of the item scores.

    ``postings[t]`` holds the items of term ``t`` in order, their weights, and
    the largest weight of each block of postings.
    """

    def __init__(self, items: list[tuple[int, str, str]]):
        self.ids = [i for i, _, _ in items]
        self.parts = [(question, answer) for _, question, answer in items]
        texts = [[w.strip(_MARKS) for w in words_of(f"{q} {a}")] for q, a in self.parts]
        counts = [Counter(w for w in words if w) for words in texts]
        spread = Counter(w for count in counts for w in count)
        mean = sum(map(len, texts)) / max(1, len(texts))
        self.number = {w: k + 1 for k, w in enumerate(sorted(spread))}
        postings: list[list[tuple[int, float]]] = [[] for _ in range(len(spread) + 1)]
        for item, (words, count) in enumerate(zip(texts, counts)):
            norm = K1 * (1 - B + B * len(words) / mean)
            weight = {w: np.log(1 + (len(items) - spread[w] + 0.5) / (spread[w] + 0.5)) * n * (K1 + 1) / (n + norm)
                      for w, n in count.items()}
            half = PASSAGE_WORDS // 2
            least = min((sum(weight[w] for w in set(words[i : i + half]) if w)
                         for i in range(max(1, len(words) - half + 1))), default=0)
            for w, x in weight.items():
                postings[self.number[w]].append((item, x / least if least else 0.0))
        self.postings = []
        for found in postings:
            rows, weights = [i for i, _ in found], [x for _, x in found]
            self.postings.append((rows, weights, [max(weights[i : i + BLOCK_POSTINGS])
                                                  for i in range(0, len(weights), BLOCK_POSTINGS)]))
        self.most = np.array([max(weights, default=0.0) for _, weights, _ in self.postings])
        self.by_range = np.zeros((len(self.postings), RANGES), dtype=np.float32)
        for term, (rows, weights, _) in enumerate(self.postings):
            np.maximum.at(self.by_range[term], np.array(rows, dtype=np.int64) * RANGES // max(1, len(items)), weights)

    def promising(self, terms: np.ndarray) -> list[np.ndarray | None]:
        """Distinct terms of each passage that could reach the threshold in some range of items.

        Passages that cannot give None.
        """
        half = PASSAGE_WORDS // 2
        n = max(1, -(-(len(terms) - half) // half))
        filled = np.zeros(half * (n + 1), dtype=np.int64)
        filled[: len(terms)] = terms
        passages = np.sort(np.lib.stride_tricks.sliding_window_view(filled, PASSAGE_WORDS)[::half], axis=1)
        passages[:, 1:][passages[:, 1:] == passages[:, :-1]] = 0
        possible = np.flatnonzero(self.most[passages].sum(axis=1) >= THRESHOLD - 1e-6)
        kept: list[np.ndarray | None] = [None] * n
        for low in range(0, len(possible), 1024):
            rows = possible[low : low + 1024]
            bound = self.by_range[passages[rows]].sum(axis=1).max(axis=1)
            for k in rows[bound >= THRESHOLD - 1e-4]:
                kept[k] = passages[k][passages[k] > 0]
        return kept

    def search(self, terms: list[int]) -> list[tuple[int, float]]:
        """All items whose weights over ``terms`` reach the threshold (block-max WAND)."""
        lists = [[self.postings[t][0][0], 0, self.most[t], *self.postings[t]] for t in terms]
        found = []
        while lists:
            lists.sort(key=lambda x: x[0])
            bound = 0.0
            for pivot, entry in enumerate(lists):
                bound += entry[2]
                if bound >= THRESHOLD:
                    break
            else:
                return found
            item = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == item:
                pivot += 1
            block_bound, next_item = 0.0, lists[pivot + 1][0] if pivot + 1 < len(lists) else len(self.ids)
            for entry in lists[: pivot + 1]:
                at = bisect_left(entry[3], item, entry[1])
                block = at // BLOCK_POSTINGS
                if at < len(entry[3]):
                    block_bound += entry[5][block]
                    end = (block + 1) * BLOCK_POSTINGS
                    next_item = min(next_item, entry[3][end] if end < len(entry[3]) else len(self.ids))
            if block_bound >= THRESHOLD:
                score = 0.0
                for entry in lists[: pivot + 1]:
                    at = bisect_left(entry[3], item, entry[1])
                    if at < len(entry[3]) and entry[3][at] == item:
                        score += entry[4][at]
                if score >= THRESHOLD:
                    found.append((item, score))
                next_item = item + 1
            next_item = max(next_item, item + 1)
            for entry in lists[: pivot + 1]:
                entry[1] = bisect_left(entry[3], next_item, entry[1])
                entry[0] = entry[3][entry[1]] if entry[1] < len(entry[3]) else -1
            lists = [entry for entry in lists if entry[0] >= 0]
        return found


class PassageSearch:
    """Searches all passages of a text, and verifies what they retrieve."""

    def __init__(self, index: ItemIndex):
        self.index, self.terms, self.hashes = index, Terms(index.number), WordHashes()
        self.runs = [tuple(self._runs(words_of(part)) for part in parts) for parts in index.parts]

    def _runs(self, words: list[bytes]) -> tuple[int, np.ndarray]:
        words = [x for x in (w.strip(_MARKS) for w in words) if x]
        width = min(SHINGLE, len(words))
        return width, shingle_hashes(self.hashes.of(words), width) if width else np.zeros(0, np.uint64)

    def _overlap(self, part: tuple[int, np.ndarray], hashes: np.ndarray) -> float:
        width, runs = part
        if not width:
            return 1.0
        return float(np.isin(runs, shingle_hashes(hashes, width)).mean()) if len(hashes) >= width else 0.0

    def items_in(self, text: str) -> list[tuple[int, float, float, float]]:
        """``(item, score, question overlap, answer overlap)`` of each item found, at its best passage."""
        words, half = words_of(text), PASSAGE_WORDS // 2
        terms = np.fromiter(map(self.terms.__getitem__, words), dtype=np.int64, count=len(words))
        best: dict[int, tuple[float, float, float]] = {}
        for k, own in enumerate(self.index.promising(terms)):
            if own is None:
                continue
            for item, score in self.index.search(own.tolist()):
                question, answer = self.runs[item]
                reach = len(question[1]) + len(answer[1]) + 4 * SHINGLE
                near = [x for x in (w.strip(_MARKS) for w in words[max(0, k * half - reach) : k * half + PASSAGE_WORDS + reach]) if x]
                hashes = self.hashes.of(near)
                overlaps = self._overlap(question, hashes), self._overlap(answer, hashes)
                if min(overlaps) >= OVERLAP and score > best.get(item, (0.0,))[0]:
                    best[item] = (score, *overlaps)
        return [(item, *values) for item, values in sorted(best.items())]


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of document and benchmark item where the document holds the item.

    ``items`` has ``item_id`` and either ``question`` and ``answer`` or one
    ``text``.  Returns ``doc_id``, ``item_id``, ``score`` (BM25 relative to half
    a passage of the item), ``question_overlap`` and ``answer_overlap``.  Items
    without words are never found, and documents without text hold none.
    Repeated documents give a row each; other columns are ignored.
    """
    spark = docs.sparkSession
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("item_id", T.LongType()),
                           *(T.StructField(n, T.DoubleType()) for n in ("score", "question_overlap", "answer_overlap"))])
    split = "question" in items.columns
    items = items.select(F.col("item_id").cast("long"), *(["question", "answer"] if split else ["text"])).dropDuplicates()
    shards = max(1, -(-items.count() // SHARD_ITEMS))

    def search_shard(shard: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64(*items.columns), F.lit(shards)) == shard).collect()
        parts = [(r[0], r[1] or "", r[2] or "") if split else (r[0], *split_item(r[1] or "")) for r in rows]
        index = spark.sparkContext.broadcast(ItemIndex(sorted(p for p in parts if p[0] is not None and words_of(p[1] + " " + p[2]))))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = PassageSearch(index.value)
            for part, texts in text_slices(batches):
                found = [(i, *hit) for i, text in enumerate(texts) for hit in passages.items_in(text)]
                columns = list(zip(*found)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(columns[0], pa.int64())),
                     pa.array([index.value.ids[i] for i in columns[1]], pa.int64()),
                     *(pa.array(c, pa.float64()) for c in columns[2:])], names=schema.names)

        return docs.select("doc_id", "text").mapInArrow(search, schema)

    return reduce(DataFrame.unionAll, [search_shard(k) for k in range(shards)])


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return contaminated(read_table(spark, source, "documents"), read_table(spark, source, "benchmark"))
