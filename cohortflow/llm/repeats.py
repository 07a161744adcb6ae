"""Remove passages that occur more than once in a corpus, by sorting suffixes.

Two equal strings of ``LENGTH`` bytes choose the same anchor inside them, so only
suffixes around anchors whose next bytes occur twice need sorting.  Sampled
splitters deal them out in ranges, each range sorts its suffixes token by token,
some thousand anchors at a time, and groups that cross a boundary are compared once more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.common import mixed, read_table, stored, text_slices

LENGTH = 200
#: Bytes from the anchor that two places must share before they are compared.
GRAM = 32
#: Bytes per token of a suffix; ``LENGTH`` is a multiple.
TOKEN = 40
#: Start positions handled at once in a long text.
SEGMENT = 1 << 20
#: Distinct surroundings of one anchor that a range keeps together.
GROUP_BLOCKS = 10_000
#: Surroundings that a task sorts at once, besides the rest of an anchor's.
PIECE_ROWS = 8_192
_POWER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(first, last, anchor)``: starts ``first..last`` whose strings choose ``anchor``.

    A string chooses the place with the smallest hash of eight bytes, the
    leftmost on ties, so its choice depends on its own bytes only.
    """
    starts = len(data) - LENGTH + 1
    if starts < 1:
        return (np.zeros(0, np.int64),) * 3
    value = data[: starts + LENGTH - GRAM + 7].astype(np.uint64)
    for shift in (1, 2, 4):
        value = value[:-shift] | (value[shift:] << np.uint64(8 * shift))
    value = (mixed(value) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(value), dtype=np.uint64)
    width, wanted = 1, LENGTH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        value = np.minimum(value[:-step], value[step:])
        width += step
    chosen = (value[:starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    return first, np.concatenate([first[1:], [starts]]) - 1, chosen[first]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of each text.  Where the surroundings repeat within a batch, all but
    the first are settled here and get a key of their own, so they gather nowhere."""
    for part, texts in text_slices(batches):
        keys, gram, block, first, last, settled = [], [], [], [], [], []
        seen: dict[tuple[int, int], int] = {}
        for key, text in zip(part.column(0).to_pylist(), texts):
            data = text.encode("utf-8", "surrogatepass")
            view = np.frombuffer(data, dtype=np.uint8)
            for low in range(0, max(1, len(data) - LENGTH + 1), SEGMENT):
                found = anchors(view[low : low + SEGMENT + LENGTH - 1])
                for lo, hi, at in zip(*((x + low).tolist() for x in found)):
                    g = xxhash.xxh3_64_intdigest(data[at : at + GRAM]) - (1 << 63)
                    b = xxhash.xxh3_64_intdigest(data[lo : hi + LENGTH], seed=at - lo) - (1 << 63)
                    earlier = seen.setdefault((g, b), len(gram))
                    if earlier < len(gram):
                        settled[earlier], g = True, (key ^ (lo * 0x9E3779B97F4A7C15)) % (1 << 63)
                    keys.append(key), gram.append(g), block.append(b), first.append(lo), last.append(hi)
                    settled.append(earlier < len(gram) - 1)
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(x, pa.int64()) for x in (keys, gram, block)), pa.array(first, pa.int32()),
             pa.array(last, pa.int32()), pa.array(settled, pa.bool_())],
            names=["key", "gram", "block", "first", "last", "settled"])


def repeated_groups(tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts whose strings occur more than once among ``starts``, and their group numbers.

    Multikey sorting: suffixes that agree so far are sorted by their next token,
    and those left alone drop out.
    """
    group = np.zeros(len(starts), dtype=np.int64)
    for at in range(0, LENGTH, TOKEN):
        token = tokens[starts + at]
        order = np.lexsort((token, group))
        starts, group, token = starts[order], group[order], token[order]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (token[1:] != token[:-1])])[: len(starts)]
        group = np.cumsum(new) - 1
        kept = np.bincount(group)[group] > 1 if len(group) else new
        starts, group = starts[kept], group[kept]
    return starts, group


def suffix_tokens(data: np.ndarray) -> np.ndarray:
    """Hash of the ``TOKEN`` bytes that start at each place."""
    n = len(data) - TOKEN + 1
    total = np.zeros(n, dtype=np.uint64)
    values = _BYTE_VALUES[data]
    for k in range(TOKEN):
        total *= _POWER
        total += values[k : k + n]
    return mixed(total)


def _runs(key: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring starts as ``(key, first, last)``."""
    order = np.lexsort((start, key))
    key, start = key[order], start[order]
    new = np.concatenate([[True], (key[1:] != key[:-1]) | (start[1:] != start[:-1] + 1)])[: len(key)]
    first = np.flatnonzero(new)
    return key[first], start[first], start[np.append(first[1:], len(key))[: len(first)] - 1]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows ordered by ``gram`` and ``part`` in small tables, none of which cuts such a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, PIECE_ROWS):
            table = pa.Table.from_batches([*held, batch.slice(start, PIECE_ROWS)])
            gram, part = table["gram"].to_numpy(), table["part"].to_numpy()
            borders = np.flatnonzero((gram[1:] != gram[:-1]) | (part[1:] != part[:-1])) + 1
            whole = int(borders[-1]) if len(borders) else 0
            if whole:
                yield table.slice(0, whole)
            held = table.slice(whole).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _sorted_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Starts of repeated strings in one range of suffixes, piece by piece.

    An anchor with more surroundings than a range keeps together is ``shared``:
    one start of each of its distinct strings is passed on with the string's hash.
    """
    for table in _pieces(batches):
        yield from _sorted_piece(table)


def _sorted_piece(table: pa.Table) -> Iterator[pa.RecordBatch]:
    names = ["key", "first", "last", "string"]
    blocks = table["bytes"].to_pylist()
    lengths = np.fromiter(map(len, blocks), dtype=np.int64, count=len(blocks))
    data = np.frombuffer(b"".join(blocks), dtype=np.uint8)
    key, first, shared = (table[c].to_numpy() for c in ("key", "first", "shared"))
    tokens, offsets = suffix_tokens(data), np.cumsum(lengths) - lengths
    counts = lengths - LENGTH + 1
    owner = np.repeat(np.arange(len(lengths)), counts)
    starts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[owner]
    found, _ = repeated_groups(tokens, starts)
    where = np.searchsorted(offsets, found, side="right") - 1
    runs = _runs(key[where], found - offsets[where] + first[where])
    yield pa.RecordBatch.from_arrays([pa.array(runs[0]), pa.array(runs[1], pa.int32()), pa.array(runs[2], pa.int32()),
                                      pa.nulls(len(runs[0]), pa.int64())], names=names)
    if shared.any():
        chosen = shared[owner]
        starts, owner = starts[chosen], owner[chosen]
        string = np.zeros(len(starts), dtype=np.uint64)
        for at in range(0, LENGTH, TOKEN):
            string = mixed(string * _POWER + tokens[starts + at])
        string, one = np.unique(string, return_index=True)
        start = pa.array(starts[one] - offsets[owner[one]] + first[owner[one]], pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(key[owner[one]]), start, start, pa.array(string.view(np.int64))], names=names)


def repeated_starts(texts: DataFrame) -> DataFrame:
    """``key``, ``first``, ``last``: runs of starts whose strings also start elsewhere.

    ``texts`` has ``key``, a hash of the row's content, and ``text``.
    """
    found = texts.mapInArrow(_anchor_rows, "key long, gram long, block long, first int, last int, settled boolean")
    same_gram, same_block = Window.partitionBy("gram"), Window.partitionBy("gram", "block")
    ranked = (found.repartition("gram")
              .withColumn("copy", F.row_number().over(same_block.orderBy("key", "first")))
              .withColumn("copies", F.count("*").over(same_block))
              .withColumn("blocks", F.sum((F.col("copy") == 1).cast("long")).over(same_gram)))
    whole, compared = F.col("settled") | (F.col("copies") > 1), (F.col("copy") == 1) & (F.col("blocks") > 1)
    places = stored(ranked.where(whole | compared).select(
        "key", "gram", "block", "first", "last", "blocks", whole.alias("whole"), compared.alias("compared")))

    cut = lambda a: F.struct(
        a["gram"].alias("gram"), F.pmod(a["block"], F.ceil(a["blocks"] / GROUP_BLOCKS)).alias("part"),
        (a["blocks"] > GROUP_BLOCKS).alias("shared"), a["first"].alias("first"),
        F.substring(F.col("text").cast("binary"), a["first"] + 1, a["last"] - a["first"] + LENGTH).alias("bytes"))
    wanted = places.where("compared").groupBy("key").agg(
        F.collect_list(F.struct("gram", "block", "first", "last", "blocks")).alias("wanted"))
    suffixes = texts.join(wanted, "key").select("key", F.explode(F.transform("wanted", cut)).alias("a")).select("key", "a.*")
    ranges = suffixes.repartitionByRange("gram", "part").sortWithinPartitions("gram", "part").mapInArrow(
        _sorted_range, "key long, first int, last int, string long")
    across = Window.partitionBy(F.coalesce("string", F.xxhash64("key", "first")))
    repeated = ranges.withColumn("ranges", F.count("*").over(across)).where(F.col("string").isNull() | (F.col("ranges") > 1))
    return places.where("whole").select("key", "first", "last").unionAll(repeated.select("key", "first", "last"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte covered by a ``LENGTH``-byte string that starts anywhere else as well.

    Matches never cross documents, but count within one.  They are judged on
    the input, so all copies of a repeated passage go.  Keeps all columns and
    adds ``kept`` (the remaining bytes of the UTF-8 text) and ``removed`` (the
    cut spans, as ``start`` and ``end``).  A null text counts as empty.  Repeated
    rows are copies of each other; columns of any other name may be present.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select(F.struct(*docs.columns).alias("row"), text.alias("text"),
                       F.xxhash64(*(["doc_id"] if "doc_id" in docs.columns else []), text).alias("key"))
    runs = repeated_starts(base.select("key", "text")).groupBy("key").agg(
        F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))

    @F.pandas_udf("kept binary, starts array<int>, ends array<int>")
    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, last in zip(texts, firsts, lasts):
            data = text.encode("utf-8", "surrogatepass")
            if first is None or not len(first):
                rows.append((data, [], []))
                continue
            change = np.zeros(len(data) + 1, dtype=np.int32)
            np.add.at(change, np.asarray(first), 1)
            np.add.at(change, np.asarray(last) + LENGTH, -1)
            gone = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
            edges = np.flatnonzero(gone[1:] != gone[:-1])
            rows.append((np.frombuffer(data, dtype=np.uint8)[~gone[1:-1]].tobytes(), edges[::2].tolist(), edges[1::2].tolist()))
        return pd.DataFrame(rows, columns=["kept", "starts", "ends"])

    # Otherwise a filter on the result runs the function a second time, in Python workers of its own.
    once = cut.asNondeterministic()
    return base.join(runs, "key", "left").select("row", once("text", "firsts", "lasts").alias("cut")).select(
        "row.*", F.col("cut.kept").alias("kept"),
        F.arrays_zip(F.col("cut.starts").alias("start"), F.col("cut.ends").alias("end")).alias("removed"))


def document_repeats(spark: SparkSession, source: str) -> DataFrame:
    """What is left of every document without passages that repeat in the corpus."""
    left = without_repeats(read_table(spark, source, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return left.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
