"""Near-duplicate vectors by sorted projection passes.

Each pass gives every vector a code, the sides of 63 random planes on which it
lies, and sorts the vectors by it.  Similar vectors share the first signs more
often than not and so come to stand near each other, where a window compares
them.  A pair that one pass misses is found by another; the number of passes
follows from the number of vectors.  Pairs that pass the comparison are united
into groups, and a last step compares the members of each group with each other,
so that a vector's links are complete within its group however large that is.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.common import ranked, read_table, stored
from cohortflow.llm.components import connected_components

COSINE = 0.93
#: Later neighbours in a pass that each vector is compared with.
WINDOW = 1024
#: Vectors that one task compares at a time.
BLOCK = 8192
#: Share of pairs right at the least cosine that no pass may find.
MISSED = 0.01
PLANES = 63


def passes_for(vectors: int, cosine: float) -> int:
    """Passes after which a pair at ``cosine`` has stood in one window, but for the share ``MISSED``.

    In a sorted table of random codes, vectors that share ``log2(vectors / WINDOW)`` signs are within a window.
    """
    signs = max(1.0, math.log2(max(vectors, 1) / WINDOW))
    found = (1 - math.acos(cosine) / math.pi) ** signs
    return math.ceil(math.log(MISSED) / math.log(1 - found))


def _units(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    x = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row that each row is linked with, directly or not, by the pairs ``a``, ``b``."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        for side in (a, b):
            np.minimum.at(after, root[side], low)
            np.minimum.at(after, side, low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def _codes(nodes: DataFrame, passes: int) -> DataFrame:
    """``node``, ``label``, ``turn`` and ``code``, one row per vector and pass."""

    def project(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _units(pa.chunked_array([batch.column(2)]))
            for turn in range(passes):
                planes = np.random.default_rng(turn).standard_normal((x.shape[1], PLANES))
                code = (x @ planes > 0) @ (1 << np.arange(PLANES, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(np.full(len(x), turn, np.int32)), pa.array(code)],
                    ["node", "label", "turn", "code"])

    return nodes.select("node", "label", "vector").mapInArrow(
        project, f"node long, label {nodes.schema['label'].dataType.simpleString()}, turn int, code long")


def _window_links(nodes: DataFrame, places: DataFrame, cosine: float) -> DataFrame:
    """Edges ``a``, ``b`` that unite the verified pairs of all windows, at most one per vector and block."""

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        x, node = _units(table["vector"]), table["node"].to_numpy()
        group = table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        found = []
        for first in range(0, len(x), 256):
            own, near = slice(first, first + 256), slice(first, first + 256 + WINDOW)
            hit = (x[own] @ x[near].T >= cosine) & (group[own, None] == group[None, near])
            i, j = np.nonzero(hit)
            later = (j > i) & (j <= i + WINDOW)
            found.append((i[later] + first, j[later] + first))
        root = _roots(len(x), *(np.concatenate(side) for side in zip(*found)))
        linked = root != np.arange(len(x))
        return pa.table({"a": node[linked], "b": node[root[linked]]})

    block = F.expr(f"place div {BLOCK}")
    # The first rows of a block also follow the last ones of the block before.
    blocks = F.when((F.col("place") % BLOCK < WINDOW) & (F.col("place") >= BLOCK), F.array(block, block - 1)).otherwise(F.array(block))
    return places.withColumn("block", F.explode(blocks)).join(nodes.select("node", "vector"), "node").groupBy(
        "turn", "block").applyInArrow(link, "a long, b long")


def _link_counts(nodes: DataFrame, members: DataFrame, cosine: float) -> DataFrame:
    """``node`` and ``others``: vectors of the same group at ``cosine`` or more, copies of the own one left out.

    Groups (``root``) lie one after another in blocks.  Two blocks are compared
    only if one group reaches into both.
    """

    def count(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        one, two = table["one"][0].as_py(), table["two"][0].as_py()
        x, root, copies = _units(table["vector"]), table["root"].to_numpy(), table["copies"].to_numpy()
        block = table["block"].to_numpy()
        left, right = np.flatnonzero(block == one), np.flatnonzero(block == two)
        others = np.zeros(len(x), dtype=np.int64)
        for first in range(0, len(left), 512):
            own = left[first : first + 512]
            hit = (x[own] @ x[right].T >= cosine) & (root[own, None] == root[None, right]) & (own[:, None] != right[None, :])
            others[own] += hit @ copies[right]
            if one != two:
                others[right] += copies[own] @ hit
        return pa.table({"node": table["node"], "others": others})

    rows = ranked(members, [], ["root", "node"]).select("node", "root", F.col("_place").alias("place"),
                                                       F.expr(f"_place div {BLOCK}").alias("block"))
    spans = rows.groupBy("root").agg(F.min("block").alias("low"), F.max("block").alias("high")).where("low < high")
    pairs = spans.select(F.explode(F.sequence("low", "high")).alias("one"), "high").select(
        "one", F.explode(F.sequence("one", "high")).alias("two")).where("one < two")
    pairs = pairs.unionAll(rows.select(F.col("block").alias("one"), F.col("block").alias("two"))).distinct()
    sides = pairs.select("one", "two", F.explode(F.array_distinct(F.array("one", "two"))).alias("block"))
    return rows.join(sides, "block").join(nodes.select("node", "vector", "copies"), "node").groupBy("one", "two").applyInArrow(
        count, "node long, others long").groupBy("node").agg(F.sum("others").alias("others"))


def link_near_vectors(rows: DataFrame, key: str, vector: str, label: str, cosine: float = COSINE) -> DataFrame:
    """Near duplicates among vectors of equal label: ``key``, ``n_links``, ``component_id`` and ``kept`` per row.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest key of all rows linked directly or not, and ``kept`` marks the row
    that has it.  Vectors that are null, zero or hold a null or non-finite
    entry, and rows without a label, are linked with nothing.  Equal vectors
    are compared once and always linked.  Vectors of different lengths are
    never linked.  Rows without a key take part, but never name a component
    that has a key.  Other columns are not read.
    """
    rows = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    usable = F.coalesce(F.col("label").isNotNull() & F.forall("vector", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
                        & F.exists("vector", lambda c: c != 0), F.lit(False))
    # Two 64-bit hashes tell any two vectors apart.
    content = F.when(usable, F.struct(F.xxhash64("label", "vector"), F.xxhash64(F.lit("second"), "vector", "label")))
    rows = rows.withColumn("content", content)
    nodes = stored(rows.where("content is not null").groupBy("content").agg(
        F.min("key").alias("least"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    ).withColumn("node", F.monotonically_increasing_id()))
    edges = None
    for size, most in nodes.groupBy(F.size("vector"), "label").count().groupBy("size(vector)").agg(F.max("count")).collect():
        part = nodes.where(F.size("vector") == size)
        places = ranked(_codes(part, passes_for(most, cosine)), ["turn"], ["label", "code", "node"]).withColumnRenamed("_place", "place")
        found = _window_links(part, places, cosine)
        edges = found if edges is None else edges.unionAll(found)
    if edges is None:
        members = nodes.select("node", F.col("node").alias("root")).limit(0)
    else:
        linked = stored(connected_components(edges))
        members = linked.unionAll(linked.select(F.col("root").alias("node"), "root").distinct())
    counts = _link_counts(nodes, members, cosine)
    named = members.join(nodes.select("node", "least"), "node")
    names = named.groupBy("root").agg(F.min("least").alias("name"))
    found = nodes.select("node", "content", "copies", "least").join(counts, "node", "left").join(
        members.join(names, "root").select("node", "name"), "node", "left")
    found = found.select(F.col("content").alias("same"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("name", "least").alias("name"))
    return rows.select("key", "content").join(found, F.col("content") == F.col("same"), "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("content").isNull(), F.col("key")).otherwise(F.col("name")).alias("component_id")
    ).withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Near duplicates among all embeddings of equal label."""
    return link_near_vectors(read_table(spark, source, "embeddings"), "vec_id", "embedding", "label")
