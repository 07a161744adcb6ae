"""Approximate nearest neighbours over learned partitions.

A neighbour graph of a bounded sample is cut into parts of equal size that keep
neighbours together.  A small classifier learns to name a vector's part.  It
files every vector under its most probable part and sends each query to several
parts, where the inner products are computed exactly.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.common import read_table
from cohortflow.llm.labelled import Adam

#: Vectors per part that the number of parts aims at, and sample vectors per part.
PART_ROWS = 1200
SAMPLE_PER_PART = 256
MAX_PARTS = 64
GRAPH_NEIGHBOURS = 12
HIDDEN = 96
PASSES = 15
#: A query visits parts until their probabilities reach this sum, and this share of all parts at least.
PROBE_MASS = 0.95
PROBE_SHARE = 0.1
#: Neighbouring parts that one search task holds, so that it returns a query's best rows once for all of them.
PARTS_TOGETHER = 12
#: Most index rows, and most queries, that one search task holds.
BLOCK_ROWS = 20_000
BLOCK_QUERIES = 20_000


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that is neither zero nor holds a null or non-finite number."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0))


def neighbour_graph(points: np.ndarray, k: int = GRAPH_NEIGHBOURS) -> np.ndarray:
    """The ``k`` points with the largest inner product for each point."""
    k, points = min(k, len(points) - 1), points.astype(np.float32)
    found = np.empty((len(points), k), dtype=np.int32)
    for low in range(0, len(points), 128):
        products = points[low : low + 128] @ points.T
        products[np.arange(len(products)), np.arange(low, low + len(products))] = -np.inf
        found[low : low + 128] = np.argpartition(products, -k, axis=1)[:, -k:]
    return found


def balanced_parts(points: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Cut the neighbour ``graph`` into equal parts with few cut edges.

    Halving along main directions gives a start.  Then points move, most gain
    first, to the part that holds most of their neighbours while it has room.
    """
    part = np.zeros(len(points), dtype=np.int64)

    def halve(rows: np.ndarray, low: int, high: int) -> None:
        if high - low == 1:
            part[rows] = low
            return
        centred = points[rows] - points[rows].mean(axis=0)
        direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order, middle = rows[np.argsort(centred @ direction, kind="stable")], (low + high) // 2
        cut = len(rows) * (middle - low) // (high - low)
        halve(order[:cut], low, middle)
        halve(order[cut:], middle, high)

    halve(np.arange(len(points)), 0, parts)
    room = int(np.ceil(1.1 * len(points) / parts))
    linked = np.concatenate([np.repeat(np.arange(len(points)), graph.shape[1]), graph.ravel()])
    other = np.concatenate([graph.ravel(), np.repeat(np.arange(len(points)), graph.shape[1])])
    for _ in range(rounds):
        votes = np.zeros((len(points), parts))
        np.add.at(votes, (linked, part[other]), 1)
        gain = votes.max(axis=1) - votes[np.arange(len(points)), part]
        size = np.bincount(part, minlength=parts)
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            target = int(votes[i].argmax())
            if size[target] < room:
                size[part[i]] -= 1
                size[target] += 1
                part[i] = target
    return part


class PartClassifier:
    """One hidden layer and a softmax over the parts.

    It learns in which parts a point's neighbours lie, itself included, so its
    probabilities say how much of a query's answer each part holds.
    """

    def __init__(self, points: np.ndarray, parts: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.values = {"in": rng.normal(0, points.shape[1] ** -0.5, (points.shape[1], HIDDEN)),
                       "shift": np.zeros(HIDDEN), "out": np.zeros((HIDDEN, parts)), "bias": np.zeros(parts)}
        adam = Adam(self.values, 0.005)
        if parts > 1:
            graph = neighbour_graph(points)
            part = balanced_parts(points, graph, parts)
            near = np.column_stack([part, part[graph]])
            target = np.zeros((len(points), parts))
            np.add.at(target, (np.arange(len(points))[:, None], near), 1 / near.shape[1])
        for _ in range(PASSES if parts > 1 else 0):
            for batch in np.array_split(rng.permutation(len(points)), max(1, len(points) // 256)):
                hidden, probability = self._forward(points[batch])
                error = (probability - target[batch]) / len(batch)
                back = (error @ self.values["out"].T) * (hidden > 0)
                adam.update({"in": points[batch].T @ back, "shift": back.sum(axis=0),
                             "out": hidden.T @ error + 1e-4 * self.values["out"], "bias": error.sum(axis=0)})

    def _forward(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(points @ self.values["in"] * 4 + self.values["shift"], 0)
        scores = hidden @ self.values["out"] + self.values["bias"]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return hidden, scores / scores.sum(axis=1, keepdims=True)

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        return self._forward(directions(points))[1]


def directions(points: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one: the part depends on the direction only."""
    scaled = points / np.abs(points).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def best_in_block(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows ``(query, id, score)`` of each query's ``k`` best points other than itself.

    Equal points are compared once and stand for their ``k + 1`` smallest ids.
    """
    order = np.argsort(ids, kind="stable")
    _, first, group = np.unique(np.ascontiguousarray(points[order]).view(f"V{8 * points.shape[1]}").ravel(),
                                return_index=True, return_inverse=True)
    distinct = points[order][first]
    by_group = np.argsort(group, kind="stable")
    starts = np.concatenate([[0], np.cumsum(np.bincount(group))])
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for low in range(0, len(queries), 128):
        products = queries[low : low + 128] @ distinct.T
        wanted = min(k + 1, products.shape[1])
        least = np.partition(products, -wanted, axis=1)[:, -wanted]
        for q, row in enumerate(products):
            close = np.flatnonzero(row >= least[q] - 1e-9 * (1 + abs(least[q])))
            exact = (distinct[close] * queries[low + q]).sum(axis=1)
            members = [ids[order[by_group[starts[g] : min(starts[g + 1], starts[g] + k + 1)]]] for g in close]
            candidate = np.concatenate(members)
            score = np.repeat(exact, [len(m) for m in members])
            kept = np.lexsort((candidate, -score))
            kept = kept[candidate[kept] != query_ids[low + q]][:k]
            found.append((np.full(len(kept), query_ids[low + q]), candidate[kept], score[kept]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (ids[:0], ids[:0], np.zeros(0))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows found for each query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Nearness is the inner product in double precision; ties go to the smaller
    id, and a row is never its own neighbour.  Unusable vectors take no part.
    Vectors are compared with those that have as many numbers, one search for
    each such width.  Repeated rows count once per row in the index; a repeated
    query is answered once per width.  An empty table gives an empty result.
    """
    rows = usable(vectors)
    widths = rows.groupBy(F.size("embedding").alias("width")).count().orderBy("width").collect()
    found = [_nearest_of_width(rows.where(F.size("embedding") == w), is_query, k, w, total) for w, total in widths]
    if not found:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionAll, found)


def _nearest_of_width(rows: DataFrame, is_query: Column, k: int, width: int, total: int) -> DataFrame:
    """:func:`nearest` among ``total`` usable vectors of ``width`` numbers each."""
    schema = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()),
                           T.StructField("score", T.DoubleType())])
    parts = int(min(MAX_PARTS, max(1, total // PART_ROWS)))
    sample = rows.groupBy("embedding").agg(F.min("vec_id").alias("vec_id")).orderBy(
        F.xxhash64("vec_id"), "vec_id").limit(parts * SAMPLE_PER_PART).toArrow()
    points = directions(_matrix(sample["embedding"], width))
    parts = min(parts, len(points))
    classifier = rows.sparkSession.sparkContext.broadcast(PartClassifier(points, parts))

    def file_rows(batches):
        for batch in batches:
            part = classifier.value.probabilities(_matrix(batch.column(1), width)).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part, pa.int32())], names=["vec_id", "embedding", "part"])

    index_schema = T.StructType([*rows.schema.fields, T.StructField("part", T.IntegerType())])
    index = rows.mapInArrow(file_rows, index_schema)
    held = dict(index.groupBy("part").count().collect())
    sizes = np.array([held.get(p, 0) for p in range(parts)])

    def route(batches):
        for batch in batches:
            probability = classifier.value.probabilities(_matrix(batch.column(1), width))
            order = np.argsort(-probability, axis=1, kind="stable")
            before = np.cumsum(np.take_along_axis(probability, order, axis=1), axis=1)
            candidates = np.cumsum(sizes[order], axis=1)
            rank = np.arange(parts)
            visited = (rank < max(1, PROBE_SHARE * parts)) | (np.roll(before, 1, axis=1) < PROBE_MASS) \
                | (np.roll(candidates, 1, axis=1) <= k)
            visited[:, 0] = True
            targets = [o[v].astype(np.int32) for o, v in zip(order, visited)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(targets, pa.list_(pa.int32()))],
                                             names=["vec_id", "embedding", "visited"])

    query_schema = T.StructType([*rows.schema.fields, T.StructField("visited", T.ArrayType(T.IntegerType()))])
    queries = rows.where(is_query).dropDuplicates(["vec_id"])
    query_blocks = F.lit(int(-(-total // BLOCK_QUERIES // parts) or 1))
    cells = [int(sizes[p : p + PARTS_TOGETHER].sum()) for p in range(0, parts, PARTS_TOGETHER)]
    blocks = F.create_map(*(F.lit(x) for c, held in enumerate(cells) for x in (c, max(1, -(-held // BLOCK_ROWS)))))
    cell_of = lambda part: F.floor(part / PARTS_TOGETHER).cast("int")
    spread = lambda n: F.sequence(F.lit(0), (n - 1).cast("int"))
    routed = (queries.mapInArrow(route, query_schema)
              .withColumn("cell", F.explode(F.array_distinct(F.transform("visited", cell_of))))
              .withColumn("query_block", F.pmod(F.xxhash64("vec_id"), query_blocks).cast("int"))
              .withColumn("block", F.explode(spread(blocks[F.col("cell")]))))
    dealt = (index.withColumn("cell", cell_of(F.col("part")))
             .withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks[F.col("cell")]).cast("int"))
             .withColumn("query_block", F.explode(spread(query_blocks))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if left.num_rows and right.num_rows:
            part, ids, points = left["part"].to_numpy(), left["vec_id"].to_numpy(), _matrix(left["embedding"], width)
            query_ids, queries = right["vec_id"].to_numpy(), _matrix(right["embedding"], width)
            visited = right["visited"].combine_chunks()
            visitor, target = visited.value_parent_indices().to_numpy(), visited.flatten().to_numpy()
            for p in np.unique(part):
                own, asking = part == p, visitor[target == p]
                found.append(best_in_block(ids[own], points[own], query_ids[asking], queries[asking], k))
        query, near, score = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((near, -score, query))
        query = query[order]
        best = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
        return pa.table(dict(zip(schema.names, (np.concatenate([f[0] for f in found])[best], near[best], score[best]))))

    keys = ["cell", "block", "query_block"]
    best = dealt.groupBy(*keys).cogroup(routed.groupBy(*keys)).applyInArrow(search, schema)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, searched among all vectors."""
    return nearest(read_table(spark, source, "embeddings"), F.col("vec_id") % 20 == 0)
