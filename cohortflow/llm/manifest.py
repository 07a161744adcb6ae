"""Merkle manifest of a dataset: one digest per row, one per group, and one for all.

Every row is a leaf.  Within a group, each run of 16 consecutive nodes becomes
one node, until one is left; the groups' last nodes are joined in the same way
into the root.  Only every third level is written.  A proof needs the levels
between, so these are computed again from the written nodes below them, one
subtree of 4,096 nodes at a time, and forgotten once its proofs are out.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.common import fold, ranked, read_table, stored

#: Consecutive nodes that share a parent.
ARITY = 16
#: Levels from one written level to the next.
LEVELS = 3
#: Nodes of a written level below one node of the next.
SPAN = ARITY**LEVELS

STEPS = "array<struct<left: binary, right: binary>>"


@dataclass(frozen=True)
class Manifest:
    """Written levels of a manifest, the lowest first, and its root.

    ``groups`` holds the same for the tree over the groups.  ``root`` is None
    for a table without rows.
    """

    levels: list[DataFrame]
    groups: list[DataFrame]
    root: str | None


def record_digest(*fields: Column) -> Column:
    """SHA-256 (hex) of a record: ``-`` for a null field, else its UTF-8 length, a colon and its text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]).cast("binary"), 256)


def _levels(nodes: list[bytes], size: int) -> list[list[bytes]]:
    """The given nodes of one subtree and the levels above; ``size`` counts the nodes of the whole tree's level."""
    found = [nodes]
    while size > 1 and len(found) <= LEVELS:
        nodes = [sha256(b"".join(nodes[i : i + ARITY]).hex().encode()).digest() for i in range(0, len(nodes), ARITY)]
        size = -(-size // ARITY)
        found.append(nodes)
    return found


def _top(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    size = table["size"][0].as_py()
    top = _levels(table["node"].to_pylist(), size)[-1]
    return pa.table({
        "tree": table["tree"].slice(0, 1),
        "place": pa.array([table["place"][0].as_py() // SPAN], pa.int64()),
        "size": pa.array([-(-size // SPAN)], pa.int64()),
        "node": pa.array(top, pa.binary()),
    })


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """Written levels above ``nodes`` (``tree``, ``place``, ``size``, ``node``) until each tree has one node."""
    levels = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        below = levels[-1].select("tree", "place", "size", "node")
        levels.append(stored(below.groupBy("tree", F.expr(f"place div {SPAN}")).applyInArrow(_top, below.schema)))
        largest = -(-largest // SPAN)
    return levels


def _placed(nodes: DataFrame, tree: str, order: list[str]) -> DataFrame:
    return ranked(nodes, [tree], order).withColumnsRenamed({"_place": "place", "_size": "size"})


def build_manifest(rows: DataFrame, group: str, key: str, digest: Column, **kept: Column) -> Manifest:
    """Build the manifest of ``rows``, whose leaf is the hex ``digest``.

    Leaves of a group ascend by ``key``, null first, and groups by ``group``
    in the same way; rows with equal keys follow by their digest, so the root
    does not depend on how the table is stored.  A null group is a group of its
    own.  Columns given as ``kept`` stay beside the leaf; no others are read.
    """
    leaves = rows.select(F.col(group).alias("tree"), F.col(key).alias("key"), F.unhex(digest).alias("node"),
                         *[column.alias(name) for name, column in kept.items()])
    levels = _grow(_placed(leaves, "tree", ["key", "node"]))
    tops = levels[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("group"), "node")
    groups = _grow(_placed(tops, "tree", ["group"]))
    root = groups[-1].select(F.lower(F.hex("node"))).first()
    return Manifest(levels, groups, root and root[0])


def _prove(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Add to each node of one subtree its siblings on every level up to the root."""
    nodes = nodes.sort_by("place")
    levels = _levels(nodes["node"].to_pylist(), nodes["size"][0].as_py() if nodes.num_rows else 0)
    sides = []
    for level in levels[:-1]:
        runs = [(i - i % ARITY, i) for i in range(len(level))]
        sides.append([(b"".join(level[first:i]), b"".join(level[i + 1 : first + ARITY])) for first, i in runs])
    rest = [(s["left"], s["right"]) for s in above["steps"][0].as_py()]
    steps = [pair for i in range(nodes.num_rows) for pair in (*(side[i // ARITY**k] for k, side in enumerate(sides)), *rest)]
    height = len(sides) + len(rest)
    pairs = pa.StructArray.from_arrays([pa.array([p[k] for p in steps], pa.binary()) for k in (0, 1)], ["left", "right"])
    offsets = pa.array(range(0, height * nodes.num_rows + 1, height) if height else [0] * (nodes.num_rows + 1), pa.int32())
    nodes = nodes.append_column("subroot", pa.array([above["subroot"][0].as_py()] * nodes.num_rows, pa.binary()))
    return nodes.append_column("steps", pa.ListArray.from_arrays(offsets, pairs))


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Nodes of the lowest level with their steps; ``above`` has ``tree``, ``subroot`` and ``steps`` of each tree's top."""
    above = above.select(F.col("tree").alias("of"), F.lit(0).cast("long").alias("block"), "subroot", "steps")
    for level in [*levels[:0:-1], levels[0]]:
        schema = T.StructType([*level.schema.fields, *above.select("subroot", "steps").schema.fields])
        proven = level.groupBy("tree", F.expr(f"place div {SPAN}")).cogroup(above.groupBy("of", "block")).applyInArrow(_prove, schema)
        above = proven.select(F.col("tree").alias("of"), F.col("place").alias("block"), "subroot", "steps")
    return proven


def extract_proofs(manifest: Manifest) -> DataFrame:
    """One row per leaf: ``tree``, ``key``, ``node``, kept columns, ``subroot`` and ``steps``.

    ``steps`` holds, from the leaf up to the root, the digests before and after
    the own node in its run of 16; either may be empty.
    """
    spark = manifest.levels[0].sparkSession
    top = spark.range(1).select(F.lit(0).alias("tree"), F.lit(b"").alias("subroot"), F.expr(f"cast(array() as {STEPS})").alias("steps"))
    groups = _proofs(manifest.groups, top).select(F.col("group").alias("tree"), F.col("node").alias("subroot"), "steps")
    return _proofs(manifest.levels, groups)


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root (hex) that a hex ``leaf`` leads to with the siblings in ``steps``."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(
        F.concat(F.lower(F.hex(step["left"])), node, F.lower(F.hex(step["right"]))).cast("binary"), 256))


def document_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Prove every document, by source, and try the proofs on a fifth of them in lower case."""
    docs = read_table(spark, source, "documents")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.col("doc_id").isNotNull() & (fold(F.col("doc_id"), 5) == 0)
    manifest = build_manifest(docs, "source", "doc_id", record_digest(*others, F.col("text")),
                              claimed=F.when(changed, F.unhex(record_digest(*others, lowered))))
    leaf, claimed = F.lower(F.hex("node")), F.lower(F.hex(F.coalesce("claimed", "node")))
    siblings = F.array_join(F.transform("steps", lambda s: F.lower(F.hex(F.concat(s["left"], s["right"])))), "")
    proven = extract_proofs(manifest).select(
        F.col("key").alias("doc_id"), leaf.alias("leaf"), F.lower(F.hex("subroot")).alias("subroot"),
        F.lit(manifest.root).cast("string").alias("root"), F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
        folded_root(claimed, F.col("steps")).alias("folded_root"))
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
