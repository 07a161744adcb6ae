"""The Merkle manifest against a plain recursive computation."""

from __future__ import annotations

import hashlib
import string
import zlib

import pytest

from cohortflow.llm import manifest

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node string, tree string"


def _digest(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text) -> str:
    return _digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:1], *row[1:4], text))


def _tree(nodes: list[str]):
    """Root of a tree, and for each leaf its siblings before and after it, level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            first = a - a % 16
            proofs[i].append((nodes[first:a], nodes[a + 1 : first + 16]))
            at[i] = a // 16
        nodes = [_digest(nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def _plain(rows) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row, _leaf(row, row[4])))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0][0] is not None, r[0][0] or 0, r[1]))
        trees[name] = _tree([leaf for _, leaf in groups[name]])
    if not rows:
        return []
    root, above = _tree([trees[name][0] for name in names])
    found = []
    for name, rest in zip(names, above):
        for (row, leaf), proof in zip(groups[name], trees[name][1]):
            steps, text = proof + rest, row[4]
            if text is not None and row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                text = text.translate(LOWER)
            node = _leaf(row, text)
            for before, after in steps:
                node = _digest([*before, node, *after])
            siblings = _digest(s for before, after in steps for s in before + after)
            found.append((row[0], leaf, trees[name][0], root, siblings, node, node == root))
    return found


def _rows() -> list[tuple]:
    """One source above 4,096 rows, 18 small ones, a null source, and odd and repeated rows."""
    rows = [(i, "big", "en", i % 7, f"Text {i}", "n", "t") for i in range(4200)]
    rows += [(10_000 + i, f"s{i % 18}", None, None, "É Straße" * (i % 3), "n", "t") for i in range(300)]
    rows += [(20_000, None, "en", 0, None, "n", "t"), (None, None, None, None, None, "n", "t"), (20_001, "", "en", 1, "x", "n", "t")]
    return rows + [(20_002, "long", "en", 5, "Long " * 40_000, "n", "t"), *rows[:2]]


@pytest.mark.parametrize("rows", [_rows(), [(5, "one", "en", 1, "A", "n", "t")], []], ids=["many", "one", "none"])
def test_proofs_match_a_plain_tree(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(r) for r in manifest.document_manifest(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted(_plain(rows), key=str)


def test_the_root_does_not_depend_on_the_layout(spark):
    docs = spark.createDataFrame(_rows()[4000:], SCHEMA)
    digest = manifest.record_digest(docs.doc_id, docs.text)
    roots = {manifest.build_manifest(d, "source", "doc_id", digest).root for d in (docs.coalesce(1), docs.repartition(7))}
    assert len(roots) == 1
