"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, source)`` and works on all documents that the
stage before it kept; ``source`` is the folder with the other tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.common import read_table, stored
from cohortflow.llm.decontamination import contaminated
from cohortflow.llm.packing import pack_documents
from cohortflow.llm.quality import fit_quality, with_quality
from cohortflow.llm.repeats import without_repeats
from cohortflow.llm.similarity import similar_documents


def keep_good_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; without examples of both labels all stay."""
    model = fit_quality(docs, read_table(spark, source, "labels"))
    if not model.fitted:
        return docs
    return with_quality(docs, model, "_quality").where("_quality >= 0.5").drop("_quality")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one of repeated rows."""
    first = similar_documents(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("_first")).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi").dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Cut passages that occur more than once; documents without any other text go.

    Halves of characters at the edges of a cut are left out.
    """
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    cut = without_repeats(docs).withColumn("text", F.when(F.size("removed") > 0, text).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.size("removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cut.where((F.size("removed") == 0) | (F.trim("text") != "")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that hold a benchmark item.

    They are told by their text, since ids may be missing or repeated.
    """
    digest = F.sha2(F.col("text").cast("binary"), 256)
    found = contaminated(docs.select(digest.alias("doc_id"), "text"), read_table(spark, source, "benchmark")).select(
        F.col("doc_id").alias("_digest")).distinct()
    return docs.join(found, digest == F.col("_digest"), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Tokenise and pack what is left into 2048-token sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written before the next one reads it."""
    docs = read_table(spark, source, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source))
    return STAGES[-1][1](spark, docs, source)
