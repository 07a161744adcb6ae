"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.settings import checkpoint_root

#: Rows whose texts are held as Python strings at once.
SLICE_ROWS = 256
#: Bits, as a power of two, that mark the keys of a join; 64 of them are one broadcast row.
MARK_BITS = 24


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage as ``checkpoint()`` does, in compressed columns.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def likely_matches(rows: DataFrame, keys: DataFrame, left: list[str], right: list[str]) -> DataFrame:
    """``rows`` without most of those whose ``left`` columns equal no ``right`` columns of ``keys``.

    For use before a join that few rows pass, so that it need not shuffle the
    texts of all.  Every row with an equal key stays.  The marks have a fixed
    size; if there are far more keys than bits, more of the other rows stay too.
    """
    def place(columns: list[str]) -> Column:
        return F.pmod(F.xxhash64(*(F.col(c).cast("string") for c in columns)), F.lit(1 << MARK_BITS))

    marks = keys.select(place(right).alias("_place")).groupBy(F.shiftright("_place", 6).alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(_place & 63 as int)))").alias("_marks"))
    own = place(left)
    return rows.join(F.broadcast(marks), (F.shiftright(own, 6) == F.col("_word")) & (
        F.getbit("_marks", own.bitwiseAND(F.lit(63)).cast("int")) == 1), "left_semi")


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", rows: int = SLICE_ROWS):
    """Yield ``(slice, texts)`` in small slices; a null text counts as empty."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part, [t or "" for t in part.column(part.schema.get_field_index(column)).to_pylist()]


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").lower().split()


class WordHashes(dict):
    """64-bit hash of each word, remembered for up to ``limit`` words."""

    def __init__(self, limit: int = 150_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < self.limit:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (multiply and shift, twice)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes, ascending, of each run of ``width`` words.

    A text with fewer words gives its whole sequence as one shingle, and a
    text without words gives none.
    """
    if len(words) == 0:
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    value = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        value = value * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
    return np.unique(mixed(value))


def ranked(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Stored rows with ``_place``, from 0 within equal ``group`` columns by ``order``, and ``_size`` of the group.

    Rows are sorted in ranges of group and order, so no group is sorted by one
    task; counts per range then give each range its first place.  Nulls come
    first and form a group.  ``order`` should tell most rows apart: rows equal
    in all of it stay in one range.
    """
    keys = [*group, *order]
    rows = stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id()))
    rows = rows.withColumn("_range", F.shiftright("_row", 33))
    names = [f"_g{i}" for i in range(len(group))]
    starts = rows.groupBy(F.col("_range").alias("_in"), *[F.col(g).alias(n) for g, n in zip(group, names)]).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(*(names or [F.lit(0)]))
    starts = starts.withColumn("_before", F.sum("_rows").over(whole.orderBy("_in")) - F.col("_rows")).withColumn(
        "_size", F.sum("_rows").over(whole))
    same = F.col("_range") == F.col("_in")
    for g, n in zip(group, names):
        same &= F.col(g).eqNullSafe(F.col(n))
    return rows.join(starts, same).withColumn("_place", F.col("_row") - F.col("_first") + F.col("_before")).select(
        *df.columns, "_place", "_size")
