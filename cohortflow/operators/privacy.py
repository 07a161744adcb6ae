"""De-identification: keyed tokens, per-patient date shifts and masking.

* The token of a patient id is ``HMAC-SHA256(secret, id)`` in lower-case hex.
* Each patient's dates move forward by a keyed offset in ``0 .. max_days-1``.
* Patient rows lose their direct identifiers; child rows lose the raw patient
  key and carry the token instead.  A child row whose patient is not in the
  snapshot (an orphan) keeps its row with a null token and null shifted dates.

Tokens and offsets are computed once per distinct patient in the token map and
travel to the child tables through one equi-join on the raw id.  The map grows
with the patient count, so it is not forced into a broadcast: adaptive
execution broadcasts it when its runtime size is small and otherwise runs a
sort-merge join whose skewed partitions (one patient may own a large share of
the observations) are split across tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.functions.dates import shift_date, shift_timestamp
from cohortflow.functions.hashing import hmac_sha256_hex, shift_offset_days
from cohortflow.sources.tables import TableSpec

# Direct identifiers removed from patient rows, wherever present.
IDENTIFIER_COLUMNS = (
    "Id", "SSN", "FIRST", "LAST", "PREFIX", "MIDDLE", "SUFFIX", "MAIDEN", "DRIVERS",
    "PASSPORT", "ADDRESS", "PHONE", "ZIP", "LAT", "LON", "BIRTHPLACE", "CITY", "COUNTY",
    "FIPS",
)
# Patient columns whose values are searched for in masked output.
LEAK_SOURCE_COLUMNS = ("Id", "SSN", "DRIVERS", "PASSPORT")

# Date columns shifted by default: every clinical date.
FULL_SHIFT = {
    "patients": ("BIRTHDATE", "DEATHDATE"),
    "encounters": ("START", "STOP"),
    "conditions": ("START", "STOP"),
    "observations": ("DATE",),
}
# The original job's choice: birth date and encounter start and stop only.
REFERENCE_SHIFT = {
    "patients": ("BIRTHDATE",),
    "encounters": ("START", "STOP"),
    "conditions": (),
    "observations": (),
}


def pseudonymize(col, secret: str):
    """Token of a raw id column (null id gives a null token)."""
    return hmac_sha256_hex(col, secret)


def token_map(patients: DataFrame, secret: str, max_days: int = 365) -> DataFrame:
    """One row per distinct non-null ``Id``: token, offset and first month."""
    ids = patients.where(F.col("Id").isNotNull()).groupBy("Id").agg(
        F.min("month").alias("first_month")
    )
    token = pseudonymize(F.col("Id"), secret)
    return ids.select(
        "Id",
        token.alias("patient_token"),
        "first_month",
    ).withColumn("offset_days", shift_offset_days(F.col("patient_token"), secret, max_days))


def _column(name: str, spec: TableSpec, shift_cols: tuple[str, ...]):
    """``name`` as is, or moved by the row's offset when it is a shifted column.

    A row without a token has no offset, so its shifted columns become null.
    """
    col = F.col(name)
    if name not in shift_cols:
        return col
    if name in spec.timestamp_cols:
        moved = shift_timestamp(col, F.col("offset_days"))
    else:
        moved = shift_date(col, F.col("offset_days"))
    return F.when(F.col("patient_token").isNotNull(), moved).alias(name)


def mask_patients(
    patients: DataFrame,
    spec: TableSpec,
    secret: str,
    as_of: str,
    max_days: int = 365,
    shift_cols: tuple[str, ...] = FULL_SHIFT["patients"],
) -> DataFrame:
    """Typed patient rows with identifiers dropped, token added, dates shifted."""
    with_token = patients.withColumn(
        "patient_token", pseudonymize(F.col("Id"), secret)
    ).withColumn("offset_days", shift_offset_days(F.col("patient_token"), secret, max_days))
    kept = [c for c in patients.columns if c not in IDENTIFIER_COLUMNS]
    return with_token.select(
        "patient_token",
        *[_column(c, spec, shift_cols) for c in kept],
        F.lit(as_of).alias("as_of"),
    )


def mask_child(
    child: DataFrame,
    spec: TableSpec,
    tokens: DataFrame,
    as_of: str,
    shift_cols: tuple[str, ...],
    carry_first_month: bool = False,
) -> DataFrame:
    """Typed child rows with the raw patient key replaced by the token.

    Every child row appears once: the token map has one row per patient, so
    the left join never multiplies rows, and orphans keep a null token.  The
    map's key is renamed first, so a child's own ``Id`` never collides with it.
    """
    patient_col = spec.patient_col
    lookup = tokens.select(
        F.col("Id").alias("_patient_id"), "patient_token", "offset_days", "first_month"
    )
    joined = child.join(lookup, child[patient_col] == lookup["_patient_id"], "left")
    kept = [c for c in child.columns if c != patient_col]
    extra = ["first_month"] if carry_first_month else []
    return joined.select(
        "patient_token",
        *[_column(c, spec, shift_cols) for c in kept],
        F.lit(as_of).alias("as_of"),
        *extra,
    )


def expand_cutoffs(masked: DataFrame, spec: TableSpec, months: list[str], shift_cols: tuple[str, ...]) -> DataFrame:
    """Repeat masked rows once per cutoff that includes them (``as_of >= month``).

    ``masked`` is the table masked at the last cutoff.  For a child table it
    carries ``first_month``, the first month its patient was delivered; at an
    earlier cutoff the patient may not be delivered yet, and the row is then an
    orphan there, with a null token and null shifted dates.
    """
    cutoffs = F.array(*[F.lit(m) for m in months])
    exploded = masked.withColumn(
        "as_of", F.explode(F.filter(cutoffs, lambda c: c >= F.col("month")))
    )
    if "first_month" not in masked.columns:
        return exploded
    visible = F.col("first_month") <= F.col("as_of")
    cols = []
    for name in masked.columns:
        if name == "first_month":
            continue
        if name == "patient_token" or name in shift_cols:
            cols.append(F.when(visible, F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return exploded.select(*cols)


def identifier_values(patients: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Distinct raw identifier values of a snapshot (column ``value``)."""
    parts = [
        patients.select(F.col(c).cast("string").alias("value"))
        for c in LEAK_SOURCE_COLUMNS
        if c in patients.columns
    ]
    parts += [df.select(F.col("PATIENT").alias("value")) for df in children.values()]
    return reduce(DataFrame.unionByName, parts).where(F.col("value").isNotNull()).distinct()


def leaked_cells(spark: SparkSession, masked: dict[str, DataFrame], identifiers: DataFrame) -> DataFrame:
    """Cells of string columns of masked tables that equal an identifier value.

    Each table's string cells are unpivoted and pre-aggregated to distinct
    (column, value) counts before the join with the identifier set, so
    repetitive columns shrink map-side.  Every (table, column) pair is
    reported, with 0 when nothing leaks.
    """
    counts = []
    layout = []
    for name, df in masked.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        layout += [(name, c) for c in cols]
        if not cols:
            continue
        stack = "stack({n}, {pairs}) as (column_name, value)".format(
            n=len(cols), pairs=", ".join(f"'{c}', `{c}`" for c in cols)
        )
        cells = (
            df.selectExpr(stack)
            .where(F.col("value").isNotNull())
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        hits = cells.join(identifiers, "value", "left_semi").groupBy("column_name").agg(
            F.sum("n").alias("leaked_cells")
        )
        counts.append(hits.select(F.lit(name).alias("table_name"), "column_name", "leaked_cells"))
    frame = spark.createDataFrame(layout, "table_name string, column_name string")
    if counts:
        found = reduce(DataFrame.unionByName, counts)
        frame = frame.join(found, ["table_name", "column_name"], "left")
    else:
        frame = frame.withColumn("leaked_cells", F.lit(None).cast("long"))
    return frame.select(
        "table_name", "column_name", F.coalesce("leaked_cells", F.lit(0)).cast("long").alias("leaked_cells")
    )
