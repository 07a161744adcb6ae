"""The four raw clinical tables and how to read them.

Each delivered row carries its provenance: ``month`` (the delivery folder
``YYYYMM``, a batch and not an event time), ``delivery`` (0 for the month's
first drop, above 0 for a later append), ``feed`` (delivering site) and
``line_no`` (line within the delivered file).  ``(month, delivery, feed,
line_no)`` identifies a row and gives the file order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

PROVENANCE = ("month", "delivery", "feed", "line_no")
FILE_ORDER = ("delivery", "feed", "line_no")


@dataclass(frozen=True)
class TableSpec:
    """What the engine knows about one clinical table."""

    name: str
    # Row id deduplicated by the append rule (None: every row is kept).
    key: str | None = None
    # Column holding the raw patient id of a child table.
    patient_col: str | None = None
    date_cols: tuple[str, ...] = ()
    timestamp_cols: tuple[str, ...] = ()
    double_cols: tuple[str, ...] = ()
    columns: tuple[str, ...] = field(default=())


PATIENTS = TableSpec(
    name="patients",
    key="Id",
    date_cols=("BIRTHDATE", "DEATHDATE"),
    double_cols=("LAT", "LON", "HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE", "INCOME"),
    columns=(
        "Id", "BIRTHDATE", "DEATHDATE", "SSN", "DRIVERS", "PASSPORT", "PREFIX", "FIRST",
        "MIDDLE", "LAST", "SUFFIX", "MAIDEN", "MARITAL", "RACE", "ETHNICITY", "GENDER",
        "BIRTHPLACE", "ADDRESS", "CITY", "STATE", "COUNTY", "FIPS", "ZIP", "LAT", "LON",
        "HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE", "INCOME",
    ),
)
ENCOUNTERS = TableSpec(
    name="encounters",
    key="Id",
    patient_col="PATIENT",
    timestamp_cols=("START", "STOP"),
    double_cols=("BASE_ENCOUNTER_COST", "TOTAL_CLAIM_COST", "PAYER_COVERAGE"),
    columns=(
        "Id", "START", "STOP", "PATIENT", "ORGANIZATION", "PROVIDER", "PAYER",
        "ENCOUNTERCLASS", "CODE", "DESCRIPTION", "BASE_ENCOUNTER_COST", "TOTAL_CLAIM_COST",
        "PAYER_COVERAGE", "REASONCODE", "REASONDESCRIPTION",
    ),
)
CONDITIONS = TableSpec(
    name="conditions",
    patient_col="PATIENT",
    date_cols=("START", "STOP"),
    columns=("START", "STOP", "PATIENT", "ENCOUNTER", "CODE", "DESCRIPTION"),
)
OBSERVATIONS = TableSpec(
    name="observations",
    patient_col="PATIENT",
    timestamp_cols=("DATE",),
    columns=(
        "DATE", "PATIENT", "ENCOUNTER", "CATEGORY", "CODE", "DESCRIPTION", "VALUE",
        "UNITS", "TYPE",
    ),
)

CLINICAL_TABLES: dict[str, TableSpec] = {
    spec.name: spec for spec in (PATIENTS, ENCOUNTERS, CONDITIONS, OBSERVATIONS)
}
CHILD_TABLES = ("encounters", "conditions", "observations")


def spec_for(name: str) -> TableSpec:
    try:
        return CLINICAL_TABLES[name]
    except KeyError as exc:
        raise ValueError(f"unknown clinical table {name!r}") from exc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system, as Hadoop objects: it may lie in any store that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(table_path(root, name))


def read_raw_tables(
    spark: SparkSession, root: str, names: tuple[str, ...] = tuple(CLINICAL_TABLES)
) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}
