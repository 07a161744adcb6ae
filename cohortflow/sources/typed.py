"""Typed reads of landed tables: dates parsed, numbers as doubles.

Landed tables keep every value as delivered.  Typing parses each known date
column strictly (see :mod:`cohortflow.functions.dates`), casts the money and
coordinate columns to double, and passes everything else through untouched.
Unknown columns pass through too, so schema drift never breaks a read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.dates import parse_iso_date, parse_iso_timestamp
from cohortflow.sources.tables import TableSpec


def typed(df: DataFrame, spec: TableSpec) -> DataFrame:
    out = []
    for name in df.columns:
        col = F.col(name)
        if name in spec.date_cols:
            col = parse_iso_date(col.cast("string"))
        elif name in spec.timestamp_cols:
            col = parse_iso_timestamp(col.cast("string"))
        elif name in spec.double_cols:
            col = col.try_cast("double")
        out.append(col.alias(name))
    return df.select(*out)
