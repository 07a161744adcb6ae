"""Spark session with the settings the jobs rely on.

The jobs work on any session, but they assume UTC time (dates in the drops are
UTC) and benefit from adaptive execution: AQE coalesces small shuffles,
converts joins whose runtime size is small into broadcasts, and splits skewed
join partitions, which matters for the observations table where one patient
can hold a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Hides the HMAC pad literals (128 hex digits) from explain() output.
PAD_REDACTION_REGEX = "[0-9A-F]{128}"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.redaction.string.regex": PAD_REDACTION_REGEX,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "cohortflow",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or fetch a session with :data:`DEFAULT_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark
