"""Streaming scoring of the request feed, with quarantine and daily totals.

The feed is read with Structured Streaming.  Each micro-batch is validated and
scored with a model compiled once when the query starts, then written through
``foreachBatch`` into three tables under one output folder:

* ``scored``: valid requests with probability and decision,
* ``quarantine``: rejected requests with reason and field,
* ``daily``: per-day totals, rebuilt for the days the batch touched.

Every write replaces exactly the partitions of its own batch id (dynamic
partition overwrite), so a batch replayed after a restart rewrites the same
files instead of adding new ones; with the checkpointed offsets this gives
exactly-once tables.  A request delivered twice may land in two batches; the
keyed views read the tables back with one row per ``request_id``, and the
daily totals count distinct request ids (copies share ``received_at``, hence
the day).  Scoring is per record and stateless: no watermark applies, so a
late row is scored and counted in its own day like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import settings
from cohortflow.functions.dates import utc_date
from cohortflow.operators import scoring
from cohortflow.operators.training import load_trained
from cohortflow.sources.tables import read_table, table_path

FEED = "scoring_requests"
SCORED_COLUMNS = ("request_id", "patient_token", "probability", "prediction", "threshold", "run_id")
#: What the views read; given, so that a feed without a valid, a rejected or any request works.
SCORED_SCHEMA = ("request_id long, patient_token string, probability double, prediction int, "
                 "threshold double, run_id string, batch_id long")
QUARANTINE_SCHEMA = "request_id long, received_at timestamp, reason string, field string, payload string, batch_id long"
DAILY_SCHEMA = "day date, requests long, scored long, rejected long, positives long, mean_probability double"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, without rows while nothing has been written."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _ledger(parsed: DataFrame, model) -> tuple[DataFrame, DataFrame]:
    valid = scoring.valid_requests(parsed)
    scored = scoring.score(valid, model, ("request_id", "patient_token", "received_at"))
    rejected = scoring.rejected_requests(parsed)
    return scored, rejected


def _write(df: DataFrame, path: str, partitions: list[str]) -> None:
    # One task per output partition keeps the file count at one per day and
    # batch; a micro-batch is bounded by the trigger, so each task is too.
    (
        df.repartition(*partitions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def _day(col: str = "received_at"):
    return utc_date(F.col(col)).alias("day")


def daily_totals(scored: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per UTC day: distinct requests, scored, rejected, positives, mean risk."""
    events = scored.select(
        "request_id", _day(), F.lit(True).alias("ok"), "prediction", "probability"
    ).unionByName(
        rejected.select(
            "request_id", _day(), F.lit(False).alias("ok"),
            F.lit(None).cast("int").alias("prediction"), F.lit(None).cast("double").alias("probability"),
        )
    )
    # Copies of a request are identical, so one row per (day, request_id).
    per_request = events.groupBy("day", "request_id").agg(
        F.max("ok").alias("ok"), F.max("prediction").alias("prediction"), F.max("probability").alias("probability")
    )
    return per_request.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.col("ok").cast("long")).alias("scored"),
        F.sum((~F.col("ok")).cast("long")).alias("rejected"),
        F.sum(F.when(F.col("ok"), F.col("prediction")).cast("long")).alias("positives"),
        F.avg(F.when(F.col("ok"), F.col("probability"))).alias("mean_probability"),
    ).select(
        "day", "requests", "scored", "rejected",
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"), "mean_probability",
    )


def read_feed(spark: SparkSession, source: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """The request feed as a stream.

    The feed is ``<source>/scoring_requests.parquet``: a folder of part files
    that grows as files arrive, or a single file.  A stream must watch a
    folder, so a single file is watched through its parent with a name filter.
    """
    path = table_path(source, FEED)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", f"{FEED}.parquet").parquet(source)
    return reader.parquet(path)


def run_request_stream(
    spark: SparkSession,
    source: str,
    output: str,
    run_id: str | None = None,
    files_per_trigger: int | None = None,
    checkpoint: str | None = None,
    model=None,
) -> None:
    """Run the scoring stream over everything available, then stop.

    ``output`` holds the tables and, unless ``checkpoint`` is given, the
    stream checkpoint; rerunning with the same folders resumes where the last
    run stopped.  Requests are scored with ``model``, else with the exported run
    ``run_id``.
    """
    model = model or scoring.load_exported(read_table(spark, source, "model_terms"), run_id)
    schema = read_table(spark, source, FEED).schema
    feed = read_feed(spark, source, schema, files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Both tables are keyed by request: copies within the batch and
        # requests that earlier batches wrote are left out.  The batch is parsed
        # once and kept for the writes that read it.
        parsed = scoring.parse_requests(batch).persist()
        scored, rejected = _ledger(parsed, model)
        tag = F.lit(batch_id).cast("long").alias("batch_id")

        def new(rows: DataFrame, table: str) -> DataFrame:
            rows = rows.dropDuplicates(["request_id"]).select("*", tag, _day())
            if batch_id == 0:
                return rows
            earlier = _read(spark, f"{output}/{table}", rows.schema).where(F.col("batch_id") < batch_id)
            return rows.join(earlier.select("request_id"), "request_id", "left_anti").select(*rows.columns)

        scored, rejected = new(scored, "scored"), new(rejected, "quarantine")
        _write(scored, f"{output}/scored", ["day", "batch_id"])
        _write(rejected, f"{output}/quarantine", ["day", "batch_id"])
        # Days touched by this batch: a short list, bounded by the feed's span.
        days = [r["day"] for r in batch.select(_day()).distinct().collect()]
        if not days:
            parsed.unpersist()
            return
        touched = F.col("day").isin(days)
        totals = daily_totals(
            _read(spark, f"{output}/scored", scored.schema).where(touched),
            _read(spark, f"{output}/quarantine", rejected.schema).where(touched),
        )
        _write(totals, f"{output}/daily", ["day"])
        parsed.unpersist()

    query = (
        feed.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint or f"{output}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def scored_view(spark: SparkSession, output: str) -> DataFrame:
    """The scored table with one row per request_id."""
    scored = _read(spark, f"{output}/scored", SCORED_SCHEMA)
    first = scored.groupBy("request_id").agg(
        F.min_by(F.struct(*[c for c in SCORED_COLUMNS if c != "request_id"]), "batch_id").alias("r")
    )
    return first.select("request_id", *[F.col(f"r.{c}").alias(c) for c in SCORED_COLUMNS if c != "request_id"])


def quarantine_view(spark: SparkSession, output: str) -> DataFrame:
    rejected = _read(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)
    cols = ("received_at", "reason", "field", "payload")
    first = rejected.groupBy("request_id").agg(F.min_by(F.struct(*cols), "batch_id").alias("r"))
    return first.select("request_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def daily_view(spark: SparkSession, output: str) -> DataFrame:
    return _read(spark, f"{output}/daily", DAILY_SCHEMA).select(
        "day", "requests", "scored", "rejected", "positives", "mean_probability")


def score_request_stream(
    spark: SparkSession, source: str, run_id: str | None = None, output: str | None = None,
    model_folder: str | None = None, threshold: float = 0.5,
) -> DataFrame:
    """Score the whole feed as a stream; the keyed scored table.

    With ``model_folder`` the stream uses the model saved there and decides at
    ``threshold``, else an exported run with its own threshold.
    """
    output = output or settings.new_run_folder(spark, "request-stream")
    model = load_trained(spark, model_folder, threshold) if model_folder else None
    run_request_stream(spark, source, output, run_id, model=model)
    return scored_view(spark, output)


def scoring_volume_by_day(spark: SparkSession, source: str, run_id: str | None = None, output: str | None = None) -> DataFrame:
    """Score the whole feed as a stream; the daily totals it maintained."""
    output = output or settings.new_run_folder(spark, "request-stream")
    run_request_stream(spark, source, output, run_id)
    return daily_view(spark, output)
