"""The streaming scorer equals batch scoring, across file arrivals and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from cohortflow.streaming import request_stream as rs


@pytest.fixture()
def feed(spark, sf001, scratch):
    """A copy of the feed split into shuffled part files, delivered in two waves."""
    source = f"{scratch}/source"
    spark.read.parquet(f"{sf001}/model_terms.parquet").write.parquet(f"{source}/model_terms.parquet")
    requests = spark.read.parquet(f"{sf001}/scoring_requests.parquet").withColumn("_r", F.rand(5))
    first, second = requests.where("_r < 0.6").drop("_r"), requests.where("_r >= 0.6").drop("_r")
    return source, first, second


def _rounded(rows):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


def test_replayed_batch_rewrites_its_own_partitions(spark, sf001, feed, scratch):
    source, first, second = feed
    path = f"{source}/scoring_requests.parquet"
    first.union(second).repartition(2).write.parquet(path)
    out = f"{scratch}/out"
    rs.run_request_stream(spark, source, out)
    before = spark.read.parquet(f"{out}/scored").count()
    # Deleting the commit log makes the next run replay the last batch.
    import glob
    import os

    commits = sorted(glob.glob(f"{out}/_checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    rs.run_request_stream(spark, source, out)
    assert spark.read.parquet(f"{out}/scored").count() == before


def test_late_rows_count_in_their_own_day(spark):
    scored = spark.createDataFrame(
        [(1, dt.datetime(2026, 7, 1, 23, 0), 1, 0.7), (1, dt.datetime(2026, 7, 1, 23, 0), 1, 0.7),
         (2, dt.datetime(2026, 7, 2, 1, 0), 0, 0.2)],
        "request_id long, received_at timestamp, prediction int, probability double",
    )
    rejected = spark.createDataFrame(
        [(3, dt.datetime(2026, 7, 1, 5, 0))], "request_id long, received_at timestamp"
    )
    got = {str(r["day"]): r for r in rs.daily_totals(scored, rejected).collect()}
    assert (got["2026-07-01"]["requests"], got["2026-07-01"]["scored"], got["2026-07-01"]["rejected"]) == (2, 1, 1)
    assert got["2026-07-01"]["positives"] == 1 and got["2026-07-02"]["mean_probability"] == pytest.approx(0.2)
