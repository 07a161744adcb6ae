"""Scoring with a model that was trained, saved and loaded again."""

from __future__ import annotations

import pytest
from cohortflow.streaming import request_stream as rs


def test_an_empty_feed_gives_empty_tables(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/scoring_requests.parquet").limit(0).write.parquet(f"{scratch}/scoring_requests.parquet")
    spark.read.parquet(f"{sf0001}/model_terms.parquet").write.parquet(f"{scratch}/model_terms.parquet")
    assert rs.scoring_volume_by_day(spark, scratch, output=f"{scratch}/out").count() == 0
    assert rs.scored_view(spark, f"{scratch}/out").count() == 0 and rs.quarantine_view(spark, f"{scratch}/out").count() == 0


def test_the_quarantine_holds_each_request_once(spark, sf0001, scratch):
    # Made-up requests that no JSON reader accepts, delivered in several files.
    bad = spark.range(4).selectExpr("id % 2 as request_id", "timestamp'2026-07-01' as received_at", "'{' as payload")
    bad.repartition(4).write.parquet(f"{scratch}/scoring_requests.parquet")
    spark.read.parquet(f"{sf0001}/model_terms.parquet").write.parquet(f"{scratch}/model_terms.parquet")
    rs.run_request_stream(spark, scratch, f"{scratch}/out", files_per_trigger=1)
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 2
