"""Physical plans: no Python evaluation, pushed filters, partitioned windows."""

from __future__ import annotations

import pytest

from cohortflow.plans import feature_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_label_window_is_split_by_patient_and_time_slice(spark, sf0001):
    plan = _plan(feature_jobs.readmission_labels(spark, sf0001))
    assert "SinglePartition" not in plan
    windows = [line for line in plan.splitlines() if "Window [lead(START" in line]
    # The stay-level window never sorts all of one patient's stays in one task.
    assert windows and all("_slice" in line.split("windowspecdefinition(")[1] for line in windows)


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = feature_jobs.condition_counts(spark, sf0001)
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "conditions" in line]
    assert scans and all("DESCRIPTION" not in line for line in scans)


def test_label_stays_are_shuffled_once(spark, sf0001):
    df = feature_jobs.readmission_labels(spark, sf0001)
    df.collect()
    final = _plan(df)
    assert "isFinalPlan=true" in final
    # The window and the per-slice first stay read one (patient, slice) shuffle.
    assert "ReusedExchange" in final
