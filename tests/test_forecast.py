"""Features known at discharge, and a model judged on later months."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.operators import discharges
from cohortflow.operators.features import LabelGuardError
from cohortflow.plans import forecast_jobs
from cohortflow.sources.tables import CLINICAL_TABLES

DAY = "timestamp'2024-01-01' + make_dt_interval({})"


def test_a_busy_patient_is_spread_over_slices(spark):
    # Made-up stays of one patient: each lasts a day, starts three days after the last one, and ends as a discharge.
    days = spark.range(400).selectExpr(
        "'p' as patient_token", f"{DAY.format('id * 3')} as START", f"{DAY.format('id * 3 + 1')} as STOP", "id")
    events = days.selectExpr("patient_token", "STOP", "'202401' as month", "1.0D as los_days", "id % 2 = 0 as readmit")
    conditions = days.selectExpr("patient_token", "to_date(STOP) as START")
    person = spark.sql("select 'p' as patient_token, date'2000-01-01' as BIRTHDATE, 'F' as GENDER, 'r' as RACE, 'e' as ETHNICITY,"
                       " null as MARITAL, 's' as STATE, '202401' as month, 0 as delivery, 'f' as feed, 1L as line_no")
    found = discharges.discharge_features(person, days, conditions, events)
    rows = found.orderBy("discharged_at").collect()
    assert [r["encounter_count"] for r in rows] == [r["condition_count"] for r in rows] == list(range(1, 401))
    assert {r["avg_enc_duration_days"] for r in rows} == {1.0} and sum(r["readmit"] for r in rows) == 200
    timeline = discharges._timeline(days, conditions, events.withColumnRenamed("STOP", "discharged_at"))
    assert timeline.withColumn("slice", F.floor(F.col("at") / (30 * 86_400_000_000))).groupBy("slice").count().agg(F.max("count")).first()[0] < 40


def test_one_class_cannot_be_trained(spark, sf0001, scratch):
    for name in CLINICAL_TABLES:
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "encounters":
            # Made-up classes: without inpatient stays there is no discharge.
            rows = rows.withColumn("ENCOUNTERCLASS", F.lit("wellness"))
        rows.write.parquet(f"{scratch}/{name}.parquet")
    with pytest.raises(LabelGuardError):
        forecast_jobs.forecast_backtest(spark, scratch)
