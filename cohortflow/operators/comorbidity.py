"""Which conditions, alone or in pairs, go along with readmission."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comorbidity_readmission(conditions: DataFrame, labels: DataFrame) -> DataFrame:
    """Patients and readmissions per pair of condition codes; equal codes are one condition alone.

    Only patients with a label take part.  A patient is reduced to the set of their
    codes, which is as small as the code list, and patients with equal sets
    are counted before pairs are formed, so what is spread out grows with the
    number of different sets.  ``lift`` compares the rate with that of all
    labelled patients, and is null when none was readmitted.
    """
    # One number for the whole table.
    share = labels.agg(F.avg("readmit_30d").alias("share")).first()["share"]
    codes = conditions.where(F.col("patient_token").isNotNull()).groupBy("patient_token").agg(
        F.sort_array(F.collect_set("CODE")).alias("codes"))
    sets = codes.join(labels, "patient_token").groupBy("codes").agg(
        F.count(F.lit(1)).alias("patients"), F.sum("readmit_30d").alias("readmitted"))
    first = sets.select("*", F.posexplode("codes").alias("place", "code_a"))
    pairs = first.select(
        "code_a", F.explode(F.slice("codes", F.col("place") + 1, F.size("codes"))).alias("code_b"), "patients", "readmitted")
    counted = pairs.groupBy("code_a", "code_b").agg(F.sum("patients").alias("patients"), F.sum("readmitted").alias("readmitted"))
    rate = F.col("readmitted") / F.col("patients")
    return counted.select("*", rate.alias("rate"), F.try_divide(rate, F.lit(share).cast("double")).alias("lift"))
