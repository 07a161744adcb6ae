"""Resolve not-modified captures of a web archive to the response they confirm.

A crawler that gets "304 Not Modified" stores a revisit without a body.  Its
page is the latest earlier full response under the same canonical URL, as long
as the validators of both agree; headers that a 304 may renew replace the old.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 response may renew.
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "vary")
#: Captures of one URL are searched in slices of this length, so a busy URL is many tasks' work.
SLICE = "1 day"
_URL = r"^\s*([A-Za-z][A-Za-z0-9+.\-]*)://(?:[^/?#@]*@)?([^/?#:]*)(?::(\d*))?([^?#]*)(?:\?([^#]*))?"


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, no default port, user or fragment, and sorted parameters.

    Text that is not an absolute URL stays as it is, without outer spaces.
    """
    part = lambda k: F.regexp_extract(url, _URL, k)
    scheme, port = F.lower(part(1)), part(3)
    default = F.when(scheme == "http", "80").when(scheme == "https", "443").otherwise("")
    query = F.array_join(F.array_sort(F.filter(F.split(part(5), "&"), lambda x: x != "")), "&")
    whole = F.concat(scheme, F.lit("://"), F.lower(part(2)),
                     F.when((port == "") | (port == default), "").otherwise(F.concat(F.lit(":"), port)),
                     F.when(part(4) == "", "/").otherwise(part(4)),
                     F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))
    return F.when(scheme == "", F.trim(url)).otherwise(whole)


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case; a name given twice keeps its last value."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(
        F.filter(entries, lambda e: F.lower(e["key"]) == n), -1)["value"]))


def resolve_revisits(captures: DataFrame, carry: tuple[str, ...] = ("body",)) -> DataFrame:
    """One row per revisit with the response that it confirms.

    ``captures`` has ``capture_id`` (unique), ``url``, ``captured_at``,
    ``status``, ``digest`` (of the body, or null) and ``headers`` (a map).
    Status 200 is a full response and 304 a revisit; others take no part.
    Returns ``capture_id``, ``canonical_url``, ``captured_at``, ``outcome``,
    ``original_id``, ``original_at``, ``headers`` and the response's ``carry``
    columns.  ``outcome`` is ``resolved``, ``changed`` (the first validator that
    both have differs: entity tag, modification date, then digest) or ``missing``
    (no earlier response).  Only resolved rows carry the response's columns and
    merged headers; the others keep their own headers.  Of responses at one
    time, the largest id is latest.  A capture without URL or time finds nothing.
    """
    rows = captures.select(
        "capture_id", canonical_url(F.col("url")).alias("canonical_url"), "captured_at", "status", "digest",
        _lower_keys(F.col("headers")).alias("headers"), *carry).where(F.col("status").isin(200, 304))
    light = rows.select("capture_id", "canonical_url", "captured_at", "status",
                        F.window("captured_at", SLICE)["start"].alias("slice")).where(F.col("canonical_url").isNotNull())
    response = F.when(F.col("status") == 200, F.struct("captured_at", "capture_id"))
    in_slice = Window.partitionBy("canonical_url", "slice").orderBy(
        "captured_at", F.desc("status"), "capture_id").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("canonical_url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = light.groupBy("canonical_url", "slice").agg(F.max(response).alias("last")).select(
        "canonical_url", "slice", F.last("last", ignorenulls=True).over(before).alias("carried"))
    found = (light.withColumn("own", F.last(response, ignorenulls=True).over(in_slice)).where(F.col("status") == 304)
             .join(carried, ["canonical_url", "slice"], "left")
             .select("capture_id", F.coalesce("own", "carried")["capture_id"].alias("original_id")))
    originals = rows.where(F.col("status") == 200).select(
        F.col("capture_id").alias("original_id"), F.col("captured_at").alias("original_at"),
        F.col("headers").alias("old_headers"), F.col("digest").alias("old_digest"), *carry)
    revisits = rows.where(F.col("status") == 304).drop(*carry).join(found, "capture_id", "left").join(
        originals, "original_id", "left")

    tag = lambda c: F.regexp_replace(c["etag"], r"^\s*[Ww]/", "")
    pairs = ((tag(F.col("headers")), tag(F.col("old_headers"))),
             (F.col("headers")["last-modified"], F.col("old_headers")["last-modified"]),
             (F.col("digest"), F.col("old_digest")))
    agree = F.coalesce(*(a == b for a, b in pairs), F.lit(True))
    outcome = F.when(F.col("original_at").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    renewed = F.map_filter("headers", lambda k, _: k.isin(*RENEWED))
    merged = F.map_concat(F.map_filter("old_headers", lambda k, _: ~F.map_contains_key(renewed, k)), renewed)
    resolved = F.col("outcome") == "resolved"
    return revisits.withColumn("outcome", outcome).select(
        "capture_id", "canonical_url", "captured_at", "outcome",
        *(F.when(resolved, F.col(c)).alias(c) for c in ("original_id", "original_at")),
        F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"),
        *(F.when(resolved, F.col(c)).alias(c) for c in carry))
