"""Resolving "not modified" captures of a web archive to the response that they confirm.

A capture with status 304 has no content.  It stands for the latest earlier
full response for the same address, provided that its validators agree, with
the headers updated that such an answer may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a "not modified" answer may change in the stored response (RFC 9110, 15.4.5).
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Captures of an address are compared in stretches of this many seconds.
STRETCH = 3600


def canonical_url(url: Column) -> Column:
    """Host in lower case, no scheme, default port, fragment or trailing slash, and sorted query parameters."""
    plain = F.regexp_replace(F.regexp_replace(url, "#.*$", ""), r"^(?i:https?)://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.regexp_extract(plain, r"\?(.*)$", 1)
    return F.concat(host, path, F.when(query != "", F.concat(
        F.lit("?"), F.array_join(F.array_sort(F.split(query, "&")), "&"))).otherwise(""))


def resolved(captures: DataFrame) -> DataFrame:
    """One row per revisit in ``captures`` (record_id, url, captured_at, status, headers, digest).

    ``headers`` maps lower-case names to values.  Output: record_id, url,
    captured_at, outcome, refers_to (record id of the response), digest (of its
    content) and headers (merged).  The outcome is "resolved", "no response"
    if there is no earlier one, or "validators differ" if the entity tags, or
    without them the modification dates, disagree or are missing; then the
    other columns are null.  Responses captured at the same moment don't
    count as earlier.  Of responses at one moment, the one with the highest
    id counts.  Captures without address or time have no response.

    The captures of an address are dealt into stretches of time.  A revisit
    finds its response in its own stretch or takes the last one of the
    stretches before, so an address with very many captures is spread out.
    """
    rows = captures.where("status IN (200, 304)").select(
        "record_id", "url", "captured_at", "headers", "digest", (F.col("status") == 304).alias("revisit"),
        canonical_url(F.col("url")).alias("address"))
    rows = rows.withColumn("stretch", F.floor(F.col("captured_at").cast("long") / STRETCH))
    response = F.struct("captured_at", "record_id", "digest", F.to_json("headers").alias("headers"))
    rows = rows.withColumn("response", F.when(~F.col("revisit"), response))
    known = rows.where("address IS NOT NULL AND captured_at IS NOT NULL")

    within = Window.partitionBy("address", "stretch").orderBy(
        "captured_at", F.col("revisit").desc(), "record_id").rowsBetween(Window.unboundedPreceding, 0)
    near = known.withColumn("found", F.last("response", True).over(within)).where("revisit").drop("response")
    # the last response of each stretch, carried on to later ones
    before = Window.partitionBy("address").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = known.groupBy("address", "stretch").agg(F.max("response").alias("latest")).select(
        "address", "stretch", F.last("latest", True).over(before).alias("carried"))
    met = near.join(carried, ["address", "stretch"], "left").withColumn("found", F.coalesce("found", "carried"))
    lost = rows.where("revisit AND (address IS NULL OR captured_at IS NULL)").withColumn("found", F.col("response"))
    columns = ["record_id", "url", "captured_at", "headers", "found"]
    all_ = met.select(columns).unionByName(lost.select(columns)).withColumn(
        "stored", F.from_json("found.headers", "map<string,string>"))

    def value(headers: str, name: str) -> Column:
        return F.try_element_at(F.col(headers), F.lit(name))

    tags = value("headers", "etag").isNotNull() & value("stored", "etag").isNotNull()
    weak = "^W/"
    agree = F.when(tags, F.regexp_replace(value("headers", "etag"), weak, "") == F.regexp_replace(
        value("stored", "etag"), weak, "")).otherwise(value("headers", "last-modified") == value("stored", "last-modified"))
    outcome = F.when(F.col("found").isNull(), "no response").when(F.coalesce(agree, F.lit(False)), "resolved").otherwise(
        "validators differ")
    update = F.map_filter("headers", lambda k, v: k.isin(*PERMITTED) & v.isNotNull())
    merged = F.map_concat(F.map_filter("stored", lambda k, v: ~F.map_contains_key(update, k)), update)
    done = F.col("outcome") == "resolved"
    return all_.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome", F.when(done, F.col("found.record_id")).alias("refers_to"),
        F.when(done, F.col("found.digest")).alias("digest"), F.when(done, merged).alias("headers"))
