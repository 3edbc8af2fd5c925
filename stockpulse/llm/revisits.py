"""Web archive records that say "not modified", completed from the earlier full response.

A crawler that asks for a page it has seen and is told that nothing changed stores a
revisit record without content. Each is matched to the latest earlier full response of
the same address; if the validators agree, it takes over that response's content and
headers, updated by the headers that a "not modified" answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 answer updates (RFC 9110, section 15.4.5).
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")
#: Seconds of a URL's history that one task sorts.
BUCKET_SECONDS = 30 * 86400


def canonical_url(url: str | Column) -> Column:
    """One form for addresses that lead to the same page: no scheme, user, "www.", default
    port or fragment, host in lower case, query parameters in order, "/" for no path."""
    url = F.col(url) if isinstance(url, str) else url
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:[Ww]{3}\.)?([^/?#]*)([^?#]*)\??([^#]*)"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r"\.?(:80|:443)?$", "")
    path = F.coalesce(F.nullif(F.regexp_extract(url, parts, 2), F.lit("")), F.lit("/"))
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(url, parts, 3), "&")), "&")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query))
                                       .otherwise("")))


def _latest_earlier(records: DataFrame) -> DataFrame:
    """Adds ``found``, the latest full response of the same ``key`` before ``at``.

    A much-visited address is sorted in buckets of time. A row whose bucket has no
    earlier response takes the last one of the buckets before, of which a table with one
    row per address and bucket keeps track."""
    rows = records.withColumn("bucket", F.floor(F.col("at") / (BUCKET_SECONDS * 1_000_000)))
    response = F.when(F.col("kind") == "response", F.struct("at", "record_id", "etag", "last_modified",
                                                            "headers"))
    rows = rows.withColumn("response", response)
    inside = Window.partitionBy("key", "bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("key", "bucket").agg(F.max("response").alias("last"))
               .select("key", "bucket", F.max("last").over(before).alias("carried")))
    return (rows.withColumn("near", F.max("response").over(inside)).where("kind = 'revisit'")
            .join(carried, ["key", "bucket"], "left").withColumn("found", F.coalesce("near", "carried")))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Match every revisit record to the response it stands for.

    ``records`` has ``record_id``, ``url``, ``captured_at`` (timestamp), ``kind``
    ("response" or "revisit"), ``etag``, ``last_modified`` (text) and ``headers``
    (array of structs of ``name`` and ``value``). Returns one row per revisit:
    ``record_id``, ``response_id``, ``outcome`` and ``headers``.

    ``outcome`` is "resolved"; "validators differ" if an ETag or modification date of
    the revisit is not that of the response, or it has neither; or "no earlier response",
    also for a revisit without URL or time. Only a resolved revisit has a ``response_id``
    and the merged headers; others keep their own. Of responses at the same moment the
    one with the highest id counts; a response at the moment of the revisit is not earlier.
    """
    keyed = records.select("record_id", "kind", "etag", "last_modified", "headers",
                           canonical_url("url").alias("key"), F.unix_micros("captured_at").alias("at"))
    revisits = keyed.where("kind = 'revisit'")
    placed = _latest_earlier(keyed.where("key is not null and at is not null"))
    lost = revisits.where("key is null or at is null").select(
        "record_id", F.lit(None).cast("string").alias("response_id").cast(records.schema["record_id"].dataType)
        .alias("response_id"), F.lit("no earlier response").alias("outcome"), "headers")

    def agrees(name: str) -> Column:
        # A weak ETag (W/"x") validates the response that was sent with "x".
        own, found = (F.regexp_replace(c, "^\\s*W/", "") if name == "etag" else F.col(c) for c in (name, f"found.{name}"))
        return own.isNull() | own.eqNullSafe(found)

    valid = (agrees("etag") & agrees("last_modified")
             & (F.col("etag").isNotNull() | F.col("last_modified").isNotNull()))
    outcome = (F.when(F.col("found").isNull(), "no earlier response")
               .when(valid, "resolved").otherwise("validators differ"))
    new = F.filter(F.coalesce("headers", F.array().cast(records.schema["headers"].dataType)),
                   lambda h: F.lower(h["name"]).isin(*UPDATED_HEADERS))
    names = F.transform(new, lambda h: F.lower(h["name"]))
    old = F.filter(F.coalesce("found.headers", F.array().cast(records.schema["headers"].dataType)),
                   lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False)))
    resolved = F.col("outcome") == "resolved"
    return placed.withColumn("outcome", outcome).select(
        "record_id", F.when(resolved, F.col("found.record_id")).alias("response_id"), "outcome",
        F.when(resolved, F.concat(old, new)).otherwise(F.col("headers")).alias("headers")).unionByName(lost)
