"""URL filters whose entries change over time.

A filter list gains and loses domains. Each entry becomes an interval of validity, and a
capture is judged by the entries that were valid when it was fetched, not by those of
today: the same crawl filtered again later gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: str | Column) -> Column:
    """Host of a URL in lower case without port or final dot; NULL if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list``, ``domain``, ``valid_from``, ``valid_to`` from dated changes.

    ``entries`` has ``list``, ``domain``, ``changed_at`` and ``listed`` (true: added,
    false: removed). A change holds until the next one of the same list and domain; the
    last holds on (NULL ``valid_to``). If changes have the same time, a removal wins.
    Changes with a NULL are left out; repeated ones change nothing.
    """
    changes = (entries.select("list", F.lower("domain").alias("domain"), "changed_at", "listed").dropna()
               .groupBy("list", "domain", "changed_at").agg(F.min("listed").alias("listed")))
    order = Window.partitionBy("list", "domain").orderBy("changed_at")
    return (changes.withColumn("valid_to", F.lead("changed_at").over(order)).where("listed")
            .select("list", "domain", F.col("changed_at").alias("valid_from"), "valid_to"))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Lists that named each capture's host, or a domain above it, at its fetch time.

    ``captures`` has ``url``, ``fetched_at`` and any other columns, which come back in
    ``row``; ``lists`` is the sorted array of list names, empty for a capture that no
    list named or that has no host or fetch time. One row per row of ``captures``.
    Each host and fetch time is looked up once, however many captures share it.
    """
    rows = captures.select(F.struct("*").alias("row"), host_of("url").alias("host"),
                           F.col("fetched_at").alias("at"))
    visits = rows.select("host", "at").dropna().distinct()
    labels = F.split("host", r"\.")
    domain = F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda first: F.array_join(
        F.slice(labels, first, F.size(labels)), ".")))
    valid = validity_intervals(entries)
    named = (visits.withColumn("domain", domain).join(valid, "domain")
             .where("at >= valid_from and (valid_to is null or at < valid_to)")
             .groupBy("host", "at").agg(F.sort_array(F.collect_set("list")).alias("lists")))
    return rows.join(named, ["host", "at"], "left").select(
        "row", F.coalesce("lists", F.array().cast("array<string>")).alias("lists"))
