"""Judge web captures by the URL lists that were in force when they were fetched.

List entries are dated: a pattern joins a list at one time and may leave it at another.  Each
entry's history becomes validity intervals, and every capture is joined to the intervals that
hold its fetch time.  A later listing never condemns an earlier capture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity(entries: DataFrame) -> DataFrame:
    """``list``, ``pattern``, ``valid_from`` and ``valid_to`` (open if null) of every listing.

    ``entries`` holds dated events: ``list``, ``pattern``, ``at``, and ``listed`` (true when the pattern
    joins the list, false when it leaves).  Of events at one time joining wins.  Events with a null in any
    of these columns are no events.
    """
    events = (entries.select("list", F.lower(F.trim("pattern")).alias("pattern"), "at", "listed").dropna()
              .groupBy("list", "pattern", "at").agg(F.max("listed").alias("listed")))
    history = Window.partitionBy("list", "pattern").orderBy("at")
    changes = events.withColumn("before", F.lag("listed", 1, False).over(history)).filter(F.col("listed") != F.col("before"))
    return (changes.withColumn("valid_to", F.lead("at").over(history)).filter("listed")
            .select("list", "pattern", F.col("at").alias("valid_from"), "valid_to"))


def url_patterns(url: Column) -> Column:
    """All patterns that cover a URL: its host, each parent domain, and its host with each leading
    part of the path (``a.b.com``, ``b.com``, ``com``, ``a.b.com/x``, ``a.b.com/x/y``)."""
    address = F.regexp_replace(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//|[?#].*$|\s+$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(address, r"^(?:[^/@]*@)?([^/:]*)", 1)), r"\.$", "")
    labels = F.split(host, r"\.")
    parts = F.filter(F.split(F.lower(F.regexp_extract(address, r"^[^/]*/(.*)$", 1)), "/"), lambda p: p != "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(parts, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, F.lit(1), i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def judge_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   time_col: str = "fetched_at") -> DataFrame:
    """One row per row of ``captures``: ``id_col``, ``url_col``, ``time_col``, ``blocked`` and ``listings``, the
    ``list`` and ``pattern`` of every entry that covers the URL and was in force at the fetch time.

    An entry holds from the moment it is listed until just before it leaves.  Null or empty URLs and
    null times match nothing.  Repeated rows are judged alike; an empty list table blocks nothing.
    """
    facts = [F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(time_col).alias("at")]
    rows = captures.select(*facts)
    asked = rows.filter("at is not null").distinct().withColumn("pattern", F.explode(url_patterns(F.col("url"))))
    in_force = (F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    hits = (asked.join(validity(entries), "pattern").filter(in_force)
            .groupBy(F.col("id").alias("hit_id"), F.col("url").alias("hit_url"), F.col("at").alias("hit_at"))
            .agg(F.sort_array(F.collect_set(F.struct("list", "pattern"))).alias("listings")))
    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("url") == F.col("hit_url")) & (F.col("at") == F.col("hit_at"))
    none = F.expr("cast(array() as array<struct<list: string, pattern: string>>)")
    return rows.join(hits, same, "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), F.col("at").alias(time_col),
        F.col("listings").isNotNull().alias("blocked"), F.coalesce("listings", none).alias("listings"))
