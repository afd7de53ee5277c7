"""Filter captured URLs by dated allow and block lists, as the lists stood at fetch time.

List maintenance arrives as dated events: an entry is put on a list or taken off it. The
events become validity intervals, and each capture is joined as of its fetch time with the
entries that cover its URL. Everything is built from SQL functions and equi-joins, so the
optimizer can split a busy host over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.text import without

VERDICT = ("blocked", "lists", "entry")
# The longest name that the domain name system allows; a longer host matches only as a whole.
LONGEST_HOST = 253


def url_host(url: Column) -> Column:
    """The lower-case host of a URL without user, port, trailing dot or leading ``www.``."""
    authority = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#\\]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r":[0-9]*$", "")
    return F.regexp_replace(F.regexp_replace(host, r"\.$", ""), r"^www\.", "")


def url_keys(url: Column) -> Column:
    """Every entry text that covers a URL: its host, the parent domains, and host plus path."""
    host = url_host(url)
    labels = F.split(host, r"\.")
    count = F.size(labels)
    domains = F.when(
        (F.length(host) <= LONGEST_HOST) & (count > 1),
        F.transform(F.sequence(F.lit(1), count - 1), lambda i: F.array_join(F.slice(labels, i, count), ".")),
    ).otherwise(F.array(host))
    path = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#\\]*(/[^?#]*)", 1)
    return F.when(host == "", F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.concat(domains, F.array(F.concat(host, path))))
    )


def validity_intervals(events: DataFrame) -> DataFrame:
    """Turn dated list events into intervals during which an entry is active.

    ``events``: list_name, entry (a domain, or a host with a path), action (``add`` or
    ``remove``) and listed_at. An interval holds from its event up to, but not including, the
    entry's next event; valid_to is null while the entry is still listed. Of several events of
    one entry at the same moment a removal wins. Repeated events change nothing. Events with a
    null field are ignored, and so are other actions.
    """
    known = events.where(
        F.col("list_name").isNotNull() & F.col("listed_at").isNotNull() & F.col("action").isin("add", "remove")
    )
    moments = known.groupBy("list_name", F.lower(F.trim("entry")).alias("entry"), "listed_at").agg(
        F.max(F.col("action") == "remove").alias("removed")
    )
    following = Window.partitionBy("list_name", "entry").orderBy("listed_at")
    spans = moments.where(F.col("entry") != "").withColumn("valid_to", F.lead("listed_at").over(following))
    return spans.where(~F.col("removed")).select("list_name", "entry", F.col("listed_at").alias("valid_from"), "valid_to")


def filter_captures(captures: DataFrame, events: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Judge every capture by the list entries that were active when it was fetched.

    Returns all rows and columns of ``captures`` with ``blocked`` (an active entry covers the
    URL), ``lists`` (the sorted names of the lists concerned) and ``entry`` (the longest
    active entry, the first in text order among equals). Columns of ``captures`` with these
    names are replaced. A null or unparsable URL, or a null fetch time, is never blocked.
    Repeated captures each get their verdict. Without events nothing is blocked.
    """
    asked = captures.select(F.col(url).alias("_url"), F.col(fetched_at).alias("_at"))
    asked = asked.where(F.col("_url").isNotNull() & F.col("_at").isNotNull()).distinct()
    keyed = asked.select("_url", "_at", F.explode(url_keys(F.col("_url"))).alias("_key")).withColumn(
        "_key", F.lower("_key")
    )
    active = validity_intervals(events)
    covers = (
        (F.col("_key") == F.col("entry"))
        & (F.col("_at") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to")))
    )
    verdicts = (
        keyed.join(active, covers)
        .groupBy("_url", "_at")
        .agg(
            F.array_sort(F.collect_set("list_name")).alias("_lists"),
            F.min(F.struct((-F.length("entry")).alias("n"), F.col("entry").alias("text"))).alias("_entry"),
        )
    )
    kept = without(captures, *VERDICT)
    # Both sides are matched on the raw values, so a capture meets at most one verdict.
    same = (kept[url] == verdicts["_url"]) & (kept[fetched_at] == verdicts["_at"])
    return kept.join(verdicts, same, "left").select(
        *[kept[f"`{c}`"] for c in kept.columns],
        F.col("_entry").isNotNull().alias("blocked"),
        F.coalesce("_lists", F.array().cast("array<string>")).alias("lists"),
        F.col("_entry.text").alias("entry"),
    )
