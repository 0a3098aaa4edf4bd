"""Dated URL lists: was a page's host listed at the time the page was fetched?

List changes become validity intervals, and every capture is joined to the entries
of its host and of the domains above it that held at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Lower-case host of a URL without user, port and closing dot; null if it has none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:\[\]]+)", 1)
    return F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def domains(host: Column) -> Column:
    """The host and all domains above it, up to the last label; an IP address stands alone."""
    parts = F.split(host, r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)),
                        lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    return F.when(host.rlike(r"^(\[.*|\d+(\.\d+){3})$"), F.array(host)).otherwise(above)


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Intervals in which entries hold, from changes (list_name, domain, action, changed_at).

    An entry holds from an ``add`` until the next change of the same entry, or for good. Of
    changes at the same time, ``remove`` is the last. Changes without domain, time or a known
    action are ignored; repeated changes have no effect.
    """
    clean = (changes.select("list_name", F.lower(F.trim("domain")).alias("domain"), F.lower("action").alias("action"),
                            "changed_at")
             .where("domain is not null and changed_at is not null and action in ('add', 'remove')").distinct())
    entry = Window.partitionBy("list_name", "domain").orderBy("changed_at", "action")
    return (clean.withColumn("until", F.lead("changed_at").over(entry)).where("action = 'add'")
            .where("until is null or until > changed_at")
            .select("list_name", "domain", F.col("changed_at").alias("since"), "until"))


def listed_captures(captures: DataFrame, changes: DataFrame, key: str = "page_id") -> DataFrame:
    """One row per capture (``key``, url, fetched_at): was it listed when it was fetched, and by what?

    listed, n_entries (entries that held), and of the entry with the longest domain (then the first
    list by name) list_name, domain, since. Captures without a host or time are not listed. Captures
    with the same key, host and time count as one.
    """
    hosts = captures.select(F.col(key).alias("_key"), url_host(F.col("url")).alias("_host"),
                            F.col("fetched_at").alias("_at"))
    wanted = hosts.withColumn("_domain", F.explode_outer(domains(F.col("_host"))))
    entries = validity_intervals(changes)
    held = (F.col("_domain") == F.col("domain")) & (F.col("_at") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("_at") < F.col("until")))
    entry = F.struct(-F.length("domain"), "list_name", "domain", "since")
    best = F.min(F.when(F.col("domain").isNotNull(), entry))
    # the counted entries are distinct: a host has each domain above it once
    found = (wanted.join(entries, held, "left").groupBy("_key", "_host", "_at")
             .agg(F.count("domain").alias("n_entries"), best.alias("entry")))
    return found.select(F.col("_key").alias(key), F.col("_host").alias("host"), F.col("_at").alias("fetched_at"),
                        (F.col("n_entries") > 0).alias("listed"), "n_entries", "entry.list_name", "entry.domain",
                        "entry.since")
