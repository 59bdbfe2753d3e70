"""URL filters that judge each capture by the lists as they stood when it was fetched.

Filter lists change: domains are added and removed. Each dated entry becomes an
interval in which it holds, and an as-of join gives every capture the entries
that were active at its fetch time, for its host and all domains above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.llm.common import broadcast_if_small, saved

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
#: Domain names have 253 bytes at most, so a broadcast list stays below about 50 MB.
BROADCAST_ENTRIES = 150_000


def host_of(url: str) -> Column:
    """The lower-case host of a URL without a closing dot, or null if there is none."""
    host = F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit("."))
    return F.when(host != "", host)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list_name, domain, since, until) from dated entries (list_name, domain, action, dated).

    An ``add`` holds from its time until the domain's next entry in the same list;
    ``until`` is null if there is none. Of entries with one time, a ``remove`` counts.
    Entries without a domain or a time are left out; repeated ones change nothing.
    """
    order = Window.partitionBy("list_name", "domain").orderBy("dated", "action")
    return (
        entries.where("domain is not null and dated is not null and action in ('add', 'remove')")
        .select("list_name", F.lower("domain").alias("domain"), "action", "dated")
        .distinct()
        .withColumn("until", F.lead("dated").over(order))
        .where("action = 'add' and (until is null or until > dated)")
        .select("list_name", "domain", F.col("dated").alias("since"), "until")
    )


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Each distinct capture (page_id, url, fetched_at) with host, lists and blocked.

    ``lists`` names, in order, the lists that held the host or a domain above it
    at the fetch time. A capture without a host or a time is on no list.
    """
    labels = F.split("host", r"\.")
    above = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    asked = captures.select("page_id", "url", "fetched_at", host_of("url").alias("host")).select(
        "*", F.explode_outer(F.when(F.col("host").isNotNull(), above)).alias("asked")
    )
    held = broadcast_if_small(saved(validity_intervals(entries), "intervals"), BROADCAST_ENTRIES)
    active = (
        (F.col("asked") == F.col("domain"))
        & (F.col("since") <= F.col("fetched_at"))
        & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    )
    return (
        asked.join(held, active, "left")
        .groupBy("page_id", "url", "fetched_at", "host")
        .agg(F.sort_array(F.collect_set("list_name")).alias("lists"), F.count("domain").alias("hits"))
        .withColumn("blocked", F.col("hits") > 0)
        .drop("hits")
    )
