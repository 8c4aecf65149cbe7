"""Judge page captures by the filter lists that were in force when each was fetched.

List entries are dated: from its date on, a pattern is blocked, allowed or off
the list, until its next entry.  That makes validity intervals, and an as-of
join finds, for every capture, the entries of its host, its parent domains and
its path prefixes that were active at the fetch time.  The most specific one
decides.

A pattern is a host (``example.com`` also covers ``www.example.com``) or a host
with the start of a path (``example.com/shop`` covers ``example.com/shop/1``, and
no other host).  Letter case of hosts, ports, users, queries and fragments don't
matter.  Captures without a usable url or fetch time match nothing and stay;
entries without pattern, date or known action are left out.  Captures that
repeat in all three columns count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What an entry can say; of several for one pattern and instant, the first here holds.
ACTIONS = ["block", "allow", "remove"]


def validity(entries: DataFrame) -> DataFrame:
    """Intervals in which patterns are listed, from entries (pattern, dated, action).

    Returns pattern, action, valid_from and valid_to (excluded; null while it still holds).
    """
    order = F.array_position(F.array(*map(F.lit, ACTIONS)), F.lower(F.trim("action")))
    pattern = F.regexp_replace(F.trim("pattern"), r"(?i)^[a-z][a-z0-9+.-]*://|/+$", "")
    latest = entries.select(pattern.alias("p"), F.col("dated").cast("timestamp").alias("valid_from"), order.alias("place"))
    latest = (latest.withColumn("host", F.substring_index("p", "/", 1))
              .select(F.concat(F.lower("host"), F.expr("substring(p, length(host) + 1)")).alias("pattern"), "valid_from", "place")
              .where((F.col("pattern") != "") & F.col("valid_from").isNotNull() & (F.col("place") > 0))
              .groupBy("pattern", "valid_from").agg(F.min("place").alias("place")))
    following = F.lead("valid_from").over(Window.partitionBy("pattern").orderBy("valid_from"))
    return (latest.withColumn("valid_to", following)
            .withColumn("action", F.element_at(F.array(*map(F.lit, ACTIONS)), F.col("place").cast("int")))
            .where("action <> 'remove'").select("pattern", "action", "valid_from", "valid_to"))


def url_patterns(url: Column) -> Column:
    """Every pattern that covers a url: its host, parent domains, and host with each start of its path."""
    bare = F.regexp_replace(F.trim(url), r"[?#].*$", "")
    host = F.lower(F.regexp_extract(bare, r"^(?i:[a-z][a-z0-9+.-]*)://(?:[^/@]*@)?([^/:]*?)\.?(?::\d*)?(?:/.*)?$", 1))
    labels, path = F.split(host, r"\."), F.split(F.regexp_extract(bare, r"^[^:/]+://[^/]*/(.*?)/*$", 1), "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.sequence(F.lit(1), F.size(path)),
                         lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(path, F.lit(1), i), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, starts)))


def judged(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture (page_id, url, fetched_at) with the entry that held for it when it was fetched.

    Returns page_id, url, fetched_at, pattern, action (both null where nothing matched), listed_since and blocked.
    """
    own = ["page_id", "url", "fetched_at"]
    keys = captures.select(*own, F.explode_outer(url_patterns(F.col("url"))).alias("pattern"))
    listed = validity(entries)
    active = ((keys["pattern"] == listed["pattern"]) & (F.col("fetched_at") >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    entry = F.struct(F.length(listed["pattern"]).alias("size"), listed["pattern"].alias("pattern"), "action",
                     F.col("valid_from").alias("since"))
    # Patterns that cover one url differ in length, so the longest is one entry.
    found = (keys.join(listed, active, "left").withColumn("entry", F.when(listed["pattern"].isNotNull(), entry))
             .groupBy(*own).agg(F.max("entry").alias("entry")))
    return found.select(*own, "entry.pattern", "entry.action", F.col("entry.since").alias("listed_since"),
                        F.coalesce(F.col("entry.action") == "block", F.lit(False)).alias("blocked"))
