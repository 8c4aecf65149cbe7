"""From accepted, zoned requests to proposed zone-to-zone rules.

The proposal is one rule per device and zone pair, holding the sorted distinct
sources, destinations and qualified ports of its requests.  Such a rule stands
for the full cross product of its lists, so it can allow more than any single
request asked for; that widening is the intended trade of fewer rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewarden.functions.ports import qualify

FLOW_KEY = ("device", "policy_name", "src_zones", "dst_zones", "source", "destination", "port", "comments")
DIMENSIONS = ("sources", "destinations", "ports")


def qualify_ports(accepted: DataFrame) -> DataFrame:
    """Replace ``port`` by ``PROTOCOL:port`` (``any`` stays ``any``)."""
    return accepted.withColumn("port", qualify(F.col("protocol"), F.col("port")))


def distinct_flows(staged: DataFrame) -> DataFrame:
    """Remove identical staged flows, keeping the smallest ``row_id`` of each.

    ``staged`` holds zoned requests whose ``port`` is already qualified.  The
    comment is part of the key and NULLs compare equal; ``n`` is the number of
    requests folded into each flow.  Partial aggregation runs before the
    shuffle, so repeated requests are merged where they are read.
    """
    return staged.groupBy(*FLOW_KEY).agg(
        F.min("row_id").alias("row_id"), F.count(F.lit(1)).alias("n")
    )


def aggregate_by_zone(flows: DataFrame, default_comment: str | None = None,
                      keys: tuple[str, ...] = ("device", "src_zones", "dst_zones")) -> DataFrame:
    """One proposed rule per ``keys`` group (by default device and zone pair).

    ``sources``, ``destinations``, ``ports``: sorted distinct values.
    ``comment``: the comment of the smallest ``row_id``, or ``default_comment``
    when that is NULL.  ``n_requests``: distinct flows folded in.
    """
    agg = flows.groupBy(*keys).agg(
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.array_sort(F.collect_set("destination")).alias("destinations"),
        F.array_sort(F.collect_set("port")).alias("ports"),
        F.min_by("comments", "row_id").alias("comment"),
        F.count("row_id").alias("n_requests"),
    )
    if default_comment is not None:
        agg = agg.withColumn("comment", F.coalesce("comment", F.lit(default_comment)))
    return agg


def number_rules(rules: DataFrame, prefix: str, by: tuple[str, ...] = ("device",)) -> DataFrame:
    """Name rules ``{prefix}_{n}``, numbering each ``by`` group from 1.

    Order: destination zones, then source zones, each compared as its elements
    joined by ``,``; rules of one zone pair follow by their action and lists, so
    that the numbers don't change from run to run.  A window per device is bounded
    by its zone pairs, so no task holds more than one device's proposals.
    """
    ties = [c for c in ("action", "ports", "sources", "destinations", "src", "dst") if c in rules.columns]
    w = Window.partitionBy(*by).orderBy(
        F.array_join("dst_zones", ","), F.array_join("src_zones", ","), *ties
    )
    n = F.row_number().over(w)
    return rules.withColumn("n", n).withColumn(
        "name", F.concat(F.lit(prefix), F.lit("_"), F.col("n").cast("string"))
    )


def absorb_wildcards(rules: DataFrame) -> DataFrame:
    """A member list that holds ``any`` becomes just ``[any]``.

    ``widened`` says whether any list changed.  Under the coverage rules a
    request for a specific port is not covered by ``any``; callers report such
    rules rather than hiding them.
    """
    changed = None
    out = rules
    for d in DIMENSIONS:
        has_any = F.array_contains(F.col(d), "any")
        becomes = has_any & (F.size(F.col(d)) > 1)
        changed = becomes if changed is None else changed | becomes
        out = out.withColumn(f"_{d}_w", becomes)
    out = out.withColumn(
        "widened", F.col("_sources_w") | F.col("_destinations_w") | F.col("_ports_w")
    )
    for d in DIMENSIONS:
        out = out.withColumn(d, F.when(F.array_contains(F.col(d), "any"), F.array(F.lit("any"))).otherwise(F.col(d)))
    return out.drop(*[f"_{d}_w" for d in DIMENSIONS])


def drop_existing_rules(proposed: DataFrame, current: DataFrame, action: str = "ALLOW") -> DataFrame:
    """Keep proposals that no current rule of the same zones and action states.

    ``current`` holds canonical rules with ``device, action, src_zones,
    dst_zones, src, dst, ports``.  A proposal is stated by a current rule with
    equal zone arrays when, on each of sources/src, destinations/dst and
    ports/ports, the arrays are equal or the proposal has one element the
    current array contains.  There is no subnet or wildcard logic here.

    The join is an equi-join on ``(device, src_zones, dst_zones)`` with the
    per-dimension test as a residual condition, so it never pairs proposals
    with rules of other zone pairs.
    """
    cur = current.where(F.upper(F.col("action")) == action.upper()).select(
        "device",
        "src_zones",
        "dst_zones",
        F.col("src").alias("_c_src"),
        F.col("dst").alias("_c_dst"),
        F.col("ports").alias("_c_ports"),
    )

    def stated(p: str, c: str):
        pc, cc = F.col(p), F.col(c)
        return (pc == cc) | ((F.size(pc) == 1) & F.array_contains(cc, F.get(pc, 0)))

    p = proposed.alias("p")
    c = cur.alias("c")
    cond = [
        F.col("p.device") == F.col("c.device"),
        F.col("p.src_zones") == F.col("c.src_zones"),
        F.col("p.dst_zones") == F.col("c.dst_zones"),
        stated("p.sources", "c._c_src"),
        stated("p.destinations", "c._c_dst"),
        stated("p.ports", "c._c_ports"),
    ]
    return p.join(c, cond, "left_anti")
