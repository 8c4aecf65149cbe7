"""Security-zone assignment for requested flows.

Every requested address is placed in the zones that route it.  A host gets the
zone of the most specific route containing it; a subnet gets the zones of every
route that contains it or lies inside it.  Two CIDR blocks are either nested
or disjoint, so containment at prefix length ``l`` is equality of the top ``l``
bits.  Each distinct address is paired with the prefix lengths that routes
use (routes at 0.0.0.0, the only /0, are ignored) and equi-joined to
the routes on ``(device, len, address >> (32 - len))``: a hash join against
the route table instead of a range or nested-loop join, and the work grows
with distinct addresses, not with requests times routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewarden.functions.addresses import prefix_key
from zonewarden.functions.text import strip_ws
from zonewarden.session import materialize

ANY = "any"
DEFAULT_LAST_RESORT = "outside"
SIDES = (("source", "src"), ("destination", "dst"))


def _lookup_routes(routes: DataFrame) -> DataFrame:
    """Routes usable for lookups: every route whose address is 0.0.0.0 is ignored."""
    return routes.where(F.substring_index(F.col("net"), "/", 1) != "0.0.0.0").select(
        "device", "lo", "len", "zone"
    )


def _probes(addrs: DataFrame, routes: DataFrame, max_len: F.Column) -> DataFrame:
    """``addrs`` rows repeated once per prefix length worth probing, up to ``max_len``.

    Only lengths that some route of the fleet has can match.  They are one row
    of at most 33 small integers however many devices there are, so joining it
    to every address needs no shuffle and no check of its size.
    """
    lens = _lookup_routes(routes).agg(F.array_sort(F.collect_set("len")).alias("lens"))
    return addrs.join(F.broadcast(lens)).withColumn(
        "len", F.explode(F.filter("lens", lambda n: n <= max_len))
    ).drop("lens")


def requested_addresses(accepted: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Distinct ``(device, value, kind, lo, hi, len)`` over both request sides.

    ``accepted`` is :func:`~zonewarden.sources.requests.ingest_requests` output
    with ``keep_parsed`` and status ``ok``.
    """
    parts = [
        accepted.select(
            "device",
            F.col(col).alias("value"),
            F.col(f"{p}_kind").alias("kind"),
            F.col(f"{p}_lo").alias("lo"),
            F.col(f"{p}_hi").alias("hi"),
            F.col(f"{p}_len").alias("len"),
        )
        for col, p in SIDES
    ]
    both = parts[0].unionByName(parts[1])
    return both.where(F.col("kind").isin(*kinds)).distinct()


def host_zones(hosts: DataFrame, routes: DataFrame, last_resort: str = DEFAULT_LAST_RESORT) -> DataFrame:
    """Zone of the longest-prefix route per ``(device, value)`` host.

    ``hosts`` has ``device, value, kind, lo`` with kind ``host`` or ``any``.
    Ties between equal prefixes go to the zone first in text order.  No
    containing route gives ``last_resort``; ``any`` gives ``any``.
    """
    v4 = hosts.where(F.col("kind") == "host").select("device", "value", "lo")
    probes = _probes(v4, routes, F.lit(32)).withColumn("key", prefix_key(F.col("lo"), F.col("len")))
    keyed = _lookup_routes(routes).select(
        "device", "len", prefix_key(F.col("lo"), F.col("len")).alias("key"), "zone"
    )
    best = (
        probes.join(keyed, ["device", "len", "key"])
        .groupBy("device", "value")
        .agg(F.min_by("zone", F.struct((-F.col("len")).alias("l"), F.col("zone").alias("z"))).alias("zone"))
    )
    out = hosts.select("device", "value", "kind").join(best, ["device", "value"], "left")
    return out.select(
        "device",
        "value",
        F.when(F.col("kind") == ANY, F.lit(ANY)).otherwise(F.coalesce("zone", F.lit(last_resort))).alias("zone"),
    )


def subnet_zones(subnets: DataFrame, routes: DataFrame, last_resort: str = DEFAULT_LAST_RESORT) -> DataFrame:
    """Zones of all routes that contain, or lie inside, each IPv4 subnet.

    ``subnets`` has ``device, value, lo, len``.  Returns ``device, value,
    zones`` with sorted distinct zones, or ``[last_resort]`` when none.
    """
    nets = subnets.select("device", "value", "lo", F.col("len").alias("slen"))
    usable = _lookup_routes(routes)
    # Routes containing the subnet: probe the subnet at every length up to its own.
    up = _probes(nets, routes, F.col("slen")).select("device", "value", "lo", "len").withColumn(
        "key", prefix_key(F.col("lo"), F.col("len"))
    )
    route_keys = usable.select("device", "len", prefix_key(F.col("lo"), F.col("len")).alias("key"), "zone")
    containing = up.join(route_keys, ["device", "len", "key"]).select("device", "value", "zone")
    # Routes inside the subnet: probe each route at every length up to its own.
    down = usable.select(
        "device", "zone", "lo", F.explode(F.sequence(F.lit(0), F.col("len"))).alias("slen")
    ).withColumn("key", prefix_key(F.col("lo"), F.col("slen")))
    net_keys = nets.select("device", "value", "slen", prefix_key(F.col("lo"), F.col("slen")).alias("key"))
    inside = down.join(net_keys, ["device", "slen", "key"]).select("device", "value", "zone")
    found = (
        containing.unionByName(inside)
        .groupBy("device", "value")
        .agg(F.array_sort(F.collect_set("zone")).alias("zones"))
    )
    out = nets.select("device", "value").distinct().join(found, ["device", "value"], "left")
    return out.select(
        "device",
        "value",
        F.coalesce("zones", F.array(F.lit(last_resort))).alias("zones"),
    )


# DuckDB SQL stating the result of override_zones.
OVERRIDE_ZONES_SQL = r"""
SELECT request_row_id AS row_id, lower(regexp_replace(side, '^\s+|\s+$', '', 'g')) AS side,
       list_sort(list_distinct(list(
         CASE WHEN lower(regexp_replace(zone, '^\s+|\s+$', '', 'g')) = 'any' THEN 'any' ELSE zone END
       ))) AS zones
FROM zone_overrides o
WHERE lower(regexp_replace(side, '^\s+|\s+$', '', 'g')) IN ('source', 'destination')
  AND EXISTS (SELECT 1 FROM flow_requests r WHERE r.row_id = o.request_row_id)
GROUP BY 1, 2
"""


def override_zones(overrides: DataFrame, requests: DataFrame) -> DataFrame:
    """Zones supplied by hand per request row and side.

    Only sides ``source`` and ``destination`` (after trimming and lower-casing)
    count, and only for request rows that exist.  ``any`` in any case becomes
    ``any``; other zone names keep their case.  Returns ``row_id, side, zones``.
    """
    side = F.lower(strip_ws(F.col("side")))
    zone = F.when(F.lower(strip_ws(F.col("zone"))) == ANY, F.lit(ANY)).otherwise(F.col("zone"))
    rows = overrides.select(F.col("request_row_id").alias("row_id"), side.alias("side"), zone.alias("zone"))
    rows = rows.where(F.col("side").isin("source", "destination") & F.col("zone").isNotNull())
    rows = rows.join(requests.select("row_id"), "row_id", "left_semi")
    return rows.groupBy("row_id", "side").agg(F.array_sort(F.collect_set("zone")).alias("zones"))


def address_zones(accepted: DataFrame, routes: DataFrame, last_resort: str = DEFAULT_LAST_RESORT) -> DataFrame:
    """Zones per distinct requested ``(device, value)``, hosts and subnets alike."""
    hosts = requested_addresses(accepted, ("host",))
    nets = requested_addresses(accepted, ("net",))
    # The route table is small and read by every probe step; parse it once.
    routes = materialize(routes)
    h = host_zones(hosts, routes, last_resort).select("device", "value", F.array("zone").alias("zones"))
    n = subnet_zones(nets, routes, last_resort)
    return h.unionByName(n)


def assign_zones(accepted: DataFrame, routes: DataFrame, overrides: DataFrame,
                 last_resort: str = DEFAULT_LAST_RESORT) -> DataFrame:
    """Source and destination zone sets for every accepted request.

    Per side: the override zones if the row and side have one; else ``any``
    gives ``[any]``; a host or subnet gets its routed zones; IPv6 gets
    ``[last_resort]``.  ``overrides`` is :func:`override_zones` output.
    Returns the request columns plus ``src_zones`` and ``dst_zones``.
    """
    # Zones per distinct address are computed once and read by both sides' joins.
    lookup = materialize(address_zones(accepted, routes, last_resort))
    df = accepted
    for col, p in SIDES:
        side_lookup = lookup.select(
            "device", F.col("value").alias(col), F.col("zones").alias(f"_{p}_routed")
        )
        ov = overrides.where(F.col("side") == col).select("row_id", F.col("zones").alias(f"_{p}_ov"))
        df = df.join(side_lookup, ["device", col], "left").join(ov, "row_id", "left")
        kind = F.col(f"{p}_kind")
        df = df.withColumn(
            f"{p}_zones",
            F.coalesce(
                F.col(f"_{p}_ov"),
                F.when(kind == ANY, F.array(F.lit(ANY)))
                .when(kind.isin("host6", "net6"), F.array(F.lit(last_resort)))
                .otherwise(F.col(f"_{p}_routed")),
            ),
        ).drop(f"_{p}_ov", f"_{p}_routed")
    return df


def drop_same_zone(flows: DataFrame) -> DataFrame:
    """Flag flows whose sorted source and destination zone sets are equal.

    Such flows never cross the firewall (``any`` to ``any`` included).  Adds a
    boolean ``dropped``; callers keep the rows where it is false and report the
    others.
    """
    return flows.withColumn(
        "dropped", F.array_sort("src_zones") == F.array_sort("dst_zones")
    )


def trim_shared_zones(flows: DataFrame) -> DataFrame:
    """Remove the smaller zone set's zones from the larger one.

    Applied before a coverage check, so that a request spanning several zones
    is compared on the zones it actually crosses.  Equal sizes are unchanged.
    """
    s, d = F.col("src_zones"), F.col("dst_zones")
    return flows.withColumns({
        "src_zones": F.when(F.size(s) > F.size(d), F.array_sort(F.array_except(s, d))).otherwise(s),
        "dst_zones": F.when(F.size(d) > F.size(s), F.array_sort(F.array_except(d, s))).otherwise(d),
    })


def rank_routes(routes: DataFrame) -> DataFrame:
    """Number each device's routes so that the first match is the most specific.

    Order: network address descending, prefix length descending, zone
    ascending.  One window per device; route tables are bounded by device
    capacity, so each window partition stays small.
    """
    w = Window.partitionBy("device").orderBy(
        F.col("lo").desc(), F.col("len").desc(), F.col("zone").asc(), F.col("net").asc()
    )
    return routes.select("device", "net", "zone", "len", F.row_number().over(w).alias("rank"))
