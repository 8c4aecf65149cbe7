"""Export a resolved policy as one row per source, destination and port.

Rules are filtered on their arrays before expansion (Catalyst cannot push a
filter on generated values below the generator), then exploded: the row
count of a rule is the product of its three distinct list sizes.
"""

from __future__ import annotations

import ipaddress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewarden.functions.addresses import computed_once, v4_bounds_of_text
from zonewarden.functions.ports import split_qualified


#: Members of a list that are expanded together.
BLOCK = 100


def explode_ports(resolved: DataFrame) -> DataFrame:
    """One row per rule and distinct port, the address lists still whole.

    ``resolved`` has ``device, position, name, action, src, dst, ports``.
    ``protocol`` is the part before ``:`` (``any`` for ``any``); ``lo`` and
    ``hi`` bound the port, 0-65535 for a wildcard, NULL when unparsable.
    Rules with an empty address list state no flow and give no rows.
    """
    x = resolved.where((F.size("src") > 0) & (F.size("dst") > 0)).select(
        "device", "position", "name", "action", "src", "dst", F.explode(F.array_distinct("ports")).alias("port")
    )
    q = split_qualified(F.col("port"))
    return x.withColumns({"protocol": q["protocol"], "lo": q["lo"], "hi": q["hi"]})


def _blocks(members: Column) -> Column:
    """The distinct members in slices of :data:`BLOCK`."""
    distinct = F.array_distinct(members)
    starts = F.sequence(F.lit(1), F.greatest(F.size(distinct), F.lit(1)), F.lit(BLOCK))
    return F.transform(starts, lambda i: F.slice(distinct, i, BLOCK))


def explode_addresses(by_port: DataFrame) -> DataFrame:
    """One row per distinct source and destination of each row of :func:`explode_ports`.

    A rule can expand to the product of its lists.  The lists are cut into
    blocks, pairs of blocks are spread over all partitions, and only there
    become single flows, so no task expands one large rule alone and nothing
    is shuffled after the expansion.
    """
    rest = [c for c in by_port.columns if c not in ("src", "dst")]
    x = by_port.select(*rest, "dst", F.posexplode(_blocks(F.col("src"))).alias("src_block", "src"))
    x = x.select(*rest, "src_block", "src", F.posexplode(_blocks(F.col("dst"))).alias("dst_block", "dst"))
    # The partition count is explicit so that adaptive execution, which sees only
    # the small size before the expansion, does not merge the partitions again.
    n = int(by_port.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    x = x.repartition(n, "device", "position", "port", "src_block", "dst_block")
    x = x.select(*rest, "dst", F.explode("src").alias("src"))
    x = x.select(*rest, "src", F.explode("dst").alias("dst"))
    first = ["device", "position", "name", "action", "src", "dst", "port"]
    return x.select(*first, *[c for c in rest if c not in first])


def explode_rules(resolved: DataFrame) -> DataFrame:
    """One row per distinct ``(rule, src, dst, port)``, with the port's protocol and bounds."""
    return explode_addresses(explode_ports(resolved))


def parse_networks(nets: list[str]) -> list[tuple[int, int]]:
    """Validate IPv4 network arguments before any row is read.

    Raises ``ValueError`` for anything that is not an IPv4 host or network;
    host bits are allowed and ignored.  Returns ``(lo, hi)`` bounds.
    """
    out = []
    for n in nets:
        net = ipaddress.IPv4Network(n.strip(), strict=False)
        out.append((int(net.network_address), int(net.broadcast_address)))
    return out


def crossing_rules(rules: DataFrame, nets: list[str], side: str | None = None) -> DataFrame:
    """``rules`` with only the members between which traffic crosses the boundary of the listed networks.

    An address is inside when it is an IPv4 host or network whose whole block
    lies within a listed network; ``any``, ranges, names and IPv6 never are.
    ``src``: source inside and destination not; ``dst``: the reverse; otherwise
    exactly one end inside, so that a rule may come back as two.  Both address
    lists are split before a rule is ever expanded, so no other flow is built.
    """
    bounds = parse_networks(nets)
    lits = F.array(*[F.struct(F.lit(lo).cast("long").alias("lo"), F.lit(hi).cast("long").alias("hi")) for lo, hi in bounds])

    def inside(member: Column) -> Column:
        within = lambda b: F.exists(lits, lambda n: (n["lo"] <= b["lo"]) & (b["hi"] <= n["hi"]))
        return F.coalesce(computed_once(v4_bounds_of_text(member), within), F.lit(False)) if bounds else F.lit(False)

    def split(inner: str, outer: str) -> DataFrame:
        return rules.withColumns({inner: F.filter(inner, inside), outer: F.filter(outer, lambda m: ~inside(m))})

    ways = {"src": [("src", "dst")], "dst": [("dst", "src")]}.get(side or "", [("src", "dst"), ("dst", "src")])
    found = [split(*way).where((F.size("src") > 0) & (F.size("dst") > 0)) for way in ways]
    return found[0] if len(found) == 1 else found[0].unionByName(found[1])
