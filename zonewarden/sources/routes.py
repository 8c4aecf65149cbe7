"""Routes and zones from saved device command output.

Two saved commands describe a device's routing: the interface list
(``show running-config | include nameif``) names the interfaces, and the input
routing table (``show asp table routing input``) maps networks to them.  A
zone is named after its interface.  Both arrive as one row per output line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewarden.functions.addresses import IPV4_RE, ipv4_to_long, mask_to_len, pow2

INTERFACE_COMMAND = "show running-config | include nameif"
ROUTE_COMMAND = "show asp table routing input"
# Internal interfaces that never stand for a security zone.
SKIP_ZONE_EXACT = "identity"
SKIP_ZONE_PATTERN = "nlp.*tap"


# DuckDB SQL stating the result of routes_from_dumps, written independently as a check.
ROUTES_SQL = r"""
WITH ifs AS (
  SELECT DISTINCT device, regexp_extract(text, '^ nameif\s+(\S+)', 1) AS zone
  FROM cli_lines
  WHERE command = 'show running-config | include nameif' AND starts_with(text, ' nameif')
), toks AS (
  SELECT device,
         string_split_regex(regexp_replace(regexp_extract(text, '^in\s+(.*)$', 1), '\s+$', ''), '\s+') AS tok
  FROM cli_lines
  WHERE command = 'show asp table routing input' AND regexp_matches(text, '^in\s')
), r AS (
  SELECT device, tok[1] AS address, tok[2] AS mask, tok[len(tok)] AS zone FROM toks WHERE len(tok) >= 3
), ok AS (
  SELECT r.* FROM r
  WHERE regexp_full_match(address, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])')
    AND regexp_full_match(mask, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])')
    AND zone <> 'identity' AND NOT regexp_matches(zone, 'nlp.*tap')
    AND EXISTS (SELECT 1 FROM ifs WHERE ifs.device = r.device AND ifs.zone = r.zone)
), n AS (
  SELECT device, address, zone,
         CAST(split_part(address, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(address, '.', 2) AS BIGINT) * 65536
           + CAST(split_part(address, '.', 3) AS BIGINT) * 256 + CAST(split_part(address, '.', 4) AS BIGINT) AS a,
         CAST(split_part(mask, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(mask, '.', 2) AS BIGINT) * 65536
           + CAST(split_part(mask, '.', 3) AS BIGINT) * 256 + CAST(split_part(mask, '.', 4) AS BIGINT) AS m
  FROM ok
), l AS (
  SELECT device, address, zone, a, CAST(bit_count(m) AS INTEGER) AS len FROM n
  WHERE ((4294967295 - m) & (4294967296 - m)) = 0
)
SELECT DISTINCT device, address || '/' || CAST(len AS VARCHAR) AS net,
       a - a % CAST(pow(2, 32 - len) AS BIGINT) AS lo,
       a - a % CAST(pow(2, 32 - len) AS BIGINT) + CAST(pow(2, 32 - len) AS BIGINT) - 1 AS hi,
       len, zone
FROM l
"""

# DuckDB SQL stating the result of rank_routes.
RANKED_ROUTES_SQL = r"""
SELECT device, net, zone, len,
       CAST(row_number() OVER (PARTITION BY device ORDER BY lo DESC, len DESC, zone ASC, net ASC) AS INTEGER) AS rank
FROM (""" + ROUTES_SQL + r""")
"""


def interfaces_from_dump(cli_lines: DataFrame) -> DataFrame:
    """Distinct ``(device, interface)`` from `` nameif NAME`` lines."""
    name = F.regexp_extract(F.col("text"), r"^ nameif\s+(\S+)", 1)
    return (
        cli_lines.where((F.col("command") == INTERFACE_COMMAND) & F.col("text").startswith(" nameif"))
        .select("device", name.alias("interface"))
        .where(F.col("interface") != "")
        .distinct()
    )


def routes_from_dumps(cli_lines: DataFrame) -> DataFrame:
    """IPv4 routes with their zones: ``device, net, lo, hi, len, zone``.

    A route line starts with ``in`` and whitespace, then at least three tokens:
    address, mask, ..., interface.  The interface must be known for the device
    and must not be an internal one.  Masks must be contiguous IPv4 masks.
    ``net`` is ``address/len`` as written; ``lo``/``hi`` bound the block.
    """
    body = F.regexp_extract(F.col("text"), r"^in\s+(.*)$", 1)
    tokens = F.split(F.regexp_replace(body, r"\s+$", ""), r"\s+")
    lines = cli_lines.where(
        (F.col("command") == ROUTE_COMMAND) & F.col("text").rlike(r"^in\s")
    ).select("device", tokens.alias("tok"))
    lines = lines.where(F.size("tok") >= 3).select(
        "device",
        F.get("tok", 0).alias("address"),
        F.get("tok", 1).alias("mask"),
        F.element_at("tok", -1).alias("zone"),
    )
    lines = lines.where(
        F.col("address").rlike(IPV4_RE)
        & F.col("mask").rlike(IPV4_RE)
        & (F.col("zone") != SKIP_ZONE_EXACT)
        & ~F.col("zone").rlike(SKIP_ZONE_PATTERN)
    )
    known = interfaces_from_dump(cli_lines).withColumnRenamed("interface", "zone")
    routes = lines.join(known, ["device", "zone"], "left_semi")
    routes = routes.withColumn("len", mask_to_len(F.col("mask"))).where(F.col("len").isNotNull())
    addr = ipv4_to_long(F.col("address"))
    size = pow2(F.lit(32) - F.col("len"))
    routes = routes.withColumn("_addr", addr).withColumn("lo", F.col("_addr") - F.col("_addr") % size)
    return routes.select(
        "device",
        F.concat(F.col("address"), F.lit("/"), F.col("len").cast("string")).alias("net"),
        "lo",
        (F.col("lo") + size - F.lit(1)).alias("hi"),
        "len",
        "zone",
    ).distinct()
