"""Access rules as exported: nested blocks to flat member-name arrays.

Each rule holds five blocks (source and destination zones, source and
destination networks, destination ports).  A block lists objects by name and
inline literals by value; a missing block means ``any``.  Flattening keeps the
names, so group expansion and value resolution can be joins afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewarden.sources.catalog import literal_value

BLOCKS = {
    "src_zones": "sourceZones",
    "dst_zones": "destinationZones",
    "src_names": "sourceNetworks",
    "dst_names": "destinationNetworks",
    "port_names": "destinationPorts",
}
NAME_ARRAYS = tuple(BLOCKS)
FLAT_COLUMNS = (
    "device", "policy", "position", "policy_name", "action", "enabled", *NAME_ARRAYS, "latest_comment",
)


def _block_sql(block: str) -> str:
    clean = "nullif(nullif(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), ''), 'nan')"
    proto = clean.format(x="l.protocol")
    lit = (f"coalesce(l.value, concat_ws(':', CASE upper({proto}) WHEN '6' THEN 'TCP' WHEN '17' THEN 'UDP' "
           f"ELSE upper({proto}) END, {clean.format(x='l.port')}))")
    return (
        f"CASE WHEN {block} IS NULL THEN ['any'] ELSE list_sort(list_distinct(list_filter(list_concat("
        f"coalesce(list_transform({block}.objects, lambda o: o.name), []), "
        f"coalesce(list_transform({block}.literals, lambda l: {lit}), [])), lambda x: x IS NOT NULL))) END"
    )


# DuckDB SQL stating the result of flatten_rules, written independently as a check.
FLAT_RULES_SQL = (
    "SELECT device, policy, position, name AS policy_name, upper(action) AS action, enabled, "
    + ", ".join(f"{_block_sql(src)} AS {dst}" for dst, src in BLOCKS.items())
    + ", list_max(list_transform(coalesce(commentHistoryList, []), lambda h: TRY_CAST(try_strptime("
      "split_part(h.date, 'T', 1), '%Y-%m-%d') AS DATE))) AS latest_comment FROM access_rules"
)


def block_members(block: Column) -> Column:
    """Sorted distinct object names plus literal values; NULL block gives ``[any]``."""
    names = F.transform(F.coalesce(block["objects"], F.array()), lambda o: o["name"])
    lits = F.transform(F.coalesce(block["literals"], F.array()), literal_value)
    members = F.array_sort(F.array_distinct(F.filter(F.concat(names, lits), lambda x: x.isNotNull())))
    return F.when(block.isNull(), F.array(F.lit("any"))).otherwise(members)


def latest_comment_date(history: Column) -> Column:
    """Latest comment date, reading the part before ``T``; bad dates are skipped."""
    dates = F.transform(
        F.coalesce(history, F.array()),
        lambda h: F.try_to_date(F.substring_index(h["date"], "T", 1), "yyyy-MM-dd"),
    )
    return F.array_max(dates)


def flatten_rules(access_rules: DataFrame) -> DataFrame:
    """One flat row per rule with name arrays per block and its latest comment."""
    return access_rules.select(
        "device",
        "policy",
        "position",
        F.col("name").alias("policy_name"),
        F.upper(F.col("action")).alias("action"),
        "enabled",
        *[block_members(F.col(src)).alias(dst) for dst, src in BLOCKS.items()],
        latest_comment_date(F.col("commentHistoryList")).alias("latest_comment"),
    )
