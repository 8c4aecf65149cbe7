"""Controller catalog: address objects, port objects and groups per device.

Exports keep object names as typed, values with stray spaces and case, port
protocols either as names or as IANA numbers, and group members as nested
structs.  :func:`load_catalog` turns all of it into one long table with one
row per object or group, keyed by ``object_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewarden.functions.ports import literal_port_value, port_object_value, protocol_name
from zonewarden.functions.text import clean_cell

ADDRESS, PORT, ADDRESS_GROUP, PORT_GROUP = "address", "port", "address_group", "port_group"
GROUP_KINDS = {"NetworkGroup": ADDRESS_GROUP, "PortObjectGroup": PORT_GROUP}
CATALOG_COLUMNS = ("device", "kind", "object_id", "position", "name", "value", "protocol", "members")


_CLEAN_SQL = "nullif(nullif(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), ''), 'nan')"
_PROTO_SQL = ("CASE upper({c}) WHEN '6' THEN 'TCP' WHEN '17' THEN 'UDP' ELSE upper({c}) END")

# DuckDB SQL stating the result of load_catalog, written independently as a check.
CATALOG_SQL = (
    "SELECT device, 'address' AS kind, object_id, position, name, " + _CLEAN_SQL.format(x="value") + " AS value, "
    "CAST(NULL AS VARCHAR) AS protocol, CAST(NULL AS VARCHAR[]) AS members FROM address_objects "
    "UNION ALL "
    "SELECT device, 'port' AS kind, object_id, position, name, " + _CLEAN_SQL.format(x="port") + " AS value, "
    + _PROTO_SQL.format(c=_CLEAN_SQL.format(x="protocol")) + " AS protocol, "
    "CAST(NULL AS VARCHAR[]) AS members FROM port_objects "
    "UNION ALL "
    "SELECT device, CASE type WHEN 'NetworkGroup' THEN 'address_group' WHEN 'PortObjectGroup' THEN 'port_group' END "
    "AS kind, object_id, CAST(NULL AS BIGINT) AS position, name, CAST(NULL AS VARCHAR) AS value, "
    "CAST(NULL AS VARCHAR) AS protocol, "
    "list_sort(list_distinct(list_filter(list_concat(coalesce(list_transform(objects, lambda o: o.name), []), "
    "coalesce(list_transform(literals, lambda l: coalesce(l.value, concat_ws(':', "
    + _PROTO_SQL.format(c=_CLEAN_SQL.format(x="l.protocol")) + ", " + _CLEAN_SQL.format(x="l.port")
    + "))), [])), lambda x: x IS NOT NULL))) AS members FROM object_groups"
)


def literal_value(lit: Column) -> Column:
    """Value of an inline literal: an address by its value, a port as ``PROTO:p``."""
    return F.when(lit["value"].isNotNull(), lit["value"]).otherwise(
        literal_port_value(lit["protocol"], lit["port"])
    )


def is_group_type(t: Column) -> Column:
    """A member refers to a group when its type contains ``group`` in any case."""
    return F.lower(t).contains("group")


def group_kind(t: Column) -> Column:
    """Kind of a group from its type; NULL for unknown types."""
    out = F.lit(None).cast("string")
    for typ, kind in GROUP_KINDS.items():
        out = F.when(t == typ, F.lit(kind)).otherwise(out)
    return out


def address_catalog(address_objects: DataFrame) -> DataFrame:
    """Address objects with trimmed values."""
    return address_objects.select(
        "device",
        F.lit(ADDRESS).alias("kind"),
        "object_id",
        "position",
        "name",
        clean_cell(F.col("value")).alias("value"),
        F.lit(None).cast("string").alias("protocol"),
        F.lit(None).cast("array<string>").alias("members"),
    )


def port_catalog(port_objects: DataFrame) -> DataFrame:
    """Port objects; ``value`` is the port text and ``protocol`` its name."""
    return port_objects.select(
        "device",
        F.lit(PORT).alias("kind"),
        "object_id",
        "position",
        "name",
        clean_cell(F.col("port")).alias("value"),
        protocol_name(F.col("protocol")).alias("protocol"),
        F.lit(None).cast("array<string>").alias("members"),
    )


def group_catalog(object_groups: DataFrame) -> DataFrame:
    """Groups with their direct members: member names plus literal values."""
    names = F.transform(F.coalesce("objects", F.array()), lambda o: o["name"])
    lits = F.transform(F.coalesce("literals", F.array()), literal_value)
    return object_groups.select(
        "device",
        group_kind(F.col("type")).alias("kind"),
        "object_id",
        F.lit(None).cast("long").alias("position"),
        "name",
        F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("string").alias("protocol"),
        F.array_sort(F.array_distinct(F.filter(F.concat(names, lits), lambda x: x.isNotNull()))).alias("members"),
    )


def load_catalog(address_objects: DataFrame, port_objects: DataFrame, object_groups: DataFrame) -> DataFrame:
    """One catalog per device: objects and groups in a single long table."""
    return (
        address_catalog(address_objects)
        .unionByName(port_catalog(port_objects))
        .unionByName(group_catalog(object_groups))
    )


def object_values(catalog: DataFrame) -> DataFrame:
    """Resolvable value per ``(device, kind, name)`` of plain objects.

    Addresses give their value; ports give ``PROTOCOL:port`` (ICMP objects
    give ``ICMP``).  Several objects of one name: the lowest position wins.
    """
    objs = catalog.where(F.col("kind").isin(ADDRESS, PORT)).select(
        "device",
        "kind",
        "name",
        "position",
        F.when(F.col("kind") == PORT, port_object_value(F.col("protocol"), F.col("value")))
        .otherwise(F.col("value"))
        .alias("resolved"),
    )
    return objs.groupBy("device", "kind", "name").agg(F.min_by("resolved", "position").alias("resolved"))


def group_edges(object_groups: DataFrame) -> DataFrame:
    """Direct group membership: ``device, kind, name, member, member_is_group``."""
    g = object_groups.select(
        "device", group_kind(F.col("type")).alias("kind"), "name", F.explode("objects").alias("m")
    )
    return g.select(
        "device", "kind", "name", F.col("m.name").alias("member"), is_group_type(F.col("m.type")).alias("member_is_group")
    )
