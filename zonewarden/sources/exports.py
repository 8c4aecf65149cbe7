"""Controller exports as JSON: rules, objects and groups with fixed schemas.

Controllers export policies and catalogs as JSON documents (one object per
line).  Reading them with a declared schema, rather than inferring one, keeps
every file's columns identical, skips a full pass over the data, and lets
Catalyst prune the nested blocks a job does not use.  The column layout is
the one the rest of the library reads from tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_REF = "struct<name: string, id: string, type: string>"
_LIT = "struct<type: string, value: string, protocol: string, port: string>"
_BLOCK = f"struct<objects: array<{_REF}>, literals: array<{_LIT}>>"

EXPORT_SCHEMAS = {
    "access_rules": (
        "rule_id string, device string, policy string, position bigint, name string, action string, "
        f"enabled boolean, sourceZones {_BLOCK}, destinationZones {_BLOCK}, sourceNetworks {_BLOCK}, "
        f"destinationNetworks {_BLOCK}, destinationPorts {_BLOCK}, "
        "commentHistoryList array<struct<date: string, user: string, comment: string>>"
    ),
    "address_objects": (
        "object_id string, device string, position bigint, name string, value string, type string, "
        "description string"
    ),
    "port_objects": (
        "object_id string, device string, position bigint, name string, protocol string, port string, type string"
    ),
    "object_groups": (
        f"object_id string, device string, name string, type string, objects array<{_REF}>, literals array<{_LIT}>"
    ),
}


def read_export(spark: SparkSession, kind: str, path: str) -> DataFrame:
    """Read JSON-lines exports of ``kind`` (a key of :data:`EXPORT_SCHEMAS`) at ``path``."""
    return spark.read.schema(EXPORT_SCHEMAS[kind]).json(path)
