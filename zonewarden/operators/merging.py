"""Merge catalog objects that hold the same value under several names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewarden.functions.addresses import with_address
from zonewarden.functions.ports import protocol_name
from zonewarden.functions.text import clean_cell, strip_ws
from zonewarden.session import materialize
from zonewarden.sources.catalog import ADDRESS, PORT

#: Rule blocks whose members are addresses or ports.
MEMBER_BLOCKS = ("sourceNetworks", "destinationNetworks", "destinationPorts")


def _held(address_objects: DataFrame, port_objects: DataFrame) -> DataFrame:
    """Objects of both kinds with ``key``: what makes two of them duplicates."""
    addresses = with_address(address_objects.select("device", "object_id", "position", "name", "value"), "value", "a").withColumn(
        "key", F.coalesce("a_value", F.lower(strip_ws(F.col("value"))))).withColumn("kind", F.lit(ADDRESS))
    ports = port_objects.select("device", "object_id", "position", "name", F.lit(PORT).alias("kind"),
                                protocol_name(F.col("protocol")).alias("protocol"), clean_cell(F.col("port")).alias("port"))
    ports = ports.withColumn("key", F.when(F.col("port").isNotNull(), F.concat_ws(":", "protocol", "port")))
    columns = ("device", "kind", "key", "object_id", "position", "name")
    return addresses.select(*columns).unionByName(ports.select(*columns)).where(F.col("key").isNotNull())


def duplicate_objects(address_objects: DataFrame, port_objects: DataFrame) -> DataFrame:
    """``object_id, device, kind, name, kept_id, kept_name`` of every object that another one of equal value replaces.

    Values are compared as cleaned addresses, else as trimmed text in any case; ports by protocol and port, and never
    without a port.  The object with the highest position stays; of equal ones, that with the smallest id.
    """
    held = materialize(_held(address_objects, port_objects))
    kept = held.groupBy("device", "kind", "key").agg(F.count("*").alias("n"), F.min_by(
        F.struct("object_id", "name"), F.struct((-F.col("position")).alias("by"), "object_id")).alias("kept")).where("n > 1")
    return held.join(kept, ["device", "kind", "key"]).where(F.col("object_id") != F.col("kept.object_id")).select(
        "object_id", "device", "kind", "name", F.col("kept.object_id").alias("kept_id"), F.col("kept.name").alias("kept_name"))


def _uses(rows: DataFrame, holder: str, holder_id: str, blocks: dict[str, Column]) -> DataFrame:
    """One row per member that refers to an object by id: ``holder, holder_id, holder_name, block, object_id``."""
    return reduce(DataFrame.unionByName, (
        rows.select(F.lit(holder).alias("holder"), F.col(holder_id).alias("holder_id"), F.col("name").alias("holder_name"),
                    F.lit(block).alias("block"), F.explode(members).alias("m")) for block, members in blocks.items())
    ).select("holder", "holder_id", "holder_name", "block", F.col("m.id").alias("object_id")).distinct()


def plan_object_merge(address_objects: DataFrame, port_objects: DataFrame, object_groups: DataFrame,
                      access_rules: DataFrame) -> dict[str, DataFrame]:
    """``plan``: each object to remove, what replaces it, and how many rules and groups hold it; ``rewrites``: every such member."""
    removed = materialize(duplicate_objects(address_objects, port_objects))
    uses = _uses(access_rules, "rule", "rule_id", {block: F.col(f"{block}.objects") for block in MEMBER_BLOCKS}).unionByName(
        _uses(object_groups, "group", "object_id", {"objects": F.col("objects")}))
    rewrites = materialize(uses.join(removed, "object_id").select(
        "device", "holder", "holder_id", "holder_name", "block", "object_id", "name", "kept_id", "kept_name"))
    holders = rewrites.select("object_id", "holder", "holder_id").distinct().groupBy("object_id").agg(
        F.count_if(F.col("holder") == "rule").alias("n_rules"), F.count_if(F.col("holder") == "group").alias("n_groups"))
    plan = removed.join(holders, "object_id", "left").fillna(0, ["n_rules", "n_groups"])
    return {"plan": plan, "rewrites": rewrites}
