"""Group closure and resolution of rule member names to values.

Rules and groups refer to catalog objects by name.  Coverage and duplicate
checks need values, so names are resolved through joins: group names expand
to the leaves of their full closure, object names become their values, and
literal values stand for themselves.  Names that resolve to nothing are
counted, never silently widened to ``any``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewarden.functions.addresses import is_address_value
from zonewarden.functions.ports import is_qualified_port
from zonewarden.session import ensure_checkpoint_dir
from zonewarden.sources.catalog import (
    ADDRESS, ADDRESS_GROUP, PORT, PORT_GROUP, group_edges, group_kind, is_group_type, literal_value,
    object_values,
)

DIMS = (("src", "src_names", ADDRESS), ("dst", "dst_names", ADDRESS), ("ports", "port_names", PORT))
GROUP_OF = {ADDRESS: ADDRESS_GROUP, PORT: PORT_GROUP}


def group_closure(object_groups: DataFrame) -> DataFrame:
    """Every group reachable from each group: ``device, kind, root, node``.

    Semi-naive fixed point: each round joins only the newly reached pairs to
    the membership edges, so work is proportional to the closure's size.  Each
    round's frontier is checkpointed to the shared checkpoint folder, which
    cuts lineage and lets a lost executor resume from the last round.  The
    loop ends when a round adds nothing, which it must: reached pairs only
    grow and are bounded by the groups of each device, cycles included.
    """
    spark = object_groups.sparkSession
    ensure_checkpoint_dir(spark)
    known = object_groups.select("device", group_kind(F.col("type")).alias("kind"), "name").distinct()
    edges = (
        group_edges(object_groups)
        .where("member_is_group")
        .select("device", "kind", F.col("name").alias("node"), F.col("member").alias("child"))
        .join(known.withColumnRenamed("name", "child"), ["device", "kind", "child"], "left_semi")
        .distinct()
    ).checkpoint()
    reach = known.select("device", "kind", F.col("name").alias("root"), F.col("name").alias("node"))
    reach = reach.checkpoint()
    frontier = reach
    while True:
        step = (
            frontier.join(edges, ["device", "kind", "node"])
            .select("device", "kind", "root", F.col("child").alias("node"))
            .distinct()
        )
        new = step.join(reach, ["device", "kind", "root", "node"], "left_anti").checkpoint()
        if new.isEmpty():
            break
        # Every part of the union is already checkpointed, so the union
        # itself needs no write of its own.
        reach = reach.unionByName(new)
        frontier = new
    return reach


def expand_groups(object_groups: DataFrame) -> DataFrame:
    """Leaves of every group through nested groups, with cycle and gap flags.

    ``leaves``: sorted distinct non-group member names and literal values over
    the closure.  ``missing``: member references to groups that do not exist
    on the device.  ``cyclic``: the group reaches itself.
    """
    reach = group_closure(object_groups)
    groups = object_groups.select(
        "object_id", "device", group_kind(F.col("type")).alias("kind"), "name", "objects", "literals"
    )
    members = groups.select("device", "kind", "name", F.explode("objects").alias("m"))
    plain = members.where(~is_group_type(F.col("m.type"))).select(
        "device", "kind", "name", F.col("m.name").alias("leaf")
    )
    lits = groups.select("device", "kind", "name", F.explode("literals").alias("l")).select(
        "device", "kind", "name", literal_value(F.col("l")).alias("leaf")
    )
    node_leaves = plain.unionByName(lits).where(F.col("leaf").isNotNull())
    known = groups.select("device", "kind", F.col("name").alias("member"))
    dangling = (
        members.where(is_group_type(F.col("m.type")))
        .select("device", "kind", "name", F.col("m.name").alias("member"))
        .join(known, ["device", "kind", "member"], "left_anti")
    )
    r = reach.withColumnRenamed("node", "name")
    leaves = (
        r.join(node_leaves, ["device", "kind", "name"])
        .groupBy("device", "kind", "root")
        .agg(F.array_sort(F.collect_set("leaf")).alias("leaves"))
    )
    missing = (
        r.join(dangling, ["device", "kind", "name"])
        .groupBy("device", "kind", "root")
        .agg(F.count_distinct("name", "member").cast("int").alias("missing"))
    )
    edges = (
        group_edges(object_groups)
        .where("member_is_group")
        .select("device", "kind", F.col("name").alias("name"), F.col("member").alias("root"))
    )
    cyc = r.join(edges, ["device", "kind", "name", "root"], "left_semi").select("device", "kind", "root").distinct()
    cyc = cyc.withColumn("cyclic", F.lit(True))
    out = (
        groups.select("object_id", "device", "kind", F.col("name").alias("root"))
        .join(leaves, ["device", "kind", "root"], "left")
        .join(missing, ["device", "kind", "root"], "left")
        .join(cyc, ["device", "kind", "root"], "left")
    )
    return out.select(
        "object_id",
        "device",
        F.col("root").alias("name"),
        "kind",
        F.coalesce("leaves", F.array().cast("array<string>")).alias("leaves"),
        F.coalesce("missing", F.lit(0)).alias("missing"),
        F.coalesce("cyclic", F.lit(False)).alias("cyclic"),
    )


def group_leaf_table(expanded: DataFrame) -> DataFrame:
    """``device, kind, name, leaves`` of each group name (several: union of leaves)."""
    return expanded.groupBy("device", "kind", "name").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("leaves")))).alias("leaves")
    )


def is_literal_value(c) -> F.Column:
    """An unknown name that is itself an address, network or ``X:port`` value."""
    return is_address_value(c) | is_qualified_port(c)


def resolve_long(names: DataFrame, catalog: DataFrame, group_leaves: DataFrame,
                 keep_literals: bool = True) -> DataFrame:
    """Resolve ``(…, device, kind, name)`` rows to ``value`` (NULL when unresolved).

    ``kind`` is ``address`` or ``port``.  A group name of the matching group
    kind expands to its leaves; each leaf (or plain name) becomes the value of
    the object of that name, ``any`` stays ``any``, and with ``keep_literals``
    an address, network or ``X:port`` text stands for itself; without it, only
    where it is a literal of a group.  Output adds ``leaf`` and ``value``.
    """
    g = group_leaves.select("device", F.col("kind").alias("_gkind"), "name", "leaves")
    gkind = F.when(F.col("kind") == ADDRESS, F.lit(ADDRESS_GROUP)).otherwise(F.lit(PORT_GROUP))
    x = names.withColumn("_gkind", gkind).join(g, ["device", "_gkind", "name"], "left").drop("_gkind")
    x = x.withColumn("leaf", F.explode(F.coalesce(F.col("leaves"), F.array(F.col("name"))))).drop("leaves")
    vals = object_values(catalog).select("device", "kind", F.col("name").alias("leaf"), "resolved")
    x = x.join(vals, ["device", "kind", "leaf"], "left")
    value = F.when(F.col("leaf") == "any", F.lit("any")).when(F.col("resolved").isNotNull(), F.col("resolved"))
    literal = is_literal_value(F.col("leaf"))
    if not keep_literals:
        literal = literal & (F.col("leaf") != F.col("name"))
    value = value.when(literal, F.col("leaf"))
    return x.withColumn("value", value).drop("resolved")


def resolve_values(flat: DataFrame, catalog: DataFrame, group_leaves: DataFrame) -> DataFrame:
    """Resolved ``src``, ``dst`` and ``ports`` arrays per rule, with an unresolved count.

    Arrays are sorted by text and distinct.  A rule whose names all fail to
    resolve gets an empty array, which coverage checks treat as matching
    nothing rather than everything.
    """
    long = None
    for dim, col, kind in DIMS:
        part = flat.select(
            "device", "position", F.lit(dim).alias("dim"), F.lit(kind).alias("kind"), F.explode(col).alias("name")
        )
        long = part if long is None else long.unionByName(part)
    res = resolve_long(long, catalog, group_leaves)
    agg = res.groupBy("device", "position").agg(
        *[
            F.array_sort(F.collect_set(F.when(F.col("dim") == dim, F.col("value")))).alias(dim)
            for dim, _, _ in DIMS
        ],
        F.count_distinct(F.when(F.col("value").isNull(), F.struct("dim", "leaf"))).cast("int").alias("unresolved"),
    )
    empty = F.array().cast("array<string>")
    return (
        flat.select("device", "position")
        .join(agg, ["device", "position"], "left")
        .select(
            "device",
            "position",
            *[F.coalesce(dim, empty).alias(dim) for dim, _, _ in DIMS],
            F.coalesce("unresolved", F.lit(0)).alias("unresolved"),
        )
    )


def resolve_strict_ports(access_rules: DataFrame, catalog: DataFrame, group_leaves: DataFrame) -> DataFrame:
    """Qualified port values of each rule's destination-port block.

    Literals give ``TCP:p``/``UDP:p``/``n:p``; port objects ``PROTOCOL:port``;
    port groups their leaves resolved likewise; unknown names are dropped.
    A missing block gives ``[any]``.
    """
    block = F.col("destinationPorts")
    names = access_rules.select(
        "device", "position", F.lit(PORT).alias("kind"), F.explode(block["objects"]).alias("o")
    ).select("device", "position", "kind", F.col("o.name").alias("name"))
    objs = resolve_long(names, catalog, group_leaves, keep_literals=False).select("device", "position", "value")
    lits = access_rules.select("device", "position", F.explode(block["literals"]).alias("l")).select(
        "device", "position", literal_value(F.col("l")).alias("value")
    )
    vals = objs.unionByName(lits).where(F.col("value").isNotNull())
    agg = vals.groupBy("device", "position").agg(F.array_sort(F.collect_set("value")).alias("_ports"))
    rules = access_rules.select("device", "position", block.isNull().alias("_none"))
    out = rules.join(agg, ["device", "position"], "left")
    return out.select(
        "device",
        "position",
        F.when(F.col("_none"), F.array(F.lit("any")))
        .otherwise(F.coalesce("_ports", F.array().cast("array<string>")))
        .alias("strict_ports"),
    )


def canonicalize_rules(flat: DataFrame, resolved: DataFrame) -> DataFrame:
    """Every member list as its distinct elements sorted by text.

    Sorting is textual, so ``10.0.0.10`` precedes ``10.0.0.2``; that is what
    makes equal lists compare equal.  Applying it twice changes nothing.
    """
    arrays = ("src_zones", "dst_zones", "src_names", "dst_names", "port_names", "src", "dst", "ports")
    j = flat.join(resolved, ["device", "position"])
    return j.select(
        "device",
        "position",
        *[F.array_sort(F.array_distinct(F.col(a))).alias(a) for a in arrays],
    )
