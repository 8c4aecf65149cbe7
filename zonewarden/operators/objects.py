"""Catalog object planning: match, create, name, group, rename and delete.

Deploying requested flows needs named objects.  Existing objects are found by
value with equi-joins against the device catalog; values without an object get
planned names; long member lists become groups.  Cleanup selects the objects a
team owns by naming convention and plans renames and deletions.  Numbering
("the smallest free numbers") is computed per device with array functions over
the taken numbers, so no step needs a driver-side loop over data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewarden.functions.addresses import IPV4_RE
from zonewarden.functions.text import clean_cell
from zonewarden.operators.resolve import resolve_long
from zonewarden.session import materialize
from zonewarden.sources.catalog import ADDRESS, ADDRESS_GROUP, PORT, PORT_GROUP, group_edges, group_kind

SIDES = (("source", "src"), ("destination", "dst"))
ALL = "all"
DEFAULT_MIN_GROUP = 50


def _address_index(catalog: DataFrame) -> DataFrame:
    """Highest-position address object name per ``(device, value)``."""
    return (
        catalog.where(F.col("kind") == ADDRESS)
        .groupBy("device", "value")
        .agg(F.max_by("name", "position").alias("name"))
    )


def _port_index(catalog: DataFrame) -> DataFrame:
    """Highest-position port object name per ``(device, protocol, port)``."""
    return (
        catalog.where(F.col("kind") == PORT)
        .groupBy("device", "protocol", F.col("value").alias("port"))
        .agg(F.max_by("name", "position").alias("name"))
    )


def match_objects(accepted: DataFrame, catalog: DataFrame) -> DataFrame:
    """Existing object names for each accepted request's addresses and port.

    A value held by several objects gets the one with the highest position.
    ``any`` has no object and is never new; any other value without an object
    is flagged new.  A known value keeps its name whatever else is new.
    """
    addr = _address_index(catalog)
    df = accepted.select("row_id", "device", "source", "destination", "protocol", "port")
    for col, p in SIDES:
        idx = addr.select("device", F.col("value").alias(col), F.col("name").alias(f"{p}_name"))
        df = df.join(idx, ["device", col], "left")
    ports = _port_index(catalog).withColumnRenamed("name", "port_name")
    df = df.join(ports, ["device", "protocol", "port"], "left")
    out = [F.col("row_id")]
    for col, p in SIDES:
        out.append(F.when(F.col(col) != "any", F.col(f"{p}_name")).alias(f"{p}_name"))
    out.append(F.when(F.col("port") != "any", F.col("port_name")).alias("port_name"))
    for col, p in SIDES:
        out.append(((F.col(col) != "any") & F.col(f"{p}_name").isNull()).alias(f"{p}_new"))
    out.append(((F.col("port") != "any") & F.col("port_name").isNull()).alias("port_new"))
    return df.select(*out)


def new_address_objects(accepted: DataFrame, matched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Address objects to create for requested values that have none.

    A network ``a.b.c.d/len`` is named ``a.b.c.d_len``; a host by its address.
    A value whose planned name already names an address object on the device
    is left out.
    """
    j = accepted.select("row_id", "device", "source", "destination").join(matched, "row_id")
    vals = j.where("src_new").select("device", F.col("source").alias("value")).unionByName(
        j.where("dst_new").select("device", F.col("destination").alias("value"))
    ).distinct()
    vals = vals.withColumn("name", F.regexp_replace("value", "/", "_"))
    taken = catalog.where(F.col("kind") == ADDRESS).select("device", "name").distinct()
    vals = vals.join(taken, ["device", "name"], "left_anti")
    return vals.select(
        "device", "value", "name",
        F.when(F.col("value").contains("/"), F.lit("Network")).otherwise(F.lit("Host")).alias("type"),
    )


def new_port_objects(accepted: DataFrame, matched: DataFrame, catalog: DataFrame) -> DataFrame:
    """One port object per requested ``(port, protocol)`` without an object.

    The name is the service of the first request (smallest ``row_id``) with
    spaces turned into ``-``.  When that is missing, already names a port
    object on the device, or is chosen by another new object of the device,
    the name is ``{port}_{protocol}``.
    """
    j = accepted.select("row_id", "device", "port", "protocol", "service").join(
        matched.where("port_new").select("row_id"), "row_id"
    )
    cand = j.groupBy("device", "port", "protocol").agg(
        F.regexp_replace(F.min_by("service", "row_id"), " ", "-").alias("cand")
    )
    taken = catalog.where(F.col("kind") == PORT).select("device", F.col("name").alias("cand")).distinct()
    taken = taken.withColumn("_taken", F.lit(True))
    shared = Window.partitionBy("device", "cand")
    cand = cand.join(taken, ["device", "cand"], "left").withColumn("_uses", F.count(F.lit(1)).over(shared))
    fallback = F.concat(F.col("port"), F.lit("_"), F.col("protocol"))
    name = F.when(
        F.col("cand").isNull() | F.col("_taken").isNotNull() | (F.col("_uses") > 1), fallback
    ).otherwise(F.col("cand"))
    return cand.select("device", "port", "protocol", name.alias("name"))


def name_ports(flows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Name of the lowest-position port object for each ``(device, port)`` value.

    The catalog's protocols and ports are already in canonical form.
    """
    objs = (
        catalog.where(F.col("kind") == PORT)
        .select("device", "position", "name", F.concat_ws(":", "protocol", "value").alias("port"))
        .groupBy("device", "port")
        .agg(F.min_by("name", "position").alias("name"))
    )
    ports = flows.select("device", "port").distinct()
    return ports.join(objs, ["device", "port"], "left")


def name_hosts(accepted: DataFrame, address_objects: DataFrame, ptr_records: DataFrame,
               suffix_regex: str = r"\..*$") -> DataFrame:
    """Host object names ``{hostname}_{ip}`` from reverse-DNS answers.

    Hosts are the requested IPv4 hosts and the catalog's Host objects.  The
    answer is the hostname of the smallest ``lookup_id`` for the address, with
    a trailing dot and the ``suffix_regex`` match removed.  No answer, an empty
    name, or a name of only digits, dots and dashes gives the bare address.  A
    name held by another object on the device gets the smallest free ``_k``
    suffix from 2.  ``rename_from`` is the existing Host object's name when it
    differs.
    """
    hosts_req = accepted.select("device", F.col("source").alias("ip"), F.col("src_kind").alias("k")).unionByName(
        accepted.select("device", F.col("destination").alias("ip"), F.col("dst_kind").alias("k"))
    ).where(F.col("k") == "host").select("device", "ip")
    objs = address_objects.select("device", "position", "name", clean_cell(F.col("value")).alias("ip"), "type")
    hosts_obj = objs.where((F.col("type") == "Host") & F.col("ip").rlike(IPV4_RE)).select("device", "ip")
    hosts = hosts_req.unionByName(hosts_obj).distinct()
    answers = ptr_records.select(clean_cell(F.col("ip")).alias("ip"), "lookup_id", "hostname").groupBy("ip").agg(
        F.min_by("hostname", "lookup_id").alias("hostname")
    )
    host = F.regexp_replace(F.regexp_replace(clean_cell(F.col("hostname")), r"\.$", ""), suffix_regex, "")
    named = hosts.join(answers, "ip", "left").withColumn("_h", host)
    base = F.when(
        F.col("_h").isNull() | (F.col("_h") == "") | F.col("_h").rlike(r"^[0-9.\-]+$"), F.col("ip")
    ).otherwise(F.concat(F.col("_h"), F.lit("_"), F.col("ip")))
    named = named.withColumn("base", base)
    # Names held by an object of another value on the same device.
    held = objs.select("device", F.col("name").alias("base"), F.col("ip").alias("_held_ip"))
    clash = named.join(held, ["device", "base"], "left").groupBy("device", "ip", "base").agg(
        F.max(F.coalesce(F.col("_held_ip") != F.col("ip"), F.lit(False))).alias("clash")
    )
    suffixed = objs.select(
        "device",
        F.regexp_extract("name", r"^(.*)_([0-9]+)$", 1).alias("base"),
        F.regexp_extract("name", r"^(.*)_([0-9]+)$", 2).try_cast("int").alias("k"),
    ).where(F.col("k").isNotNull())
    ks = suffixed.groupBy("device", "base").agg(F.collect_set("k").alias("ks"))
    clash = clash.join(ks, ["device", "base"], "left").withColumn("ks", F.coalesce("ks", F.array().cast("array<int>")))
    free_k = F.array_min(F.array_except(F.sequence(F.lit(2), F.size("ks") + F.lit(2)), F.col("ks")))
    name = F.when(F.col("clash"), F.concat(F.col("base"), F.lit("_"), free_k.cast("string"))).otherwise(F.col("base"))
    out = clash.select("device", "ip", name.alias("name"))
    existing = (
        objs.where(F.col("type") == "Host")
        .groupBy("device", "ip")
        .agg(F.min_by("name", "position").alias("_old"))
    )
    out = out.join(existing, ["device", "ip"], "left")
    return out.select(
        "device", "ip", "name",
        F.when(F.col("_old") != F.col("name"), F.col("_old")).alias("rename_from"),
    )


def group_values(object_groups: DataFrame, catalog: DataFrame, group_leaves: DataFrame) -> DataFrame:
    """Each group's leaves resolved to sorted distinct values: ``device, kind, name, values``."""
    g = group_leaves.select(
        "device", F.col("kind").alias("gkind"), F.col("name").alias("group"), F.explode("leaves").alias("name")
    )
    g = g.withColumn("kind", F.when(F.col("gkind") == ADDRESS_GROUP, F.lit(ADDRESS)).otherwise(F.lit(PORT)))
    empty = group_leaves.select("device", F.col("kind").alias("gkind"), F.col("name").alias("group"))
    res = resolve_long(g.drop("gkind"), catalog, group_leaves.limit(0))
    res = res.withColumn("gkind", F.when(F.col("kind") == ADDRESS, F.lit(ADDRESS_GROUP)).otherwise(F.lit(PORT_GROUP)))
    vals = res.groupBy("device", "gkind", "group").agg(F.array_sort(F.collect_set("value")).alias("values"))
    return (
        empty.join(vals, ["device", "gkind", "group"], "left")
        .select(
            "device",
            F.col("gkind").alias("kind"),
            F.col("group").alias("name"),
            F.coalesce("values", F.array().cast("array<string>")).alias("values"),
        )
    )


PROPOSAL_DIMS = (("sources", ADDRESS_GROUP), ("destinations", ADDRESS_GROUP), ("ports", PORT_GROUP))


def long_lists(proposals: DataFrame, min_size: int = DEFAULT_MIN_GROUP) -> DataFrame:
    """Member lists of proposed rules with at least ``min_size`` members."""
    parts = [
        proposals.select(
            "device", "src_zones", "dst_zones", F.lit(dim).alias("dimension"), F.lit(kind).alias("kind"),
            F.col(dim).alias("members"),
        )
        for dim, kind in PROPOSAL_DIMS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.size("members") >= min_size)


def reuse_groups(proposals: DataFrame, groups_by_value: DataFrame, min_size: int = DEFAULT_MIN_GROUP) -> DataFrame:
    """An existing group whose resolved values equal a long list exactly.

    The match is an equi-join on ``(device, kind, sorted values)``; Spark hashes
    whole arrays, so no pairwise comparison is needed.  Several matches: the
    smallest group name.
    """
    lists = long_lists(proposals, min_size)
    g = groups_by_value.groupBy("device", "kind", F.col("values").alias("members")).agg(
        F.min("name").alias("group_name")
    )
    return lists.join(g, ["device", "kind", "members"], "left").select(
        "device", "src_zones", "dst_zones", "dimension", "group_name", "kind", "members"
    )


def free_numbers(needed: DataFrame, taken: DataFrame, keys: list[str]) -> DataFrame:
    """Assign the smallest free numbers from 1 to ranked rows.

    ``needed`` has ``keys`` and ``rank`` (1, 2, ...); ``taken`` has ``keys`` and
    ``n``.  Returns ``needed`` with ``n``: the rank-th number not taken.  The
    candidate range is ``1 .. count + taken``, which always holds enough free
    numbers, so the result is exact.
    """
    t = taken.groupBy(*keys).agg(F.collect_set("n").alias("taken"))
    c = needed.groupBy(*keys).agg(F.max("rank").alias("count"))
    free = c.join(t, keys, "left").select(
        *keys,
        F.array_except(
            F.sequence(F.lit(1), F.col("count") + F.size(F.coalesce("taken", F.array().cast("array<int>")))),
            F.coalesce("taken", F.array().cast("array<int>")),
        ).alias("free"),
    )
    return needed.join(free, keys).withColumn("n", F.element_at("free", F.col("rank"))).drop("free")


def _numbered_names(catalog: DataFrame, marker_prefix: str) -> DataFrame:
    """``device, n`` of names ``{marker_prefix}{n}`` already on the device."""
    rest = F.substring(F.col("name"), len(marker_prefix) + 1, 1 << 20)
    return (
        catalog.where(F.col("name").startswith(marker_prefix) & rest.rlike(r"^[0-9]+$"))
        .select("device", rest.try_cast("int").alias("n"))
        .where(F.col("n").isNotNull())
        .distinct()
    )


def new_groups(reused: DataFrame, catalog: DataFrame, prefix: str) -> DataFrame:
    """New groups for long lists that no existing group matches.

    Equal lists of one device and kind share a group.  Lists are numbered per
    device and kind in text order of their joined elements, taking the
    smallest numbers whose ``{prefix}_NetGroup_{n}`` / ``{prefix}_PortGroup_{n}``
    name is not already used on the device.
    """
    lists = reused.where(F.col("group_name").isNull()).select("device", "kind", "members").distinct()
    w = Window.partitionBy("device", "kind").orderBy(F.array_join("members", ","))
    lists = lists.withColumn("rank", F.row_number().over(w))
    marks = {ADDRESS_GROUP: f"{prefix}_NetGroup_", PORT_GROUP: f"{prefix}_PortGroup_"}
    taken = None
    for kind, mark in marks.items():
        t = _numbered_names(catalog, mark).withColumn("kind", F.lit(kind))
        taken = t if taken is None else taken.unionByName(t)
    out = free_numbers(lists, taken, ["device", "kind"])
    label = F.when(F.col("kind") == ADDRESS_GROUP, F.lit(marks[ADDRESS_GROUP])).otherwise(F.lit(marks[PORT_GROUP]))
    return out.select("device", "kind", "members", F.concat(label, F.col("n").cast("string")).alias("name"))


def owned(kind: Column, name: Column, prefix: str) -> Column:
    """Ownership by naming convention, compared literally and case-sensitively.

    Address objects and groups: the name starts with ``prefix`` and has a
    ``_``-separated token ``NetGroup`` or ``group``.  Port objects and groups:
    the name contains ``prefix``.  ``all`` selects everything.
    """
    if prefix == ALL:
        return F.lit(True)
    tokens = F.split(name, "_")
    addr = (
        name.startswith(prefix)
        & (F.array_contains(tokens, "NetGroup") | F.array_contains(tokens, "group"))
        & ~name.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
    )
    port = name.contains(prefix)
    return F.when(kind.isin(ADDRESS, ADDRESS_GROUP), addr).otherwise(port)


def owned_objects(catalog: DataFrame, prefix: str) -> DataFrame:
    """Catalog objects and groups that belong to an owner prefix."""
    return catalog.where(owned(F.col("kind"), F.col("name"), prefix)).select("object_id", "device", "kind", "name")


def rename_groups(catalog: DataFrame, prefix: str, new_name: str | None = None) -> DataFrame:
    """Rename owned address groups that lack ``{prefix}_NetGroup_``.

    New names are ``{new_name}_NetGroup_{n}`` (``new_name`` defaults to the
    prefix), taking the smallest numbers not already used by a name of that
    form on the device, assigned in group-name order.
    """
    target = new_name or prefix
    groups = owned_objects(catalog, prefix).where(F.col("kind") == ADDRESS_GROUP)
    todo = groups.where(~F.col("name").contains(f"{prefix}_NetGroup_"))
    w = Window.partitionBy("device").orderBy("name", "object_id")
    todo = todo.withColumn("rank", F.row_number().over(w))
    taken = _numbered_names(catalog, f"{target}_NetGroup_")
    out = free_numbers(todo, taken, ["device"])
    return out.select(
        "object_id", "device", F.col("name").alias("old_name"),
        F.concat(F.lit(f"{target}_NetGroup_"), F.col("n").cast("string")).alias("new_name"),
    )


def _names_in_use(flat_rules: DataFrame, members: DataFrame, deletable: DataFrame) -> DataFrame:
    """``device, name`` of all that rules name, that groups which stay hold, and that those in turn hold.

    ``members``: ``device, holder, name``; ``deletable``: ``device, name`` of groups that may go.  Each round
    follows only the names found in the last one, so it ends with the deepest nesting.
    """
    lists = [F.coalesce(c, F.array().cast("array<string>")) for c in ("src_names", "dst_names", "port_names")]
    named = flat_rules.select("device", F.explode(F.concat(*lists)).alias("name"))
    held = members.join(deletable.withColumnRenamed("name", "holder"), ["device", "holder"], "left_anti").select("device", "name")
    used = found = materialize(named.unionByName(held).distinct())
    while not found.isEmpty():
        below = members.join(found.withColumnRenamed("name", "holder"), ["device", "holder"], "left_semi").select("device", "name").distinct()
        found = materialize(below.join(used, ["device", "name"], "left_anti"))
        used = used.unionByName(found)
    return used


def plan_object_deletes(catalog: DataFrame, flat_rules: DataFrame, object_groups: DataFrame, prefix: str,
                        kinds: tuple[str, ...] = (ADDRESS, PORT, ADDRESS_GROUP, PORT_GROUP)) -> DataFrame:
    """Owned objects of ``kinds`` that no rule and no surviving group refers to.

    A reference from a group that this plan deletes does not count, so deleting a
    group can free its members, and unused groups that hold each other all go.
    Groups come first (phase 1), then objects (phase 2).
    """
    cands = owned_objects(catalog, prefix).where(F.col("kind").isin(*kinds))
    is_group = F.col("kind").isin(ADDRESS_GROUP, PORT_GROUP)
    members = materialize(group_edges(object_groups).select("device", F.col("name").alias("holder"), F.col("member").alias("name")).distinct())
    used = _names_in_use(flat_rules, members, cands.where(is_group).select("device", "name").distinct())
    return cands.join(used, ["device", "name"], "left_anti").select(
        "object_id", "device", "kind", "name", F.when(is_group, F.lit(1)).otherwise(F.lit(2)).alias("phase"))


def unresolved_references(flat_rules: DataFrame, object_groups: DataFrame, catalog: DataFrame,
                          zones: DataFrame) -> DataFrame:
    """Rule and group members that name nothing of the right kind.

    A name resolves when it is a same-device object or group of the right
    kind (zones: a security zone name, exact case), ``any``, or an address,
    network or ``X:port`` value.  ``holder`` is the rule position as text or
    ``group:`` plus the group name.
    """
    from zonewarden.operators.resolve import is_literal_value

    dims = (
        ("src", "src_names", (ADDRESS, ADDRESS_GROUP)),
        ("dst", "dst_names", (ADDRESS, ADDRESS_GROUP)),
        ("port", "port_names", (PORT, PORT_GROUP)),
    )
    names = catalog.select("device", "kind", "name").distinct()
    refs = None
    for dim, col, kinds in dims:
        r = flat_rules.select(
            "device", F.col("position").cast("string").alias("holder"), F.lit(dim).alias("dimension"),
            F.explode(col).alias("name"),
        )
        ok = names.where(F.col("kind").isin(*kinds)).select("device", "name").distinct()
        r = r.join(ok, ["device", "name"], "left_anti")
        refs = r if refs is None else refs.unionByName(r)
    zone_names = zones.select(F.col("name")).distinct()
    for dim, col in (("src_zone", "src_zones"), ("dst_zone", "dst_zones")):
        r = flat_rules.select(
            "device", F.col("position").cast("string").alias("holder"), F.lit(dim).alias("dimension"),
            F.explode(col).alias("name"),
        ).join(zone_names, "name", "left_anti")
        refs = refs.unionByName(r)
    g = object_groups.select(
        "device", group_kind(F.col("type")).alias("gkind"), F.col("name").alias("gname"), F.explode("objects").alias("m")
    )
    g = g.select(
        "device",
        F.concat(F.lit("group:"), F.col("gname")).alias("holder"),
        F.lit("member").alias("dimension"),
        F.col("m.name").alias("name"),
        F.when(F.col("gkind") == ADDRESS_GROUP, F.array(F.lit(ADDRESS), F.lit(ADDRESS_GROUP)))
        .otherwise(F.array(F.lit(PORT), F.lit(PORT_GROUP))).alias("kinds"),
    )
    known = names.select("device", "name", F.col("kind"))
    gm = g.join(known, ["device", "name"], "left").groupBy("device", "holder", "dimension", "name").agg(
        F.max(F.array_contains(F.col("kinds"), F.col("kind"))).alias("ok")
    ).where(~F.coalesce(F.col("ok"), F.lit(False))).drop("ok")
    refs = refs.unionByName(gm)
    refs = refs.where((F.col("name") != "any") & ~is_literal_value(F.col("name")))
    return refs.select("device", "holder", "dimension", "name").distinct()
