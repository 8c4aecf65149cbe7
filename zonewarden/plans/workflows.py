"""Workflows: whole plans built from the operators, returned as named tables.

Every workflow is pure: it reads tables and returns DataFrames (a dict of
them when a plan has several parts).  Nothing is applied to a device; a plan
is reviewed, written and pushed by other tools.  All batches of a plan see
the same snapshot of the current policy.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewarden.operators import cleanup, coverage, export, naming, objects, resolve, staging, zones
from zonewarden.sources import events as ev
from zonewarden.sources import requests as req
from zonewarden.sources import services as svc
from zonewarden.session import materialize
from zonewarden.sources.catalog import ADDRESS, PORT

# Name prefix of collapsed rules when all rules of a policy are collapsed.
COLLAPSED = "COLLAPSED"


@dataclass
class Fleet:
    """Exported state of a fleet, as DataFrames.

    ``flat`` is :func:`~zonewarden.sources.rules.flatten_rules` output; the
    others are the catalog, group leaves, routes, zone overrides (raw), the
    security-zone list, and the address objects and reverse-DNS answers as
    exported, which name new host objects.
    """

    catalog: DataFrame
    object_groups: DataFrame
    group_leaves: DataFrame
    flat: DataFrame
    routes: DataFrame
    overrides: DataFrame
    security_zones: DataFrame | None = None
    address_objects: DataFrame | None = None
    ptr_records: DataFrame | None = None
    _resolved: DataFrame | None = field(default=None, repr=False)
    _canonical: DataFrame | None = field(default=None, repr=False)

    def resolved(self) -> DataFrame:
        """Flat rules joined with their resolved values, computed once per fleet."""
        if self._resolved is None:
            res = resolve.resolve_values(self.flat, self.catalog, self.group_leaves)
            self._resolved = materialize(self.flat.join(res, ["device", "position"]))
        return self._resolved

    def canonical(self) -> DataFrame:
        """Canonical member lists of every rule with policy, name and action, computed once."""
        if self._canonical is None:
            r = self.resolved()
            c = resolve.canonicalize_rules(self.flat.select("device", "position", "src_zones", "dst_zones",
                                                            "src_names", "dst_names", "port_names"),
                                           r.select("device", "position", "src", "dst", "ports"))
            meta = r.select("device", "position", "policy", "policy_name", "action")
            self._canonical = materialize(c.join(meta, ["device", "position"]))
        return self._canonical


def _request_frame(accepted: DataFrame, matched: DataFrame | None, strict: bool) -> DataFrame:
    cols = ["row_id", "device", "source", "destination", "protocol", "port", "src_zones", "dst_zones",
            "src_lo", "src_hi", "dst_lo", "dst_hi"]
    df = accepted.select(*cols)
    if strict:
        return df.withColumn("port_key", staging.qualify(F.col("protocol"), F.col("port")))
    names = matched.select("row_id", "port_name")
    return df.join(names, "row_id", "left").withColumn(
        "port_key", F.coalesce("port_name", staging.qualify(F.col("protocol"), F.col("port")))
    ).drop("port_name")


def _rule_frame(resolved: DataFrame, strict: bool) -> DataFrame:
    return resolved.select(
        "device", "position", "src_zones", "dst_zones", "src", "dst",
        F.col("ports" if strict else "port_names").alias("port_keys"),
    )


def checkup(raw_requests: DataFrame, fleet: Fleet, strict: bool = True,
            last_resort: str = zones.DEFAULT_LAST_RESORT) -> dict[str, DataFrame]:
    """Requested flows that the current policy of each device does not cover.

    Returns ``orphans`` (one row per accepted, zone-crossing, uncovered
    request), ``summary`` (per device counts and verdict), ``checked`` and
    ``rejects``.  Nothing is created: a checkup only reads.
    """
    ingested = materialize(req.ingest_requests(raw_requests, keep_parsed=True))
    accepted = req.accepted_requests(ingested)
    ov = zones.override_zones(fleet.overrides, raw_requests)
    zoned = materialize(zones.drop_same_zone(zones.assign_zones(accepted, fleet.routes, ov, last_resort)))
    crossing = zones.trim_shared_zones(zoned.where(~F.col("dropped")))
    matched = None if strict else objects.match_objects(accepted, fleet.catalog)
    requests = _request_frame(crossing, matched, strict)
    checked = materialize(coverage.check_requests(requests, _rule_frame(fleet.resolved(), strict)))
    orphans = crossing.join(checked.where(~F.col("covered")).select("row_id"), "row_id").select(
        "row_id", "device", "source", "destination", "port", "protocol", "src_zones", "dst_zones"
    )
    return {
        "orphans": orphans,
        "summary": coverage.coverage_summary(checked),
        "checked": checked,
        "rejects": ingested.where(F.col("status") == "rejected"),
        "dropped": zoned.where(F.col("dropped")).select("row_id", "device", "src_zones", "dst_zones"),
    }


def _apply_renames(accepted: DataFrame, renames: DataFrame) -> DataFrame:
    r = renames.select("row_id", F.col("service").alias("_new_service"))
    return accepted.join(r, "row_id", "left").withColumn(
        "service", F.coalesce("_new_service", "service")
    ).drop("_new_service")


def _named(rules: DataFrame, proposed: DataFrame, accepted: DataFrame, matched: DataFrame, fleet: Fleet, prefix: str,
           min_size: int) -> dict[str, DataFrame]:
    """``rules`` with object and group names, what has to be created for them, and all that they may refer to.

    Groups are planned for the long lists of all that was ``proposed``, of which ``rules`` are those still to be added.
    """
    groups_by_value = objects.group_values(fleet.object_groups, fleet.catalog, fleet.group_leaves)
    reused = materialize(objects.reuse_groups(proposed, groups_by_value, min_size))
    new_groups = materialize(objects.new_groups(reused, fleet.catalog, prefix))
    new_ports = materialize(objects.new_port_objects(accepted, matched, fleet.catalog))
    hosts = objects.name_hosts(accepted, fleet.address_objects, fleet.ptr_records)
    names = materialize(naming.member_names(accepted, new_ports, hosts, fleet.catalog))
    groups = materialize(naming.list_groups(reused, new_groups, fleet.catalog))
    return {
        "rules": naming.name_members(rules, names, groups, min_size),
        "references": naming.references(names, groups),
        "new_addresses": names.where((F.col("kind") == ADDRESS) & F.col("object_id").isNull()).select(
            "device", "value", "name", "type").join(fleet.catalog.where(F.col("kind") == ADDRESS), ["device", "name"], "left_anti"),
        "new_ports": new_ports, "new_groups": new_groups,
    }


def _covered(crossing: DataFrame, rules: DataFrame, fleet: Fleet) -> dict[str, DataFrame]:
    """Whether current and planned rules together cover each request that crosses zones."""
    planned = rules.select(
        "device", (-F.col("n")).cast("long").alias("position"), "src_zones", "dst_zones",
        F.col("sources").alias("src"), F.col("destinations").alias("dst"), F.col("ports").alias("port_keys"),
    )
    requests = _request_frame(zones.trim_shared_zones(crossing), None, True)
    checked = materialize(coverage.check_requests(requests, _rule_frame(fleet.resolved(), True).unionByName(planned)))
    return {"checked": checked, "summary": coverage.coverage_summary(checked)}


def stage_rules(raw_requests: DataFrame, fleet: Fleet, prefix: str = "PLAN", default_comment: str = "new stuff",
                min_size: int = objects.DEFAULT_MIN_GROUP, action: str = "ALLOW",
                last_resort: str = zones.DEFAULT_LAST_RESORT) -> dict[str, DataFrame]:
    """One deployable rule per zone pair of the requested flows, unless a current rule with ``action`` states it.

    Returns ``rules``, whose members are named by existing or new objects and
    groups; those ``new_addresses``, ``new_ports`` and ``new_groups``; ``rejects``; and ``checked``, whether current
    and staged rules cover each request.
    """
    ingested = materialize(req.ingest_requests(raw_requests, keep_parsed=True))
    accepted = req.accepted_requests(ingested)
    matched = materialize(objects.match_objects(accepted, fleet.catalog))
    ov = zones.override_zones(fleet.overrides, raw_requests)
    zoned = materialize(zones.drop_same_zone(zones.assign_zones(accepted, fleet.routes, ov, last_resort)))
    crossing = zoned.where(~F.col("dropped"))
    flows = staging.distinct_flows(staging.qualify_ports(crossing))
    proposed = materialize(staging.number_rules(staging.aggregate_by_zone(flows, default_comment), prefix))
    kept = materialize(staging.drop_existing_rules(proposed, fleet.canonical(), action))
    out = _named(kept, proposed, accepted, matched, fleet, prefix, min_size)
    return out | _covered(crossing, kept, fleet) | {"rejects": ingested.where(F.col("status") == "rejected")}


def plan_deploy(raw_requests: DataFrame, fleet: Fleet, fixes: DataFrame | None = None, action: str = "ALLOW",
                prefix: str = "AUTO", default_comment: str | None = None,
                last_resort: str = zones.DEFAULT_LAST_RESORT, min_group: int = objects.DEFAULT_MIN_GROUP,
                by_name: bool = False) -> dict[str, DataFrame]:
    """New objects, groups and named rules for requested flows, with checks.

    Steps: validate requests; find service conflicts and rename them from the
    correction list; match addresses and ports to catalog objects and plan new
    ones; assign zones and drop flows within one zone set; merge identical
    flows and aggregate one rule per zone pair (per ``policy_name`` batch too
    with ``by_name``), with requests for any port in a rule of their own, since a
    wildcard port covers no specific one; drop proposals an existing rule with ``action``
    already states; reduce lists holding ``any``; name the rules and their members,
    with one group for each long list; and check that every accepted request is
    covered by the current rules plus the planned ones.
    """
    ingested = materialize(req.ingest_requests(raw_requests, keep_parsed=True))
    accepted = req.accepted_requests(ingested)
    conflicts = svc.service_conflicts(accepted)
    out: dict[str, DataFrame] = {"rejects": ingested.where(F.col("status") == "rejected"), "conflicts": conflicts}
    if fixes is not None:
        renames = svc.repair_service_names(accepted, conflicts, svc.read_service_fixes(fixes), fleet.catalog)
        accepted = materialize(_apply_renames(accepted, renames))
        out["renames"] = renames
    matched = materialize(objects.match_objects(accepted, fleet.catalog))
    ov = zones.override_zones(fleet.overrides, raw_requests)
    zoned = materialize(zones.drop_same_zone(zones.assign_zones(accepted, fleet.routes, ov, last_resort)))
    out["dropped"] = zoned.where(F.col("dropped")).select("row_id", "device", "src_zones", "dst_zones")
    crossing = zoned.where(~F.col("dropped"))
    flows = staging.distinct_flows(staging.qualify_ports(crossing))
    keys = ("device", "policy_name", "src_zones", "dst_zones") if by_name else ("device", "src_zones", "dst_zones")
    flows = flows.withColumn("any_port", F.col("port") == "any")
    proposed = staging.aggregate_by_zone(flows, default_comment, keys=(*keys, "any_port")).drop("any_port")
    kept = staging.absorb_wildcards(staging.drop_existing_rules(proposed, fleet.canonical(), action))
    if by_name:
        batch = F.coalesce("policy_name", F.lit(prefix))
        named = staging.number_rules(kept.withColumn("batch", batch), prefix, by=("device", "batch")).withColumn(
            "name", F.concat_ws("_", "batch", F.col("n").cast("string"))).drop("batch")
    else:
        named = staging.number_rules(kept, prefix)
    named = materialize(named.withColumn("action", F.lit(action.upper())))
    return out | _named(named, named, accepted, matched, fleet, prefix, min_group) | _covered(crossing, named, fleet)


def plan_table(plan: dict[str, DataFrame]) -> DataFrame:
    """A whole deployment plan as one table, a row per ``item``.

    Items to create are ``rule``, ``address``, ``port``, ``address_group`` and
    ``port_group`` (what the last four hold is in ``members``); requests that
    need attention are ``rejected_request``, with a ``reason``, and
    ``uncovered_request``, which neither a current nor a planned rule covers.
    Columns that don't apply to an item are NULL.
    """
    item = lambda name: F.lit(name).alias("item")
    parts = [
        plan["rules"].select(item("rule"), "device", "name", "action", "src_zones", "dst_zones",
                             *[F.col(names).alias(values) for values, (names, _) in naming.NAMED.items()], "comment"),
        plan["new_addresses"].select(item("address"), "device", "name", F.array("value").alias("members")),
        plan["new_ports"].select(item("port"), "device", "name",
                                 F.array(staging.qualify(F.col("protocol"), F.col("port"))).alias("members")),
        plan["new_groups"].select(F.col("kind").alias("item"), "device", "name", "members"),
        plan["rejects"].select(item("rejected_request"), "device", "row_id", "reason"),
        plan["checked"].where(~F.col("covered")).select(item("uncovered_request"), "device", "row_id"),
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def render_payloads(rules: DataFrame, references: DataFrame, security_zones: DataFrame) -> DataFrame:
    """One JSON rule document per planned rule, names resolved to object references.

    Zones, addresses and ports become ``{name, id, type}`` references: zones
    from the zone list, the others from ``references``, where what is still to
    be created has no ``id``.  Wildcard blocks are omitted.  ``logBegin`` is set
    for DENY rules and ``logEnd`` for ALLOW.
    """
    zone_refs = security_zones.select(F.lit("zone").alias("kind"), F.col("name").alias("member"), F.col("zone_id").alias("object_id"),
                                      F.lit("SecurityZone").alias("type"))
    dims = (
        ("sourceZones", "src_zones", "zone"), ("destinationZones", "dst_zones", "zone"),
        ("sourceNetworks", "source_names", ADDRESS), ("destinationNetworks", "destination_names", ADDRESS),
        ("destinationPorts", "port_names", PORT),
    )
    members = reduce(DataFrame.unionByName, (
        rules.select("device", "name", F.lit(block).alias("block"), F.lit(kind).alias("kind"), F.explode(col).alias("member"))
        for block, col, kind in dims)).where(F.col("member") != "any")
    objs = references.withColumnRenamed("name", "member")
    blocks = members.where(F.col("kind") == "zone").join(zone_refs, ["kind", "member"], "left").withColumn(
        "type", F.lit("SecurityZone")).unionByName(members.where(F.col("kind") != "zone").join(objs, ["device", "kind", "member"], "left"))
    blocks = blocks.select("device", "name", "block", F.struct(F.col("member").alias("name"), F.col("object_id").alias("id"), "type").alias("ref"))
    per = blocks.groupBy("device", "name").pivot("block", [d[0] for d in dims]).agg(
        F.array_sort(F.collect_set("ref"))
    )
    j = rules.select("device", "name", "action", "comment").join(per, ["device", "name"], "left")
    act = F.upper(F.col("action"))
    doc = F.struct(
        F.col("name"),
        act.alias("action"),
        F.lit("true").alias("enabled"),
        *[F.when(F.size(F.col(b)) > 0, F.struct(F.col(b).alias("objects"))).alias(b) for b, _, _ in dims],
        F.when(act == "DENY", F.lit("true")).alias("logBegin"),
        F.when(act == "ALLOW", F.lit("true")).alias("logEnd"),
        F.when(F.col("comment").isNotNull(), F.col("comment")).alias("newComments"),
    )
    return j.select("device", "name", F.to_json(doc).alias("payload"))


def plan_collapse(fleet: Fleet, prefix: str, comment: str | None = None) -> dict[str, DataFrame]:
    """Rules to delete and to add when collapsing each policy's selected rules.

    Selected rules are those whose name starts with ``prefix``.  A policy
    changes only when collapsing gives fewer rules and every selected rule is
    still wholly covered by a collapsed one; otherwise it keeps its rules.
    Coverage here proves nothing was lost; collapsed rules may admit more.
    """
    sel = cleanup.filter_rules_by_name(fleet.canonical(), prefix, "prefix")
    collapsed = materialize(cleanup.collapse_rules(sel, comment))
    gain = cleanup.collapse_gain(sel, collapsed)
    numbered = staging.number_rules(collapsed, prefix or COLLAPSED, by=("device", "policy")).withColumn(
        "position", (-F.col("n")).cast("long")
    )
    checked = materialize(coverage.check_rules(
        sel.select("device", "policy", "position", "src_zones", "dst_zones", "src", "dst", "ports"),
        numbered.select("device", "policy", "position", "src_zones", "dst_zones", "src", "dst", "ports"),
        keys=("device", "policy"),
    ))
    lost = checked.groupBy("device", "policy").agg(F.count_if(~F.col("covered")).alias("lost"))
    status = gain.join(lost, ["device", "policy"], "left").withColumn(
        "apply", F.col("worthwhile") & (F.coalesce("lost", F.lit(0)) == 0)
    )
    go = status.where("apply").select("device", "policy")
    no_reason = F.lit(None).cast("string").alias("reason")
    deletes = sel.join(go, ["device", "policy"], "left_semi").select(
        "device", "policy", F.lit("delete").alias("op"), "position", F.col("policy_name").alias("name"),
        "action", "src_zones", "dst_zones", "src", "dst", "ports", F.lit(None).cast("string").alias("comment"),
        no_reason,
    )
    adds = numbered.join(go, ["device", "policy"], "left_semi").select(
        "device", "policy", F.lit("add").alias("op"), F.lit(None).cast("long").alias("position"), "name",
        "action", "src_zones", "dst_zones", "src", "dst", "ports", "comment", no_reason,
    )
    # Policies left as they are get one row saying why, so an empty plan is never ambiguous.
    none_arr = F.lit(None).cast("array<string>")
    keeps = status.where(~F.col("apply")).select(
        "device", "policy", F.lit("keep").alias("op"), F.lit(None).cast("long").alias("position"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("action"),
        none_arr.alias("src_zones"), none_arr.alias("dst_zones"), none_arr.alias("src"), none_arr.alias("dst"),
        none_arr.alias("ports"), F.lit(None).cast("string").alias("comment"),
        F.when(~F.col("worthwhile"), F.lit("no_gain"))
        .otherwise(F.concat(F.lit("coverage_lost:"), F.col("lost").cast("string"))).alias("reason"),
    )
    return {"plan": deletes.unionByName(adds).unionByName(keeps), "status": status, "checked": checked}


def export_policy(fleet: Fleet, name_prefix: str = "", zone_filter: list[str] | None = None,
                  nets: list[str] | None = None, side: str | None = None) -> DataFrame:
    """Each device's resolved policy as one row per flow, with port object names.

    Rules are filtered by name prefix and zones, and their lists by the boundary of
    ``nets`` when given, before expansion.  Ports get their
    names before the addresses are expanded, so no join meets the flows.
    """
    rules = fleet.resolved()
    if nets:
        rules = export.crossing_rules(rules, nets, side)
    rules = cleanup.filter_rules_by_name(rules, name_prefix, "prefix")
    if zone_filter:
        rules = cleanup.filter_rules_by_zone(rules, zone_filter)
    by_port = export.explode_ports(rules.withColumnRenamed("policy_name", "name"))
    names = objects.name_ports(by_port, fleet.catalog).withColumnRenamed("name", "port_name")
    flows = export.explode_addresses(by_port.join(names, ["device", "port"], "left"))
    return flows.select(
        "device", "position", "name", "action", "src", "dst", "port", "protocol", "lo", "hi", "port_name"
    )


def requests_from_events(typed_events: DataFrame, rule_name: str, comment: str | None) -> DataFrame:
    """Event-derived request rows in the request-sheet layout (``row_id`` = ``event_id``)."""
    r = ev.events_to_requests(typed_events, rule_name, comment)
    return r.select(
        F.col("event_id").alias("row_id"), "device", "source", "destination", "service", "port_range_low",
        "port_range_high", "protocol", "comments", F.lit(None).cast("string").alias("policy_name"),
    )


def plan_rule_deletes(flat: DataFrame, typed_hits: DataFrame | None, selector: str, cutoff=None) -> DataFrame:
    """Rules to delete, chosen by ``contains:TEXT``, ``names:[a,b]``, ``zero_hits`` or ``all``.

    With ``cutoff``, only rules whose latest comment is older are kept.
    """
    if selector == "all":
        cand = flat
    elif selector == "zero_hits":
        cand = cleanup.zero_hit_rules(flat, typed_hits)
    elif selector.startswith("contains:"):
        cand = cleanup.filter_rules_by_name(flat, selector[len("contains:"):], "contains")
    elif selector.startswith("names:"):
        body = selector[len("names:"):].strip().strip("[]")
        names = [n.strip().strip("'\"") for n in body.split(",") if n.strip()]
        cand = flat.where(F.col("policy_name").isin(names))
    else:
        raise ValueError(f"unknown selector {selector!r}")
    if cutoff is not None:
        ok = cleanup.rules_by_comment_age(flat, cutoff).where("deletable").select("device", "position")
        cand = cand.join(ok, ["device", "position"], "left_semi")
    return cand.select("device", "policy", "position", "policy_name")


def plan_merge(fleet: Fleet, policy_a: DataFrame, policy_b: DataFrame, action: str = "ALLOW",
               comment: str | None = None) -> dict[str, DataFrame]:
    """One deduplicated, uniquely named rule set from two flattened policies.

    Rules are canonicalised and fingerprinted, the first rule per fingerprint
    is kept (``a`` before ``b``), repeated names get the smallest free ``_n`` suffixes
    in merged order (``a``'s positions, then ``b``'s shifted past them),
    and every rule of either policy with ``action`` is checked to be wholly
    covered by the merged set.
    """
    def canon(flat: DataFrame) -> DataFrame:
        res = resolve.resolve_values(flat, fleet.catalog, fleet.group_leaves)
        c = resolve.canonicalize_rules(flat, res)
        c = c.join(flat.select("device", "position", "policy", "policy_name", "action"), ["device", "position"])
        return c.join(cleanup.fingerprint_rules(c), ["device", "position"])

    # Each canonical policy feeds the union, the coverage check and the
    # carried-over test; computing it once keeps the plan small.
    a, b = materialize(canon(policy_a)), materialize(canon(policy_b))
    merged = cleanup.union_policies(a, b, action, comment)
    # Merged order: a's rules, then b's, each by position.  b's positions are
    # shifted past a's largest one (a per-device maximum, one small row per
    # device), so no task has to sort a whole device's merged policy.
    top_a = a.groupBy("device").agg(F.max("position").alias("_top_a"))
    merged = merged.join(top_a, "device", "left").withColumn(
        "merged_position",
        F.when(F.col("origin") == "a", F.col("position"))
        .otherwise(F.coalesce(F.col("_top_a"), F.lit(0)) + F.col("position")).cast("long"),
    ).drop("_top_a")
    names = cleanup.unique_names(merged.select(
        "device", F.col("merged_position").alias("position"), F.col("name").alias("policy_name")))
    merged = materialize(merged.join(
        names.select("device", F.col("position").alias("merged_position"), "new_name"), ["device", "merged_position"]
    ))
    old = a.unionByName(b).where(F.upper(F.col("action")) == action.upper()).withColumn(
        "position", F.concat_ws(":", F.col("policy"), F.col("position").cast("string"))
    )
    checked = coverage.check_rules(
        old.select("device", "position", "src_zones", "dst_zones", "src", "dst", "ports"),
        merged.select("device", F.col("merged_position").alias("position"), "src_zones", "dst_zones", "src", "dst",
                      "ports"),
    )
    # A rule carried over unchanged (same fingerprint as a merged rule) is
    # covered by that rule even when containment cannot be shown, e.g. when
    # one of its lists resolves to nothing.
    fps = a.withColumn("origin", F.lit("a")).unionByName(b.withColumn("origin", F.lit("b")))
    kept_fps = merged.select("device", "origin", "position").join(
        fps.select("device", "origin", "position", "fingerprint"), ["device", "origin", "position"]
    ).select("device", "fingerprint").distinct()
    carried = old.join(kept_fps, ["device", "fingerprint"], "left_semi").select(
        "device", "position", F.lit(True).alias("_carried")
    )
    checked = checked.join(carried, ["device", "position"], "left").withColumn(
        "covered", F.col("covered") | F.coalesce("_carried", F.lit(False))
    ).drop("_carried")
    verdict = checked.groupBy("device").agg(F.bool_and("covered").alias("verified"))
    rules = merged.join(verdict, "device", "left").select(
        "device", F.col("merged_position").alias("position"), "origin", F.col("new_name").alias("name"), "src_zones", "dst_zones", "src", "dst",
        "ports", "comment", F.coalesce("verified", F.lit(True)).alias("verified"),
    )
    return {"rules": rules, "checked": checked}
