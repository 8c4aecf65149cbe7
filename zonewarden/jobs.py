"""Ready-made jobs: each reads a folder of exported tables and returns one result.

Every job takes ``(spark, tables_dir)`` plus keyword parameters, reads the
Parquet tables it needs from ``tables_dir`` and returns a lazy DataFrame; the
caller decides whether to collect, write or stream it.  The operators they
compose live in :mod:`zonewarden.sources`, :mod:`zonewarden.operators` and
:mod:`zonewarden.plans`.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewarden.operators import changes, cleanup, demand, export, merging, objects, resolve, review, shadowing, staging, traffic, zones
from zonewarden.plans import workflows as wf
from zonewarden.session import checkpoint_root, join_path, materialize
from zonewarden.sources import catalog as cat
from zonewarden.sources import event_files
from zonewarden.sources import events as ev
from zonewarden.sources import reports as rep
from zonewarden.sources import requests as req
from zonewarden.sources import rules as rl
from zonewarden.sources import services as svc
from zonewarden.streaming import events as stream
from zonewarden.sources.routes import routes_from_dumps as _routes_from_dumps
from zonewarden.sources.tables import read_table

DEFAULT_LAST_RESORT = zones.DEFAULT_LAST_RESORT
# Name prefix of rules planned by deployment jobs.
DEFAULT_RULE_PREFIX = "AUTO"
# Owner prefix used by the cleanup jobs' defaults.
DEFAULT_OWNER = "SEC"
# Comment cut-off used by the age-based deletion defaults.
DEFAULT_CUTOFF = "2023-04-12"
# Rule whose logged traffic the event-driven jobs turn into requests by default.
DEFAULT_EVENT_RULE = "Default-Egress-Allow"
DEFAULT_EVENT_COMMENT = "from connection events"
# Private address ranges that the alias ``any`` stands for in the alias job.
PRIVATE_RANGES = ["10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16"]


def _work_dir(spark: SparkSession, kind: str, d: str) -> str:
    """Stable folder under the shared checkpoint root for outputs derived from ``d``."""
    tag = hashlib.sha1(d.rstrip("/").encode()).hexdigest()[:12]
    return join_path(checkpoint_root(spark), "zonewarden", kind, tag)


def _report_dir(spark: SparkSession, d: str, job: str, out: str | None) -> str:
    """Folder for what ``job`` writes: ``out``, or a new one under the shared checkpoint root."""
    return out or join_path(_work_dir(spark, job, d), uuid.uuid4().hex)


def _saved(df: DataFrame, *path: str) -> DataFrame:
    """``df`` written as Parquet to a new folder and read back, so that it is computed once."""
    df.write.parquet(join_path(*path))
    return df.sparkSession.read.schema(df.schema).parquet(join_path(*path))


# ---------------------------------------------------------------- requests

def _raw_requests(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "flow_requests")


def ingest_requests(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Every request row with its cleaned fields, status and reject reason.

    Writes ``requests`` (Parquet, accepted and rejected rows in folders of their
    own, by ``status``) and the CSV report ``rejected_protocols`` to ``out``.
    """
    folder = _report_dir(spark, d, "ingest_requests", out)
    rows = req.ingest_requests(_raw_requests(spark, d))
    rows.write.partitionBy("status").parquet(join_path(folder, "requests"))
    rep.write_report(req.rejected_protocols(_raw_requests(spark, d)), join_path(folder, "rejected_protocols"))
    return spark.read.schema(rows.schema).parquet(join_path(folder, "requests")).select(*rows.columns)


def accepted(spark: SparkSession, d: str) -> DataFrame:
    """Accepted requests with their parsed address and port columns.

    Parsed once and written to the checkpoint folder: zone lookups, object
    matching and staging each read the parsed rows again, and re-parsing would
    repeat the costliest narrow step for every reader.
    """
    return materialize(req.accepted_requests(req.ingest_requests(_raw_requests(spark, d), keep_parsed=True)))


def _accepted_once(spark: SparkSession, d: str) -> DataFrame:
    """Accepted requests for a single later step, which needs no stored copy."""
    return req.accepted_requests(req.ingest_requests(_raw_requests(spark, d), keep_parsed=True))


def clean_requests(spark: SparkSession, d: str) -> DataFrame:
    """Request rows with a source, text cells canonicalised."""
    return req.clean_requests(_raw_requests(spark, d))


def normalize_addresses(spark: SparkSession, d: str) -> DataFrame:
    """Canonical source and destination per request row and side."""
    return req.normalize_addresses(_raw_requests(spark, d))


def normalize_ports(spark: SparkSession, d: str) -> DataFrame:
    """One port value per request row from its two bounds."""
    return req.normalize_ports(_raw_requests(spark, d))


def split_protocols(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Supported or rejected protocol per cleaned request row; the rejected ones go to a CSV report in ``out``."""
    rows = req.split_protocols(req.clean_requests(_raw_requests(spark, d)))
    rep.write_report(rows.where("not accepted"), join_path(_report_dir(spark, d, "split_protocols", out), "rejected"))
    return rows


def qualify_ports(spark: SparkSession, d: str) -> DataFrame:
    """``PROTOCOL:port`` per accepted request."""
    return staging.qualify_ports(_accepted_once(spark, d)).select("row_id", F.col("port").alias("qualified"))


def tag_changes(spark: SparkSession, d: str) -> DataFrame:
    """``is_add`` per accepted request: 1 when the comment is exactly ``add``."""
    return req.tag_changes(_accepted_once(spark, d))


# ---------------------------------------------------------------- routes and zones

def routes(spark: SparkSession, d: str) -> DataFrame:
    """IPv4 routes and zones of every device from saved command output."""
    return _routes_from_dumps(read_table(spark, d, "cli_lines"))


def rank_routes(spark: SparkSession, d: str) -> DataFrame:
    """Routes numbered so that the first match is the most specific."""
    return zones.rank_routes(routes(spark, d))


def host_zones(spark: SparkSession, d: str, last_resort: str = DEFAULT_LAST_RESORT) -> DataFrame:
    """Longest-prefix zone of every requested IPv4 host (and ``any``)."""
    hosts = zones.requested_addresses(accepted(spark, d), ("host", "any"))
    return zones.host_zones(hosts, routes(spark, d), last_resort)


def subnet_zones(spark: SparkSession, d: str, last_resort: str = DEFAULT_LAST_RESORT) -> DataFrame:
    """Zones of all routes overlapping every requested IPv4 subnet."""
    nets = zones.requested_addresses(accepted(spark, d), ("net",))
    return zones.subnet_zones(nets, routes(spark, d), last_resort)


def override_zones(spark: SparkSession, d: str) -> DataFrame:
    """Hand-supplied zones per request row and side."""
    return zones.override_zones(read_table(spark, d, "zone_overrides"), _raw_requests(spark, d))


def zoned(spark: SparkSession, d: str, last_resort: str = DEFAULT_LAST_RESORT) -> DataFrame:
    """Accepted requests with source and destination zone sets."""
    ok = accepted(spark, d)
    ov = zones.override_zones(read_table(spark, d, "zone_overrides"), _raw_requests(spark, d))
    return zones.assign_zones(ok, routes(spark, d), ov, last_resort)


def assign_zones(spark: SparkSession, d: str, last_resort: str = DEFAULT_LAST_RESORT) -> DataFrame:
    """Zone sets per accepted request, with the cleaned request fields."""
    return zoned(spark, d, last_resort).select(
        "row_id", "device", "source", "destination", "port", "protocol", "service",
        "comments", "policy_name", "src_zones", "dst_zones",
    )


def drop_same_zone(spark: SparkSession, d: str, last_resort: str = DEFAULT_LAST_RESORT,
                   out: str | None = None) -> DataFrame:
    """Which accepted requests stay within one zone set and are dropped.

    Writes the CSV reports ``dropped`` (those requests) and ``dropped_counts``
    (their number per device) to ``out``.
    """
    folder = _report_dir(spark, d, "drop_same_zone", out)
    rows = materialize(zones.drop_same_zone(zoned(spark, d, last_resort)).select(
        "row_id", "device", "src_zones", "dst_zones", "dropped"))
    rep.write_report(rows.where("dropped"), join_path(folder, "dropped"))
    rep.write_report(rows.groupBy("device").agg(F.count_if("dropped").alias("n_dropped")),
                     join_path(folder, "dropped_counts"))
    return rows.drop("device")


def crossing(spark: SparkSession, d: str, last_resort: str = DEFAULT_LAST_RESORT) -> DataFrame:
    """Zoned accepted requests that cross zones (not dropped)."""
    return zones.drop_same_zone(zoned(spark, d, last_resort)).where(~F.col("dropped")).drop("dropped")


def trim_shared_zones(spark: SparkSession, d: str, last_resort: str = DEFAULT_LAST_RESORT) -> DataFrame:
    """Zone sets of crossing requests with shared zones removed from the larger."""
    return zones.trim_shared_zones(crossing(spark, d, last_resort)).select("row_id", "src_zones", "dst_zones")


# ---------------------------------------------------------------- proposals

def distinct_flows(spark: SparkSession, d: str, last_resort: str = DEFAULT_LAST_RESORT) -> DataFrame:
    """Identical staged flows merged, keeping the first request of each."""
    staged = staging.qualify_ports(crossing(spark, d, last_resort))
    return staging.distinct_flows(staged)


def aggregate_by_zone(spark: SparkSession, d: str, default_comment: str | None = None,
                      last_resort: str = DEFAULT_LAST_RESORT) -> DataFrame:
    """One proposed rule per device and zone pair."""
    return staging.aggregate_by_zone(distinct_flows(spark, d, last_resort), default_comment)


def number_rules(spark: SparkSession, d: str, prefix: str = DEFAULT_RULE_PREFIX) -> DataFrame:
    """Proposed rules named ``{prefix}_{n}`` per device."""
    return staging.number_rules(aggregate_by_zone(spark, d), prefix).select(
        "device", "src_zones", "dst_zones", "n", "name"
    )


def absorb_wildcards(spark: SparkSession, d: str) -> DataFrame:
    """Proposed rules with lists holding ``any`` reduced to ``[any]``."""
    return staging.absorb_wildcards(aggregate_by_zone(spark, d)).select(
        "device", "src_zones", "dst_zones", "sources", "destinations", "ports", "widened"
    )


# ---------------------------------------------------------------- catalog and rules

def load_catalog(spark: SparkSession, d: str) -> DataFrame:
    """Address objects, port objects and groups of every device in one table."""
    return cat.load_catalog(
        read_table(spark, d, "address_objects"),
        read_table(spark, d, "port_objects"),
        read_table(spark, d, "object_groups"),
    )


def flatten_rules(spark: SparkSession, d: str) -> DataFrame:
    """Exported rules as flat rows with member-name arrays."""
    return rl.flatten_rules(read_table(spark, d, "access_rules"))


def expand_groups(spark: SparkSession, d: str) -> DataFrame:
    """Every group with the leaves of its full closure."""
    return resolve.expand_groups(read_table(spark, d, "object_groups"))


def _group_leaves(spark: SparkSession, d: str) -> DataFrame:
    return resolve.group_leaf_table(resolve.expand_groups(read_table(spark, d, "object_groups")))


def resolve_values(spark: SparkSession, d: str) -> DataFrame:
    """Each rule's names resolved to sorted address and qualified port values."""
    return resolve.resolve_values(flatten_rules(spark, d), load_catalog(spark, d), _group_leaves(spark, d))


def resolve_strict_ports(spark: SparkSession, d: str) -> DataFrame:
    """Each rule's qualified port values from literals, objects and groups."""
    return resolve.resolve_strict_ports(
        read_table(spark, d, "access_rules"), load_catalog(spark, d), _group_leaves(spark, d)
    )


def canonicalize_rules(spark: SparkSession, d: str) -> DataFrame:
    """Every rule's eight member lists in canonical sorted form."""
    flat = flatten_rules(spark, d)
    res = resolve.resolve_values(flat, load_catalog(spark, d), _group_leaves(spark, d))
    return resolve.canonicalize_rules(flat, res)


# ---------------------------------------------------------------- rule analysis

def fleet_from_frames(access_rules: DataFrame, address_objects: DataFrame, port_objects: DataFrame,
                      object_groups: DataFrame, cli_lines: DataFrame, zone_overrides: DataFrame,
                      security_zones: DataFrame | None = None, ptr_records: DataFrame | None = None) -> wf.Fleet:
    """A fleet bundle from exported frames, however they were read (tables, JSON, CSV)."""
    return wf.Fleet(
        catalog=cat.load_catalog(address_objects, port_objects, object_groups),
        object_groups=object_groups,
        group_leaves=resolve.group_leaf_table(resolve.expand_groups(object_groups)),
        flat=rl.flatten_rules(access_rules),
        routes=_routes_from_dumps(cli_lines),
        overrides=zone_overrides,
        security_zones=security_zones,
        address_objects=address_objects,
        ptr_records=ptr_records,
    )


def fleet(spark: SparkSession, d: str) -> wf.Fleet:
    """All exported state of the fleet in ``d`` as one bundle."""
    return fleet_from_frames(*[read_table(spark, d, t) for t in (
        "access_rules", "address_objects", "port_objects", "object_groups", "cli_lines", "zone_overrides",
        "security_zones", "ptr_records",
    )])


def unresolved_references(spark: SparkSession, d: str) -> DataFrame:
    """Rule and group members that name nothing in the catalog."""
    return objects.unresolved_references(
        flatten_rules(spark, d), read_table(spark, d, "object_groups"), load_catalog(spark, d),
        read_table(spark, d, "security_zones"),
    )


def filter_rules_by_name(spark: SparkSession, d: str, text: str = "DC", mode: str = "prefix") -> DataFrame:
    """Rules whose name starts with (or contains) ``text``."""
    return cleanup.filter_rules_by_name(flatten_rules(spark, d), text, mode).select("device", "position", "policy_name")


def filter_rules_by_zone(spark: SparkSession, d: str, zone_list: tuple[str, ...] = ("outside",)) -> DataFrame:
    """Rules naming one of ``zone_list`` (or ``any``) on either side."""
    return cleanup.filter_rules_by_zone(flatten_rules(spark, d), list(zone_list)).select(
        "device", "position", "src_zones", "dst_zones"
    )


def explode_rules(spark: SparkSession, d: str) -> DataFrame:
    """Every rule as one row per source, destination and port."""
    r = fleet(spark, d).resolved().withColumnRenamed("policy_name", "name")
    return export.explode_rules(r)


def filter_flows_by_network(spark: SparkSession, d: str, nets: tuple[str, ...] = ("10.0.0.0/8",),
                            side: str | None = None) -> DataFrame:
    """Exported flows crossing the boundary of ``nets``."""
    rules = fleet(spark, d).resolved().withColumnRenamed("policy_name", "name")
    return export.explode_rules(export.crossing_rules(rules, list(nets), side)).select("device", "position", "src", "dst", "port")


def name_ports(spark: SparkSession, d: str) -> DataFrame:
    """Port object name per exported port value."""
    rules = fleet(spark, d).resolved().withColumnRenamed("policy_name", "name")
    return objects.name_ports(export.explode_ports(rules), load_catalog(spark, d))


def export_policy(spark: SparkSession, d: str, name_prefix: str = "", zone_list: tuple[str, ...] = (),
                  nets: tuple[str, ...] = (), side: str | None = None, out: str | None = None) -> DataFrame:
    """Each device's policy as one row per flow with port names (no filter by default).

    The flows are written once, as the CSV report ``flows`` in ``out``, and read back from it.  A rule gives as many flows
    as the product of its lists, so the report is packed with gzip.
    """
    flows = wf.export_policy(fleet(spark, d), name_prefix, list(zone_list), list(nets), side)
    path = rep.write_report(flows, join_path(_report_dir(spark, d, "export_policy", out), "flows"), "gzip")
    read = rep.read_report(spark, path, flows.columns)
    return read.select(*[F.col(f.name).cast(f.dataType) for f in flows.schema.fields])


def check_requests(spark: SparkSession, d: str, strict: bool = True, out: str | None = None) -> DataFrame:
    """Whether some current rule covers each accepted, zone-crossing request; ``orphans`` go to a CSV report in ``out``."""
    found = wf.checkup(_raw_requests(spark, d), fleet(spark, d), strict)
    rep.write_report(found["orphans"], join_path(_report_dir(spark, d, "check_requests", out), "orphans"))
    return found["checked"]


def coverage_summary(spark: SparkSession, d: str, strict: bool = True) -> DataFrame:
    """Covered and orphaned requests per device, with a verdict."""
    return wf.checkup(_raw_requests(spark, d), fleet(spark, d), strict)["summary"]


def checkup(spark: SparkSession, d: str, strict: bool = True, last_resort: str = DEFAULT_LAST_RESORT,
            out: str | None = None) -> DataFrame:
    """Accepted, zone-crossing requests that no current rule covers.

    Writes the CSV reports ``orphans``, ``summary`` (per device) and ``rejects`` to ``out``.
    """
    found = wf.checkup(_raw_requests(spark, d), fleet(spark, d), strict, last_resort)
    folder = _report_dir(spark, d, "checkup", out)
    for name in ("orphans", "summary", "rejects"):
        rep.write_report(found[name], join_path(folder, name))
    return found["orphans"]


def _canonical_with_meta(f: wf.Fleet) -> DataFrame:
    return f.canonical()


def collapse_rules(spark: SparkSession, d: str, prefix: str = "", comment: str | None = None) -> DataFrame:
    """Each policy's selected rules merged per zone pair, action and wildcard use."""
    sel = cleanup.filter_rules_by_name(_canonical_with_meta(fleet(spark, d)), prefix, "prefix")
    return cleanup.collapse_rules(sel, comment)


def collapse_gain(spark: SparkSession, d: str, prefix: str = "") -> DataFrame:
    """Rule counts before and after collapse per policy."""
    sel = cleanup.filter_rules_by_name(_canonical_with_meta(fleet(spark, d)), prefix, "prefix")
    return cleanup.collapse_gain(sel, cleanup.collapse_rules(sel))


def check_rules(spark: SparkSession, d: str, prefix: str = "") -> DataFrame:
    """Whether every rule is wholly covered by a rule of its policy's collapsed set."""
    return wf.plan_collapse(fleet(spark, d), prefix or "", None)["checked"]


def plan_collapse(spark: SparkSession, d: str, prefix: str = "", comment: str | None = "collapsed") -> DataFrame:
    """Rules to delete and add per policy when collapsing is worthwhile and loses nothing."""
    return wf.plan_collapse(fleet(spark, d), prefix, comment)["plan"]


def _canonical_policies(spark: SparkSession, d: str, *tables: str) -> list[DataFrame]:
    """Rules of each exported policy table with canonical lists, name, action and state."""
    catalog, leaves = load_catalog(spark, d), materialize(_group_leaves(spark, d))
    found = []
    for table in tables:
        flat = rl.flatten_rules(read_table(spark, d, table))
        lists = resolve.canonicalize_rules(flat, resolve.resolve_values(flat, catalog, leaves))
        meta = flat.select("device", "position", "policy_name", "action", "enabled")
        found.append(lists.join(meta, ["device", "position"]))
    return found


def policy_changes(spark: SparkSession, d: str) -> DataFrame:
    """Rules that the planned policy of each device adds, removes, changes or keeps, for review before deployment."""
    return changes.policy_changes(*_canonical_policies(spark, d, "access_rules", "candidate_rules"))


def shadowed_rules(spark: SparkSession, d: str) -> DataFrame:
    """Rules that never take effect because one earlier rule handles all their traffic."""
    return shadowing.shadowed_rules(materialize(_canonical_policies(spark, d, "access_rules")[0]))


def export_rules(spark: SparkSession, d: str, name_prefix: str = "", zone_list: tuple[str, ...] = (), out: str | None = None) -> DataFrame:
    """Each device's policy unexpanded, one row per rule: member names as exported, next to the values they stand for.

    Written as the CSV report ``rules`` to ``out``; by default every rule is exported.
    """
    rules = cleanup.filter_rules_by_name(_canonical_policies(spark, d, "access_rules")[0], name_prefix, "prefix")
    if zone_list:
        rules = cleanup.filter_rules_by_zone(rules, list(zone_list))
    policies = read_table(spark, d, "access_rules").select("device", "position", "policy")
    found = materialize(rules.join(policies, ["device", "position"]).select(
        "device", "policy", "position", F.col("policy_name").alias("name"), F.upper("action").alias("action"), "enabled",
        "src_zones", "dst_zones", "src_names", "dst_names", "port_names", "src", "dst", "ports"))
    rep.write_report(found, join_path(_report_dir(spark, d, "export_rules", out), "rules"))
    return found


def member_usage(spark: SparkSession, d: str) -> DataFrame:
    """How many logged events each address and port of each rule admitted, so that rules can be narrowed."""
    return traffic.member_usage(_typed_events(spark, d), materialize(_canonical_policies(spark, d, "access_rules")[0]))


def replay_events(spark: SparkSession, d: str, last_resort: str = DEFAULT_LAST_RESORT) -> DataFrame:
    """The rules that decide each logged event in the current and in the planned policy, and whether the outcome changes."""
    policies = _canonical_policies(spark, d, "access_rules", "candidate_rules")
    return traffic.replay_events(_typed_events(spark, d), materialize(routes(spark, d)), *policies, last_resort)


def request_traffic(spark: SparkSession, d: str) -> DataFrame:
    """Whether logged traffic uses each accepted request, and whether it is still blocked."""
    return demand.request_traffic(accepted(spark, d), _typed_events(spark, d))


def rule_breadth(spark: SparkSession, d: str) -> DataFrame:
    """Allowing rules of each device ranked by how many addresses and ports they open."""
    return review.rule_breadth(_canonical_policies(spark, d, "access_rules")[0])


def misrouted_members(spark: SparkSession, d: str, last_resort: str = DEFAULT_LAST_RESORT) -> DataFrame:
    """Rule addresses that routing places in zones that their rule doesn't name."""
    return review.misrouted_members(_canonical_policies(spark, d, "access_rules")[0], routes(spark, d), last_resort)


def plan_object_merge(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Duplicate catalog objects to remove, and what replaces them; each member to rewrite goes to the CSV report ``rewrites`` in ``out``."""
    found = merging.plan_object_merge(*[read_table(spark, d, t) for t in ("address_objects", "port_objects", "object_groups", "access_rules")])
    rep.write_report(found["rewrites"], join_path(_report_dir(spark, d, "plan_object_merge", out), "rewrites"))
    return found["plan"]


def fingerprint_rules(spark: SparkSession, d: str) -> DataFrame:
    """Content fingerprint of every rule."""
    return cleanup.fingerprint_rules(_canonical_with_meta(fleet(spark, d)))


def suffix_duplicate_names(spark: SparkSession, d: str) -> DataFrame:
    """Unique rule names per policy."""
    return cleanup.suffix_duplicate_names(flatten_rules(spark, d))


def rules_by_comment_age(spark: SparkSession, d: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Rules whose latest comment predates ``cutoff``."""
    return cleanup.rules_by_comment_age(flatten_rules(spark, d), cutoff)


def read_hit_counts(spark: SparkSession, d: str) -> DataFrame:
    """Typed hit-count report."""
    return cleanup.read_hit_counts(read_table(spark, d, "hit_counts"))


def zero_hit_rules(spark: SparkSession, d: str) -> DataFrame:
    """Rules the hit-count report shows were never hit."""
    return cleanup.zero_hit_rules(flatten_rules(spark, d), read_hit_counts(spark, d)).select(
        "device", "position", "policy_name"
    )


# Cut-off of the stale-rule job's default: a month before the end of
# the logged period.
DEFAULT_STALE_CUTOFF = "2026-12-01"


def stale_rules(spark: SparkSession, d: str, cutoff: str = DEFAULT_STALE_CUTOFF) -> DataFrame:
    """Rules with neither logged events nor live report hits since ``cutoff``."""
    flat = flatten_rules(spark, d)
    return cleanup.stale_rules(flat, ev.event_rule_usage(flat, _typed_events(spark, d)),
                               read_hit_counts(spark, d), cutoff)


def plan_rule_deletes(spark: SparkSession, d: str, selector: str = "zero_hits", cutoff: str | None = None,
                      out: str | None = None) -> DataFrame:
    """Rules to delete by selector, optionally only those older than ``cutoff``; written to ``out`` as ``deletes``."""
    plan = wf.plan_rule_deletes(flatten_rules(spark, d), read_hit_counts(spark, d), selector, cutoff)
    return _saved(plan, _report_dir(spark, d, "plan_rule_deletes", out), "deletes")


def owned_objects(spark: SparkSession, d: str, prefix: str = DEFAULT_OWNER) -> DataFrame:
    """Catalog objects and groups owned by ``prefix``."""
    return objects.owned_objects(load_catalog(spark, d), prefix)


def rename_groups(spark: SparkSession, d: str, prefix: str = DEFAULT_OWNER, new_name: str | None = None) -> DataFrame:
    """Owned address groups renamed to the standard marker with free numbers."""
    return objects.rename_groups(load_catalog(spark, d), prefix, new_name)


def plan_object_deletes(spark: SparkSession, d: str, prefix: str = DEFAULT_OWNER) -> DataFrame:
    """Owned objects that nothing refers to, groups first."""
    return objects.plan_object_deletes(
        load_catalog(spark, d), flatten_rules(spark, d), read_table(spark, d, "object_groups"), prefix
    )


# ---------------------------------------------------------------- deployment

def match_objects(spark: SparkSession, d: str) -> DataFrame:
    """Existing object names for accepted requests' addresses and ports."""
    return objects.match_objects(accepted(spark, d), load_catalog(spark, d))


def new_address_objects(spark: SparkSession, d: str) -> DataFrame:
    """Address objects to create for requested values."""
    ok, c = accepted(spark, d), load_catalog(spark, d)
    return objects.new_address_objects(ok, objects.match_objects(ok, c), c)


def new_port_objects(spark: SparkSession, d: str) -> DataFrame:
    """Port objects to create for requested ports."""
    ok, c = accepted(spark, d), load_catalog(spark, d)
    return objects.new_port_objects(ok, objects.match_objects(ok, c), c)


def name_hosts(spark: SparkSession, d: str, suffix_regex: str = r"\..*$") -> DataFrame:
    """Hostname-based names for host objects, with renames of existing ones."""
    return objects.name_hosts(
        accepted(spark, d), read_table(spark, d, "address_objects"), read_table(spark, d, "ptr_records"), suffix_regex
    )


def _groups_by_value(f: wf.Fleet) -> DataFrame:
    return objects.group_values(f.object_groups, f.catalog, f.group_leaves)


def reuse_groups(spark: SparkSession, d: str, min_size: int = objects.DEFAULT_MIN_GROUP) -> DataFrame:
    """Existing groups equal to long member lists of proposed rules."""
    return objects.reuse_groups(aggregate_by_zone(spark, d), _groups_by_value(fleet(spark, d)), min_size).select(
        "device", "src_zones", "dst_zones", "dimension", "group_name"
    )


def new_groups(spark: SparkSession, d: str, prefix: str = DEFAULT_RULE_PREFIX,
               min_size: int = objects.DEFAULT_MIN_GROUP) -> DataFrame:
    """New groups for long member lists that no existing group matches."""
    f = fleet(spark, d)
    reused = objects.reuse_groups(aggregate_by_zone(spark, d), _groups_by_value(f), min_size)
    return objects.new_groups(reused, f.catalog, prefix)


def drop_existing_rules(spark: SparkSession, d: str, action: str = "ALLOW") -> DataFrame:
    """Proposed rules that no existing rule with ``action`` already states."""
    current = _canonical_with_meta(fleet(spark, d))
    return staging.drop_existing_rules(aggregate_by_zone(spark, d), current, action).select(
        "device", "src_zones", "dst_zones", "sources", "destinations", "ports"
    )


def service_conflicts(spark: SparkSession, d: str) -> DataFrame:
    """Services used with several port and protocol pairs."""
    return svc.service_conflicts(accepted(spark, d))


def read_service_fixes(spark: SparkSession, d: str) -> DataFrame:
    """The service correction list, normalised."""
    return svc.read_service_fixes(read_table(spark, d, "service_fixes"))


def repair_service_names(spark: SparkSession, d: str) -> DataFrame:
    """New service names for requests on conflicting ports."""
    ok = accepted(spark, d)
    return svc.repair_service_names(ok, svc.service_conflicts(ok), read_service_fixes(spark, d), load_catalog(spark, d))


def expand_aliases(spark: SparkSession, d: str, alias: str = "any", values: tuple[str, ...] = tuple(PRIVATE_RANGES),
                   cols: tuple[str, ...] = ("source", "destination")) -> DataFrame:
    """Requests with the alias replaced by each of its values."""
    return svc.expand_aliases(_accepted_once(spark, d), alias, list(values), cols)


def _deploy(spark: SparkSession, d: str, by_name: bool, **kw) -> dict[str, DataFrame]:
    return wf.plan_deploy(_raw_requests(spark, d), fleet(spark, d), read_table(spark, d, "service_fixes"),
                          by_name=by_name, **kw)


def plan_deploy(spark: SparkSession, d: str, prefix: str = DEFAULT_RULE_PREFIX, action: str = "ALLOW",
                default_comment: str | None = None) -> DataFrame:
    """New objects, groups and named rules for the requested flows, with rejected and uncovered requests."""
    return wf.plan_table(_deploy(spark, d, False, prefix=prefix, action=action, default_comment=default_comment))


def plan_deploy_by_name(spark: SparkSession, d: str, prefix: str = DEFAULT_RULE_PREFIX,
                        action: str = "ALLOW", default_comment: str | None = None) -> DataFrame:
    """Like :func:`plan_deploy`, with rules per ``policy_name`` batch, all against one snapshot."""
    return wf.plan_table(_deploy(spark, d, True, prefix=prefix, action=action, default_comment=default_comment))


def render_payloads(spark: SparkSession, d: str, prefix: str = DEFAULT_RULE_PREFIX) -> DataFrame:
    """JSON rule documents for the planned rules."""
    plan = _deploy(spark, d, False, prefix=prefix)
    return wf.render_payloads(plan["rules"], plan["references"], read_table(spark, d, "security_zones"))


# Defaults of the jobs that stage rules for review.
DEFAULT_STAGED_PREFIX = "PLAN"
DEFAULT_STAGED_COMMENT = "new stuff"


def _staged(spark: SparkSession, plan: dict[str, DataFrame], folder: str) -> DataFrame:
    """Staged rules, written with all that belongs to them to ``folder`` as CSV reports, and read back as a table."""
    rules = materialize(plan["rules"].select(
        "device", "src_zones", "dst_zones", "name", "source_names", "destination_names", "port_names", "comment"))
    reports = {"rules": rules, "uncovered": plan["checked"].where(~F.col("covered")),
               **{name: plan[name] for name in ("rejects", "new_addresses", "new_ports", "new_groups")}}
    for name, rows in reports.items():
        rep.write_report(rows, join_path(folder, name))
    return rules


def stage_rules(spark: SparkSession, d: str, prefix: str = DEFAULT_STAGED_PREFIX, default_comment: str = DEFAULT_STAGED_COMMENT,
                min_size: int = objects.DEFAULT_MIN_GROUP, out: str | None = None) -> DataFrame:
    """Proposed rules ready to deploy: members named by existing or new objects, long lists by one group each.

    Writes the CSV reports ``rules``, ``new_addresses``, ``new_ports``, ``new_groups``, ``rejects`` and ``uncovered``
    (requests that neither current nor staged rules cover) to ``out``.
    """
    plan = wf.stage_rules(_raw_requests(spark, d), fleet(spark, d), prefix, default_comment, min_size)
    return _staged(spark, plan, _report_dir(spark, d, "stage_rules", out))


# ---------------------------------------------------------------- events

def _typed_events(spark: SparkSession, d: str) -> DataFrame:
    return ev.ingest_conn_events(read_table(spark, d, "conn_events"))


def ingest_conn_events(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """One typed row per distinct connection event, written to ``out`` as the table ``events``."""
    return _saved(_typed_events(spark, d), _report_dir(spark, d, "ingest_conn_events", out), "events")


def event_rule_usage(spark: SparkSession, d: str) -> DataFrame:
    """Logged events per rule name of each device."""
    return ev.event_rule_usage(flatten_rules(spark, d), _typed_events(spark, d))


def events_to_requests(spark: SparkSession, d: str, rule_name: str = DEFAULT_EVENT_RULE,
                       comment: str = DEFAULT_EVENT_COMMENT) -> DataFrame:
    """Request rows for the traffic logged against ``rule_name``."""
    events = ev.ingest_conn_events(read_table(spark, d, "conn_events"), rule_name)
    return ev.events_to_requests(events, rule_name, comment)


def plan_from_events(spark: SparkSession, d: str, rule_name: str = DEFAULT_EVENT_RULE,
                     comment: str = DEFAULT_EVENT_COMMENT, prefix: str = "EVT") -> DataFrame:
    """A plan, as of :func:`plan_deploy`, that would admit the traffic logged against ``rule_name``."""
    events = ev.ingest_conn_events(read_table(spark, d, "conn_events"), rule_name)
    raw = wf.requests_from_events(events, rule_name, comment)
    return wf.plan_table(wf.plan_deploy(raw, fleet(spark, d), prefix=prefix))


def requests_from_reports(spark: SparkSession, d: str, rule_name: str = DEFAULT_EVENT_RULE,
                          comment: str = DEFAULT_EVENT_COMMENT, titles: dict[str, str] | None = None,
                          out: str | None = None) -> DataFrame:
    """Request rows for the traffic that saved HTML and CSV reports list for ``rule_name``.

    ``titles`` maps request fields to report titles.  Reports that can't be
    used go, with a reason, to the CSV report ``unusable`` in ``out``.
    """
    rows, unusable = event_files.requests_from_reports(read_table(spark, d, "event_reports"), rule_name, comment, titles)
    rep.write_report(unusable, join_path(_report_dir(spark, d, "requests_from_reports", out), "unusable"))
    return rows


def plan_from_reports(spark: SparkSession, d: str, rule_name: str = DEFAULT_EVENT_RULE, comment: str = DEFAULT_STAGED_COMMENT,
                      titles: dict[str, str] | None = None, prefix: str = DEFAULT_STAGED_PREFIX,
                      min_size: int = objects.DEFAULT_MIN_GROUP, out: str | None = None) -> DataFrame:
    """Deployable rules, as of :func:`stage_rules`, that would admit the traffic that saved reports list for ``rule_name``.

    Requests are numbered by report and row.  Besides the reports of :func:`stage_rules`, ``unusable`` goes to ``out``.
    """
    folder = _report_dir(spark, d, "plan_from_reports", out)
    rows, unusable = event_files.requests_from_reports(read_table(spark, d, "event_reports"), rule_name, comment, titles)
    rep.write_report(unusable, join_path(folder, "unusable"))
    f = fleet(spark, d)
    f.overrides = f.overrides.limit(0)
    return _staged(spark, wf.stage_rules(event_files.numbered(rows), f, prefix, comment, min_size), folder)


def _event_schema(spark: SparkSession, d: str):
    return read_table(spark, d, "conn_events").schema


def _event_reports(d: str) -> str:
    """Glob of the connection-event report files in ``d``.

    A file stream watches a folder; the glob picks the report files in it
    (``conn_events.parquet`` now, and any ``conn_events*.parquet`` added later).
    """
    return join_path(d, "conn_events*.parquet")


def stream_ingest_conn_events(spark: SparkSession, d: str) -> DataFrame:
    """Typed events appended continuously from the report folder, without repeats."""
    base = _work_dir(spark, "stream_events", d)
    return stream.run_stream(
        spark, _event_reports(d), _event_schema(spark, d), stream.typed_with_date,
        join_path(base, "table"), join_path(base, "progress"),
    )


def stream_events_to_requests(spark: SparkSession, d: str, rule_name: str = DEFAULT_EVENT_RULE,
                              comment: str = DEFAULT_EVENT_COMMENT) -> DataFrame:
    """Request rows appended continuously for one rule's logged traffic."""
    base = _work_dir(spark, "stream_requests", d + "|" + rule_name + "|" + comment)
    return stream.run_stream(
        spark, _event_reports(d), _event_schema(spark, d),
        stream.requests_with_date(rule_name, comment), join_path(base, "table"), join_path(base, "progress"),
    )


# ---------------------------------------------------------------- reports and snapshots

REPORT_COLUMNS = ["device", "policy", "position", "policy_name", "action", "src_zones", "dst_zones",
                  "src_names", "dst_names", "port_names"]


def write_report(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """Flattened rules written as a CSV report to ``target`` and read back as text.

    ``target`` must not exist yet; without it the report goes to a new folder
    under the shared checkpoint root.
    """
    path = _report_dir(spark, d, "reports", target)
    rep.write_report(flatten_rules(spark, d).select(*REPORT_COLUMNS), path)
    return rep.read_report(spark, path, REPORT_COLUMNS)


def snapshot_rules(spark: SparkSession, d: str, snapshot_id: str = "before-cleanup",
                   root: str | None = None) -> DataFrame:
    """Flattened rules saved under ``snapshot_id`` in the snapshot table at ``root`` and read back.

    Without ``root`` the snapshot table lives under the shared checkpoint
    root, keyed by ``d``.
    """
    root = root or join_path(_work_dir(spark, "snapshots", d), "rules")
    rep.snapshot_rules(flatten_rules(spark, d), root, snapshot_id)
    return rep.read_snapshot(spark, root, snapshot_id)


def restore_rules(spark: SparkSession, d: str, snapshot_id: str = "before-cleanup",
                  comment: str = "restored", root: str | None = None) -> DataFrame:
    """Rules of a saved snapshot as staged rules with a new comment.

    A snapshot that exists is never touched, so rules damaged since then can't
    replace it; only if there is none under this id yet is it taken now.
    """
    root = root or join_path(_work_dir(spark, "snapshots", d), "rules")
    try:
        snap = rep.read_snapshot(spark, root, snapshot_id)
        missing = snap.isEmpty()
    except AnalysisException:  # no snapshot was ever taken here
        missing = True
    if missing:
        snap = snapshot_rules(spark, d, snapshot_id, root)
    return rep.restore_rules(snap, comment)
