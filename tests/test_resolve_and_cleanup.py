"""Name resolution, collapse, fingerprints and policy union on a small made-up catalog."""

from __future__ import annotations

from zonewarden.operators import cleanup, resolve
from zonewarden.sources.catalog import load_catalog

ADDR = "object_id string, device string, position long, name string, value string, type string, description string"
PORT = "object_id string, device string, position long, name string, protocol string, port string, type string"
GROUPS = (
    "object_id string, device string, name string, type string, "
    "objects array<struct<name: string, id: string, type: string>>, "
    "literals array<struct<type: string, value: string, protocol: string, port: string>>"
)
FLAT = "device string, position long, src_names array<string>, dst_names array<string>, port_names array<string>"


def _fleet(spark):
    # A made-up catalog: a repeated object name, a value with a trailing space,
    # port protocols as numbers, an ICMP object without a port, nested groups.
    addr = spark.createDataFrame([
        ("a1", "fw1", 1, "web", "10.0.0.1", "Host", None),
        ("a2", "fw1", 2, "web", "10.0.0.9", "Host", None),
        ("a3", "fw1", 3, "net1", "10.1.0.0/16 ", "Network", None),
    ], ADDR)
    ports = spark.createDataFrame([
        ("p1", "fw1", 1, "https", "TCP", "443", "ProtocolPortObject"),
        ("p2", "fw1", 2, "dns", "17", "53", "ProtocolPortObject"),
        ("p3", "fw1", 3, "ping", "ICMP", None, "ICMPV4Object"),
    ], PORT)
    groups = spark.createDataFrame([
        ("g1", "fw1", "G", "NetworkGroup", [("web", "a1", "Host"), ("G2", "g2", "NetworkGroup")],
         [("Host", "10.9.9.9", None, None)]),
        ("g2", "fw1", "G2", "NetworkGroup", [("net1", "a3", "Network")], None),
        ("g3", "fw1", "PG", "PortObjectGroup", [("https", "p1", "ProtocolPortObject")],
         [("PortLiteral", None, "6", "8443")]),
    ], GROUPS)
    catalog = load_catalog(addr, ports, groups)
    return catalog, resolve.group_leaf_table(resolve.expand_groups(groups))


def test_resolve_values(spark):
    catalog, leaves = _fleet(spark)
    flat = spark.createDataFrame([
        ("fw1", 1, ["G"], ["any"], ["PG", "dns"]),
        ("fw1", 2, ["ghost", "10.5.5.5", "2001:db8::/32"], ["net1"], ["TCP:22", "nope", "ping"]),
    ], FLAT)
    got = {r["position"]: r for r in resolve.resolve_values(flat, catalog, leaves).collect()}
    assert list(got[1]["src"]) == ["10.0.0.1", "10.1.0.0/16", "10.9.9.9"]
    assert list(got[1]["dst"]) == ["any"]
    assert list(got[1]["ports"]) == ["TCP:443", "TCP:8443", "UDP:53"]
    assert got[1]["unresolved"] == 0
    assert list(got[2]["src"]) == ["10.5.5.5", "2001:db8::/32"]
    assert list(got[2]["dst"]) == ["10.1.0.0/16"]
    assert list(got[2]["ports"]) == ["ICMP", "TCP:22"]
    assert got[2]["unresolved"] == 2


CANON = ("device string, policy string, position long, policy_name string, action string, "
         "src_zones array<string>, dst_zones array<string>, src array<string>, dst array<string>, "
         "ports array<string>")


def test_collapse_rules_per_pair_action_and_wildcard(spark):
    rules = spark.createDataFrame([
        ("fw1", "p", 1, "r1", "ALLOW", ["in"], ["dmz"], ["10.0.0.1"], ["10.2.0.1"], ["TCP:443"]),
        ("fw1", "p", 2, "r2", "ALLOW", ["in"], ["dmz"], ["10.0.0.2"], ["10.2.0.1"], ["TCP:80", "TCP:443"]),
        ("fw1", "p", 3, "r3", "ALLOW", ["in"], ["dmz"], ["10.0.0.3"], ["10.2.0.1"], ["any"]),
        ("fw1", "p", 4, "r4", "BLOCK", ["in"], ["dmz"], ["10.0.0.4"], ["10.2.0.1"], ["TCP:22"]),
        ("fw1", "p", 5, "r5", "ALLOW", ["in"], ["out"], ["10.0.0.5"], ["any"], ["TCP:22"]),
    ], CANON)
    out = cleanup.collapse_rules(rules, "merged").collect()
    by = {(tuple(r["dst_zones"]), r["action"], r["has_any"]): r for r in out}
    assert len(out) == 4
    spec = by[(("dmz",), "ALLOW", False)]
    assert list(spec["src"]) == ["10.0.0.1", "10.0.0.2"] and list(spec["ports"]) == ["TCP:443", "TCP:80"]
    assert spec["n_rules"] == 2 and spec["comment"] == "merged"
    assert by[(("dmz",), "ALLOW", True)]["n_rules"] == 1
    assert by[(("dmz",), "BLOCK", False)]["n_rules"] == 1
    assert by[(("out",), "ALLOW", True)]["n_rules"] == 1
    gain = cleanup.collapse_gain(rules, cleanup.collapse_rules(rules)).collect()[0]
    assert (gain["before"], gain["after"], gain["gain"], gain["worthwhile"]) == (5, 4, 1, True)


def test_fingerprints_and_union(spark):
    a = spark.createDataFrame([
        ("fw1", "a", 1, "r1", "ALLOW", ["in"], ["dmz"], ["x", "y"], ["z"], ["TCP:1"]),
        ("fw1", "a", 2, "r2", "ALLOW", ["in"], ["dmz"], ["x"], ["y", "z"], ["TCP:1"]),   # y moved
        ("fw1", "a", 3, "r3", "ALLOW", ["in"], ["dmz"], ["x,y"], ["z"], ["TCP:1"]),      # values joined
        ("fw1", "a", 4, "r4", "BLOCK", ["in"], ["dmz"], ["x"], ["z"], ["TCP:1"]),
    ], CANON)
    b = spark.createDataFrame([
        ("fw1", "b", 1, "r1", "ALLOW", ["in"], ["dmz"], ["x", "y"], ["z"], ["TCP:1"]),   # same as a's r1
        ("fw1", "b", 2, "r9", "ALLOW", ["in"], ["dmz"], ["q"], ["z"], ["TCP:1"]),
        ("fw1", "b", 3, "r9", "ALLOW", ["in"], ["dmz"], ["q"], ["z"], ["TCP:1"]),        # repeated in b
    ], CANON)

    def fp(df):
        return df.join(cleanup.fingerprint_rules(df), ["device", "position"])

    fa = {r["position"]: r["fingerprint"] for r in cleanup.fingerprint_rules(a).collect()}
    assert len(set(fa.values())) == 4 and all(len(v) == 64 for v in fa.values())
    out = cleanup.union_policies(fp(a), fp(b), "allow", "merged").collect()
    kept = sorted((r["origin"], r["position"]) for r in out)
    assert kept == [("a", 1), ("a", 2), ("a", 3), ("b", 2)]
    assert {r["comment"] for r in out} == {"merged"}


def test_strict_ports_keep_literals_of_groups(spark, small_dir):
    """Every port literal inside a group that a rule names is among the rule's strict ports."""
    from pyspark.sql import functions as F

    from zonewarden import jobs
    from zonewarden.functions.ports import is_qualified_port
    from zonewarden.operators.resolve import PORT_GROUP

    rules = spark.read.parquet(f"{small_dir}/access_rules.parquet")
    named = rules.select("device", "position", F.explode("destinationPorts.objects.name").alias("name"))
    leaves = jobs.expand_groups(spark, small_dir).where(F.col("kind") == PORT_GROUP).select("device", "name", F.explode("leaves").alias("leaf"))
    wanted = named.join(leaves, ["device", "name"]).where(is_qualified_port(F.col("leaf")))
    strict = jobs.resolve_strict_ports(spark, small_dir)
    assert wanted.count() > 0
    assert wanted.join(strict, ["device", "position"]).where(~F.array_contains("strict_ports", F.col("leaf"))).count() == 0
