"""Properties: unresolved names are reported, canonical form is stable, results ignore partitioning."""

from __future__ import annotations

import os

from zonewarden import jobs
from zonewarden.operators import objects, resolve
from zonewarden.sources.catalog import load_catalog

ADDR = "object_id string, device string, position long, name string, value string, type string, description string"
PORT = "object_id string, device string, position long, name string, protocol string, port string, type string"
GROUPS = (
    "object_id string, device string, name string, type string, "
    "objects array<struct<name: string, id: string, type: string>>, "
    "literals array<struct<type: string, value: string, protocol: string, port: string>>"
)
RULE_SCHEMA = (
    "device string, position long, src_names array<string>, dst_names array<string>, port_names array<string>, "
    "src_zones array<string>, dst_zones array<string>"
)


def test_unresolved_references(spark):
    # Made-up catalog and rules naming things that do not exist.
    addr = spark.createDataFrame([("a1", "fw1", 1, "web", "10.0.0.1", "Host", None)], ADDR)
    ports = spark.createDataFrame([("p1", "fw1", 1, "https", "TCP", "443", "ProtocolPortObject")], PORT)
    groups = spark.createDataFrame([
        ("g1", "fw1", "G", "NetworkGroup", [("web", "a1", "Host"), ("gone", "x", "Host"), ("https", "p1", "Port")], None),
    ], GROUPS)
    catalog = load_catalog(addr, ports, groups)
    zones = spark.createDataFrame([("z1", "inside", "ROUTED")], "zone_id string, name string, type string")
    flat = spark.createDataFrame([
        ("fw1", 1, ["web", "ghost", "10.9.9.9", "any"], ["G", "https"], ["https", "TCP:22", "nope"],
         ["inside"], ["Inside"]),
        ("fw2", 1, ["web"], ["any"], ["any"], ["any"], ["inside"]),
    ], RULE_SCHEMA)
    got = {tuple(r) for r in objects.unresolved_references(flat, groups, catalog, zones).collect()}
    assert got == {
        ("fw1", "1", "src", "ghost"), ("fw1", "1", "dst", "https"), ("fw1", "1", "port", "nope"),
        ("fw1", "1", "dst_zone", "Inside"), ("fw2", "1", "src", "web"),
        ("fw1", "group:G", "member", "gone"), ("fw1", "group:G", "member", "https"),
    }


def test_strict_ports(spark, small_dir):
    rules = spark.read.parquet(os.path.join(small_dir, "access_rules.parquet"))
    got = {(r["device"], r["position"]): list(r["strict_ports"]) for r in jobs.resolve_strict_ports(spark, small_dir).collect()}
    assert len(got) == rules.count()
    for r in rules.where("destinationPorts IS NULL").select("device", "position").collect():
        assert got[(r["device"], r["position"])] == ["any"]
    assert all(v == sorted(set(v)) for v in got.values())


def test_canonical_form_is_stable(spark, odd_dir):
    flat = jobs.flatten_rules(spark, odd_dir)
    canon = jobs.canonicalize_rules(spark, odd_dir)
    again = resolve.canonicalize_rules(
        canon.select("device", "position", "src_zones", "dst_zones", "src_names", "dst_names", "port_names"),
        canon.select("device", "position", "src", "dst", "ports"),
    )
    assert canon.count() == flat.count()
    assert canon.exceptAll(again).count() == 0 and again.exceptAll(canon).count() == 0


def test_zone_assignment_ignores_partitioning(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = jobs.assign_zones(spark, odd_dir).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = jobs.assign_zones(spark, odd_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(str, one)) == sorted(map(str, many))
