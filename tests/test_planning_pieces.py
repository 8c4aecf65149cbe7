"""Request-side planning steps against brute force on small made-up rows."""

from __future__ import annotations

import itertools

from zonewarden.operators import cleanup, objects, staging
from zonewarden.sources import requests as req
from zonewarden.sources.catalog import load_catalog

ACCEPTED = ("row_id long, device string, source string, destination string, service string, protocol string, "
            "port string, comments string, policy_name string")
# Made-up accepted requests.
ROWS = [
    (1, "fw1", "10.0.0.1", "10.1.0.0/24", "web", "TCP", "443", "add", None),
    (2, "fw1", "10.0.0.2", "any", "web", "TCP", "8443", " add", None),
    (3, "fw1", "any", "10.1.0.9", "web", "UDP", "443", None, "b1"),
    (4, "fw1", "10.0.0.1", "10.1.0.0/24", "dns", "UDP", "53", "Add", None),
    (5, "fw2", "10.0.0.1", "10.9.9.9", "web", "TCP", "443", None, None),
    (6, "fw1", "10.0.0.3", "10.1.0.5", "ntp", "ANY", "any", None, None),
    (7, "fw1", "10.0.0.1", "10.1.0.0/24", "web", "TCP", "443", "add", None),
]


def test_tag_changes_and_qualify(spark):
    df = spark.createDataFrame(ROWS, ACCEPTED)
    tags = {r["row_id"]: r["is_add"] for r in req.tag_changes(df).collect()}
    assert tags == {1: 1, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0, 7: 1}
    q = {r["row_id"]: r["port"] for r in staging.qualify_ports(df).collect()}
    assert q[1] == "TCP:443" and q[3] == "UDP:443" and q[6] == "any"


def test_filter_rules_by_zone(spark):
    rules = spark.createDataFrame([
        (1, ["inside"], ["dmz"]), (2, ["dmz"], ["outside"]), (3, ["any"], ["dmz"]), (4, ["mgmt"], ["dmz"]),
    ], "position long, src_zones array<string>, dst_zones array<string>")
    got = sorted(r["position"] for r in cleanup.filter_rules_by_zone(rules, ["outside", "inside"]).collect())
    assert got == [1, 2, 3]


ADDR = "object_id string, device string, position long, name string, value string, type string, description string"
PORT = "object_id string, device string, position long, name string, protocol string, port string, type string"
GROUPS = (
    "object_id string, device string, name string, type string, "
    "objects array<struct<name: string, id: string, type: string>>, "
    "literals array<struct<type: string, value: string, protocol: string, port: string>>"
)


def _catalog(spark):
    # A made-up catalog: two objects share a value, one planned name is taken.
    addr = spark.createDataFrame([
        ("a1", "fw1", 1, "h1-old", "10.0.0.1", "Host", None),
        ("a2", "fw1", 2, "h1", "10.0.0.1", "Host", None),
        ("a3", "fw1", 3, "10.0.0.2", "10.0.0.200", "Host", None),
    ], ADDR)
    ports = spark.createDataFrame([("p1", "fw1", 1, "https", "6", "443", "ProtocolPortObject")], PORT)
    groups = spark.createDataFrame([], GROUPS)
    return load_catalog(addr, ports, groups)


def test_match_and_new_objects(spark):
    acc = spark.createDataFrame(ROWS, ACCEPTED)
    cat = _catalog(spark)
    matched = {r["row_id"]: r for r in objects.match_objects(acc, cat).collect()}
    assert matched[1]["src_name"] == "h1" and not matched[1]["src_new"]
    assert matched[1]["port_name"] == "https" and not matched[1]["port_new"]
    assert matched[2]["dst_name"] is None and not matched[2]["dst_new"]
    assert matched[4]["port_new"] and matched[4]["dst_new"]
    assert matched[5]["src_new"]  # other device
    m = objects.match_objects(acc, cat)
    new_addr = {(r["device"], r["value"]): (r["name"], r["type"]) for r in objects.new_address_objects(acc, m, cat).collect()}
    assert new_addr[("fw1", "10.1.0.0/24")] == ("10.1.0.0_24", "Network")
    assert ("fw1", "10.0.0.2") not in new_addr  # its name is taken by another object
    assert new_addr[("fw2", "10.0.0.1")] == ("10.0.0.1", "Host")
    new_port = {(r["device"], r["port"], r["protocol"]): r["name"] for r in objects.new_port_objects(acc, m, cat).collect()}
    assert ("fw1", "443", "TCP") not in new_port
    assert new_port[("fw1", "53", "UDP")] == "dns"
    # "web" is chosen by two new objects of fw1, so both fall back.
    assert new_port[("fw1", "8443", "TCP")] == "8443_TCP"
    assert new_port[("fw1", "443", "UDP")] == "443_UDP"
    assert new_port[("fw2", "443", "TCP")] == "web"


def test_reuse_and_new_groups(spark):
    proposals = spark.createDataFrame([
        ("fw1", ["a"], ["b"], ["10.0.0.1", "10.0.0.2"], ["10.1.0.1"], ["TCP:1", "TCP:2"]),
        ("fw1", ["a"], ["c"], ["10.0.0.3", "10.0.0.4"], ["10.1.0.1"], ["TCP:1", "TCP:2"]),
        ("fw1", ["a"], ["d"], ["10.0.0.3", "10.0.0.4"], ["10.1.0.2"], ["TCP:9"]),
    ], "device string, src_zones array<string>, dst_zones array<string>, sources array<string>, "
       "destinations array<string>, ports array<string>")
    groups_by_value = spark.createDataFrame([
        ("fw1", "address_group", "G_b", ["10.0.0.1", "10.0.0.2"]),
        ("fw1", "address_group", "G_a", ["10.0.0.1", "10.0.0.2"]),
    ], "device string, kind string, name string, values array<string>")
    reused = objects.reuse_groups(proposals, groups_by_value, 2)
    got = {(tuple(r["dst_zones"]), r["dimension"]): r["group_name"] for r in reused.collect()}
    assert got == {(("b",), "sources"): "G_a", (("b",), "ports"): None, (("c",), "sources"): None,
                   (("c",), "ports"): None, (("d",), "sources"): None}
    catalog = _catalog(spark)
    new = {(r["kind"], tuple(r["members"])): r["name"] for r in objects.new_groups(reused, catalog, "AUTO").collect()}
    assert new == {("address_group", ("10.0.0.3", "10.0.0.4")): "AUTO_NetGroup_1",
                   ("port_group", ("TCP:1", "TCP:2")): "AUTO_PortGroup_1"}


def test_name_hosts(spark):
    # Made-up requests, catalog and reverse-DNS answers.
    acc = spark.createDataFrame([
        ("fw1", "10.0.0.5", "host", "10.0.0.7", "host"),
        ("fw1", "10.1.0.0/24", "net", "10.0.0.9", "host"),
    ], "device string, source string, src_kind string, destination string, dst_kind string")
    addr = spark.createDataFrame([
        ("a1", "fw1", 1, "h-old", "10.0.0.1", "Host", None),
        ("a2", "fw1", 2, "web_10.0.0.5", "10.9.9.9", "Host", None),
        ("a3", "fw1", 3, "web_10.0.0.5_2", "10.9.9.8", "Host", None),
    ], ADDR)
    ptr = spark.createDataFrame([
        (1, "10.0.0.1", "APP1.example."), (2, "10.0.0.1", "zzz.example"), (3, "10.0.0.5", "web.example"),
        (4, "10.0.0.7", "10-0-0-7.example"), (5, "10.0.0.9", None),
    ], "lookup_id long, ip string, hostname string")
    got = {r["ip"]: (r["name"], r["rename_from"]) for r in objects.name_hosts(acc, addr, ptr).collect()}
    assert got["10.0.0.1"] == ("APP1_10.0.0.1", "h-old")
    assert got["10.0.0.5"] == ("web_10.0.0.5_3", None)
    assert got["10.0.0.7"] == ("10.0.0.7", None)
    assert got["10.0.0.9"] == ("10.0.0.9", None)
    assert got["10.9.9.9"] == ("10.9.9.9", "web_10.0.0.5")
    assert "10.1.0.0/24" not in got
