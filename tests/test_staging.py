"""Proposed rules: aggregation, numbering, wildcards and existing-rule checks."""

from __future__ import annotations

from zonewarden.operators import staging

FLOW_SCHEMA = ("row_id long, device string, policy_name string, src_zones array<string>, "
               "dst_zones array<string>, source string, destination string, port string, comments string")


def _flows(spark):
    # Made-up zoned flows.
    rows = [
        (1, "fw1", None, ["inside"], ["dmz"], "10.1.1.1", "10.2.2.2", "TCP:443", "web"),
        (2, "fw1", None, ["inside"], ["dmz"], "10.1.1.1", "10.2.2.2", "TCP:443", "web"),  # repeat of row 1
        (3, "fw1", None, ["inside"], ["dmz"], "10.1.1.9", "10.2.2.2", "TCP:80", None),
        (4, "fw1", None, ["dmz"], ["inside"], "any", "10.1.1.1", "any", "back"),
        (5, "fw2", None, ["inside"], ["dmz"], "10.1.1.1", "10.2.2.2", "UDP:53", None),
    ]
    return spark.createDataFrame(rows, FLOW_SCHEMA)


def test_distinct_then_aggregate_covers_every_flow(spark):
    flows = _flows(spark)
    distinct = staging.distinct_flows(flows)
    assert distinct.count() == 4
    kept = {r["row_id"]: r["n"] for r in distinct.collect()}
    assert kept[1] == 2 and 2 not in kept
    rules = staging.aggregate_by_zone(distinct, default_comment="requested").collect()
    by = {(r["device"], tuple(r["src_zones"]), tuple(r["dst_zones"])): r for r in rules}
    assert len(by) == 3
    r = by[("fw1", ("inside",), ("dmz",))]
    assert list(r["sources"]) == ["10.1.1.1", "10.1.1.9"]
    assert list(r["ports"]) == ["TCP:443", "TCP:80"]
    assert r["comment"] == "web" and r["n_requests"] == 2
    assert by[("fw2", ("inside",), ("dmz",))]["comment"] == "requested"
    for f in flows.collect():
        rule = by[(f["device"], tuple(f["src_zones"]), tuple(f["dst_zones"]))]
        assert f["source"] in rule["sources"] and f["destination"] in rule["destinations"] and f["port"] in rule["ports"]


def test_number_and_absorb(spark):
    rules = staging.aggregate_by_zone(staging.distinct_flows(_flows(spark)))
    named = {(r["device"], tuple(r["src_zones"])): r["name"] for r in staging.number_rules(rules, "AUTO").collect()}
    # Order within a device: destination zones, then source zones, as text.
    assert named[("fw1", ("inside",))] == "AUTO_1"
    assert named[("fw1", ("dmz",))] == "AUTO_2"
    assert named[("fw2", ("inside",))] == "AUTO_1"
    df = spark.createDataFrame([(["any", "10.1.1.1"], ["10.2.2.2"], ["TCP:80"]), (["any"], ["x"], ["any"])],
                               "sources array<string>, destinations array<string>, ports array<string>")
    out = staging.absorb_wildcards(df).collect()
    assert list(out[0]["sources"]) == ["any"] and out[0]["widened"]
    assert list(out[1]["sources"]) == ["any"] and not out[1]["widened"]


def test_drop_existing_rules(spark):
    proposed = spark.createDataFrame([
        ("fw1", ["inside"], ["dmz"], ["10.1.1.1"], ["10.2.2.2"], ["TCP:443"]),
        ("fw1", ["inside"], ["dmz"], ["10.1.1.1", "10.1.1.2"], ["10.2.2.2"], ["TCP:443"]),
        ("fw1", ["inside"], ["mgmt"], ["10.1.1.1"], ["10.2.2.2"], ["TCP:443"]),
    ], "device string, src_zones array<string>, dst_zones array<string>, sources array<string>, "
       "destinations array<string>, ports array<string>")
    current = spark.createDataFrame([
        ("fw1", "ALLOW", ["inside"], ["dmz"], ["10.1.1.1", "10.1.1.3"], ["10.2.2.2"], ["TCP:443"]),
        ("fw1", "BLOCK", ["inside"], ["mgmt"], ["10.1.1.1"], ["10.2.2.2"], ["TCP:443"]),
    ], "device string, action string, src_zones array<string>, dst_zones array<string>, src array<string>, "
       "dst array<string>, ports array<string>")
    kept = staging.drop_existing_rules(proposed, current, "allow").collect()
    assert sorted((tuple(r["sources"]), tuple(r["dst_zones"])) for r in kept) == [
        (("10.1.1.1",), ("mgmt",)), (("10.1.1.1", "10.1.1.2"), ("dmz",)),
    ]
