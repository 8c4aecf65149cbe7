"""Ownership, deletion planning and renaming of catalog objects on small catalogs."""

from __future__ import annotations

from zonewarden.operators import cleanup, objects
from zonewarden.sources.catalog import load_catalog

ADDR = "object_id string, device string, position long, name string, value string, type string, description string"
PORT = "object_id string, device string, position long, name string, protocol string, port string, type string"
GROUPS = (
    "object_id string, device string, name string, type string, "
    "objects array<struct<name: string, id: string, type: string>>, "
    "literals array<struct<type: string, value: string, protocol: string, port: string>>"
)
FLAT = "device string, src_names array<string>, dst_names array<string>, port_names array<string>"


def _o(name, typ="Host"):
    return (name, "id-" + name, typ)


def _catalog(spark):
    # A made-up catalog of one device.
    addr = spark.createDataFrame([
        ("a1", "fw1", 1, "SEC_h1_group", "10.0.0.1", "Host", None),
        ("a2", "fw1", 2, "SEC_h2_group", "10.0.0.2", "Host", None),
        ("a3", "fw1", 3, "SEC_h3_group", "10.0.0.3", "Host", None),
        ("a4", "fw1", 4, "10.0.0.4", "10.0.0.4", "Host", None),
        ("a5", "fw1", 5, "sec_h5_group", "10.0.0.5", "Host", None),
    ], ADDR)
    ports = spark.createDataFrame([("p1", "fw1", 1, "SEC_https", "TCP", "443", "ProtocolPortObject")], PORT)
    groups = spark.createDataFrame([
        # G1 holds h1 and G2; no rule uses G1, so G1 goes, then G2, then h1 and h2.
        ("g1", "fw1", "SEC_G1_NetGroup", "NetworkGroup", [_o("SEC_h1_group"), _o("SEC_G2_NetGroup", "NetworkGroup")], None),
        ("g2", "fw1", "SEC_G2_NetGroup", "NetworkGroup", [_o("SEC_h2_group")], None),
        # G3 is used by a rule, so it and its member h3 stay.
        ("g3", "fw1", "SEC_G3_NetGroup", "NetworkGroup", [_o("SEC_h3_group")], None),
        ("g4", "fw1", "SEC_old_group", "NetworkGroup", [], None),
        ("g5", "fw1", "SEC_NetGroup_2", "NetworkGroup", [], None),
    ], GROUPS)
    return load_catalog(addr, ports, groups), groups


def test_owned_objects(spark):
    cat, _ = _catalog(spark)
    names = {r["name"] for r in objects.owned_objects(cat, "SEC").collect()}
    assert names == {"SEC_h1_group", "SEC_h2_group", "SEC_h3_group", "SEC_https", "SEC_G1_NetGroup",
                     "SEC_G2_NetGroup", "SEC_G3_NetGroup", "SEC_old_group", "SEC_NetGroup_2"}
    assert "10.0.0.4" in {r["name"] for r in objects.owned_objects(cat, "all").collect()}


def test_plan_object_deletes_frees_members_of_deleted_groups(spark):
    cat, groups = _catalog(spark)
    flat = spark.createDataFrame([("fw1", ["SEC_G3_NetGroup"], ["any"], ["SEC_https"])], FLAT)
    got = {(r["name"], r["phase"]) for r in objects.plan_object_deletes(cat, flat, groups, "SEC").collect()}
    assert got == {("SEC_G1_NetGroup", 1), ("SEC_G2_NetGroup", 1), ("SEC_old_group", 1),
                   ("SEC_NetGroup_2", 1), ("SEC_h1_group", 2), ("SEC_h2_group", 2)}


def test_unused_groups_that_hold_each_other_are_deleted(spark):
    # Made-up groups: a and b hold each other, c and d too, but a rule names c.
    pairs = [("a", "b"), ("b", "a"), ("c", "d"), ("d", "c"), ("e", "e")]
    groups = spark.createDataFrame([(f"g{n}", "fw1", f"SEC_{n}_group", "NetworkGroup", [(f"SEC_{m}_group", f"g{m}", "NetworkGroup")], None)
                                    for n, m in pairs], GROUPS)
    none = spark.createDataFrame([], ADDR), spark.createDataFrame([], PORT)
    flat = spark.createDataFrame([("fw1", ["any"], ["SEC_c_group"], ["any"])], FLAT)
    got = {r["name"] for r in objects.plan_object_deletes(load_catalog(*none, groups), flat, groups, "SEC").collect()}
    assert got == {"SEC_a_group", "SEC_b_group", "SEC_e_group"}


def test_merged_rules_get_names_of_their_own(spark):
    names = ["r", "r", "r_1", "s", "r_3", "r", "t_1", "t_1"]
    rules = spark.createDataFrame([("fw1", i, n) for i, n in enumerate(names)], "device string, position long, policy_name string")
    got = {r["position"]: r["new_name"] for r in cleanup.unique_names(rules).collect()}
    assert [got[i] for i in range(len(names))] == ["r_2", "r_4", "r_1", "s", "r_3", "r_5", "t_1_1", "t_1_2"]


def test_rename_groups_takes_free_numbers(spark):
    cat, _ = _catalog(spark)
    got = {r["old_name"]: r["new_name"] for r in objects.rename_groups(cat, "SEC").collect()}
    # Every owned group lacking the SEC_NetGroup_ marker is renamed, in name
    # order, to the smallest numbers not taken (2 is).
    assert got == {"SEC_G1_NetGroup": "SEC_NetGroup_1", "SEC_G2_NetGroup": "SEC_NetGroup_3",
                   "SEC_G3_NetGroup": "SEC_NetGroup_4", "SEC_old_group": "SEC_NetGroup_5"}
