"""Comparison of two policies, rule by rule."""

from __future__ import annotations

from zonewarden import jobs
from zonewarden.operators.changes import policy_changes

SCHEMA = ("device string, position long, policy_name string, action string, enabled boolean, src_zones array<string>,"
          " dst_zones array<string>, src array<string>, dst array<string>, ports array<string>")


def _rules(spark, *rules):
    return spark.createDataFrame([("fw", p, n, a, True, ["in"], ["out"], src, ["any"], ["TCP:1"]) for p, n, a, src in rules], SCHEMA)


def test_changes(spark):
    old = _rules(spark, (1, "a", "ALLOW", ["any"]), (2, "b", "ALLOW", ["any"]), (3, "b", "ALLOW", ["any"]), (4, "c", "ALLOW", ["any"]))
    new = _rules(spark, (1, "b", "BLOCK", ["10.0.0.1"]), (2, "a", "ALLOW", ["any"]), (5, "c", "ALLOW", ["any"]), (6, "d", "ALLOW", ["any"]))
    found = {(r.name, r.nth): (r.change, r.fields, r.old_position, r.new_position, r.moved)
             for r in policy_changes(old, new).collect()}
    assert found == {
        ("a", 1): ("same", [], 1, 2, True), ("b", 1): ("changed", ["action", "src"], 2, 1, True),
        ("b", 2): ("removed", [], 3, None, False), ("c", 1): ("same", [], 4, 5, False), ("d", 1): ("added", [], None, 6, False)}
    back = {(r.name, r.nth): r.change for r in policy_changes(new, old).collect()}
    assert back[("b", 2)] == "added" and back[("d", 1)] == "removed"
    assert {r.change for r in policy_changes(old, old).collect()} == {"same"}


def test_planned_policies(spark, small_dir):
    rows = jobs.policy_changes(spark, small_dir).groupBy("change").count().collect()
    assert {"same", "changed", "added", "removed"} >= {r.change for r in rows} and len(rows) > 1
