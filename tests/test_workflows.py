"""Whole plans on the smallest tables: invariants that must hold whatever the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from zonewarden import jobs
from zonewarden.plans import workflows as wf


def test_plan_deploy_invariants(spark, small_dir):
    out = jobs._deploy(spark, small_dir, False, prefix="AUTO", action="ALLOW")
    rules = out["rules"]
    # Names are AUTO_1..AUTO_n per device, without gaps or repeats.
    per = rules.groupBy("device").agg(F.count("*").alias("n"), F.countDistinct("name").alias("names"),
                                      F.max("n").alias("top"))
    assert per.where((F.col("n") != F.col("names")) | (F.col("n") != F.col("top"))).count() == 0
    assert rules.where(~F.col("name").rlike(r"^AUTO_[0-9]+$")).count() == 0
    # Wildcard ports have rules of their own, so every request that crosses zones ends up covered.
    assert out["checked"].where(~F.col("covered")).count() == 0
    items = {r["item"]: r["count"] for r in wf.plan_table(out).groupBy("item").count().collect()}
    assert items["rule"] == rules.count() and items["rejected_request"] == out["rejects"].count()
    assert items["address"] == out["new_addresses"].count()
    summary = out["summary"].collect()
    assert all(r["covered"] + r["orphaned"] == r["total"] for r in summary)


def test_plan_collapse_keeps_coverage(spark, small_dir):
    plan = jobs.plan_collapse(spark, small_dir)
    ops = {(r["device"], r["op"]): r["count"] for r in plan.groupBy("device", "op").count().collect()}
    for (device, op), n in ops.items():
        if op == "add":
            assert n < ops[(device, "delete")]
    assert jobs.check_rules(spark, small_dir).where(~F.col("covered")).count() == 0


def test_checkup_counts(spark, small_dir):
    orphans = jobs.checkup(spark, small_dir)
    summary = jobs.coverage_summary(spark, small_dir).collect()
    assert sum(r["orphaned"] for r in summary) == orphans.count()
    checked = jobs.check_requests(spark, small_dir)
    assert checked.count() == checked.select("row_id").distinct().count()


def test_plan_rule_deletes_selectors(spark, small_dir):
    flat = jobs.flatten_rules(spark, small_dir)
    assert jobs.plan_rule_deletes(spark, small_dir, "all").count() == flat.count()
    zero = jobs.plan_rule_deletes(spark, small_dir, "zero_hits")
    assert zero.count() == jobs.zero_hit_rules(spark, small_dir).count()
    some = jobs.plan_rule_deletes(spark, small_dir, "contains:DC")
    assert some.where(~F.col("policy_name").contains("DC")).count() == 0
    old = jobs.plan_rule_deletes(spark, small_dir, "all", cutoff="2023-04-12")
    aged = jobs.rules_by_comment_age(spark, small_dir, "2023-04-12").where("deletable")
    assert old.count() == aged.count()
