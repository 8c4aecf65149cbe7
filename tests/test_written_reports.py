"""Jobs leave the reports they promise in the folder they are given."""

from __future__ import annotations

from pyspark.sql import functions as F

from zonewarden import jobs
from zonewarden.operators import export


def _rows(spark, path, **options):
    return spark.read.options(header="true", **options).csv(str(path)).count()


def test_requests_are_written_by_status(spark, small_dir, tmp_path):
    rows = jobs.ingest_requests(spark, small_dir, out=str(tmp_path))
    for status in ("ok", "rejected"):
        written = spark.read.parquet(str(tmp_path / "requests" / f"status={status}"))
        assert written.count() == rows.where(F.col("status") == status).count() > 0
    assert _rows(spark, tmp_path / "rejected_protocols") > 0


def test_rejected_and_dropped_rows_are_reported(spark, small_dir, tmp_path):
    split = jobs.split_protocols(spark, small_dir, out=str(tmp_path))
    assert _rows(spark, tmp_path / "rejected") == split.where("not accepted").count() > 0
    zoned = jobs.drop_same_zone(spark, small_dir, out=str(tmp_path))
    assert _rows(spark, tmp_path / "dropped") == zoned.where("dropped").count()
    counts = spark.read.option("header", "true").csv(str(tmp_path / "dropped_counts"))
    assert counts.agg(F.sum(F.col("n_dropped").cast("long"))).first()[0] == zoned.where("dropped").count()


def test_checkup_writes_its_reports(spark, small_dir, tmp_path):
    orphans = jobs.checkup(spark, small_dir, out=str(tmp_path / "checkup"))
    checked = jobs.check_requests(spark, small_dir, out=str(tmp_path / "check"))
    n = checked.where("not covered").count()
    assert n == orphans.count() == _rows(spark, tmp_path / "checkup" / "orphans") == _rows(spark, tmp_path / "check" / "orphans")
    assert _rows(spark, tmp_path / "checkup" / "summary") == checked.select("device").distinct().count()
    assert _rows(spark, tmp_path / "checkup" / "rejects") > 0


def test_events_deletes_and_flows_are_written(spark, small_dir, tmp_path):
    events = jobs.ingest_conn_events(spark, small_dir, out=str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "events")).count() == events.select("event_id").distinct().count()
    deletes = jobs.plan_rule_deletes(spark, small_dir, "all", out=str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "deletes")).count() == deletes.count() > 0
    flows = jobs.export_policy(spark, small_dir, out=str(tmp_path))
    assert _rows(spark, tmp_path / "flows") == flows.count() == jobs.explode_rules(spark, small_dir).count()
    names = {(r.device, r.port): r.name for r in jobs.name_ports(spark, small_dir).collect()}
    found = {(r.device, r.port): r.port_name for r in flows.select("device", "port", "port_name").distinct().collect()}
    assert found == names


def test_a_rule_with_one_source_is_expanded_in_many_tasks(spark):
    rule = ("fw", 1, "r", "ALLOW", ["10.0.0.1"], [f"10.1.{i // 250}.{i % 250}" for i in range(2000)], ["TCP:1"])
    flows = export.explode_rules(spark.createDataFrame(
        [rule], "device string, position long, name string, action string, src array<string>, dst array<string>, ports array<string>"))
    assert flows.select("src", "dst").distinct().count() == flows.count() == 2000
    assert flows.select(F.spark_partition_id()).distinct().count() > 1


def test_exported_rules_are_whole(spark, small_dir, tmp_path):
    rows = jobs.export_rules(spark, small_dir, out=str(tmp_path / "export"))
    exported = spark.read.parquet(f"{small_dir}/access_rules.parquet").count()
    assert rows.count() == exported == spark.read.options(header="true", multiLine="true", escape='"').csv(str(tmp_path / "export" / "rules")).count()


def test_exported_flows_are_packed_and_read_back_whole(spark, small_dir, tmp_path):
    flows = jobs.export_policy(spark, small_dir, name_prefix="DC", out=str(tmp_path))
    parts = list((tmp_path / "flows").glob("part-*"))
    assert parts and all(p.name.endswith(".csv.gz") for p in parts)
    wanted = jobs.explode_rules(spark, small_dir).where(F.col("name").startswith("DC"))
    columns = ["device", "position", "src", "dst", "port", "lo", "hi"]
    assert flows.select(*columns).exceptAll(wanted.select(*columns)).isEmpty() and flows.count() == wanted.count() > 0
