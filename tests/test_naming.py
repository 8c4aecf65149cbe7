"""Names in place of values, on a made-up catalog and made-up rules."""

from zonewarden import jobs
from zonewarden.sources import event_files

NAMES = "device string, kind string, value string, name string, object_id string, type string"
GROUPS = "device string, kind string, members array<string>, name string, object_id string, type string"


def test_staged_rules_hold_no_long_list(spark, small_dir, tmp_path):
    rows = jobs.stage_rules(spark, small_dir, min_size=4, out=str(tmp_path / "staged")).collect()
    lists = [getattr(r, c) for r in rows for c in ("source_names", "destination_names", "port_names")]
    assert rows and all(0 < len(names) < 4 for names in lists) and all(r.comment for r in rows)
    written = spark.read.option("header", True).csv(str(tmp_path / "staged" / "new_groups")).select("name").collect()
    catalog = {r.name for r in jobs.load_catalog(spark, small_dir).where("kind like '%_group'").collect()} | {r.name for r in written}
    assert {names[0] for names in lists if names[0].startswith("PLAN_")} <= catalog


def test_request_rows_of_reports_are_numbered_by_report_and_row(spark):
    rows = spark.createDataFrame([(7, 2, "a"), (3, 9, "b"), (7, 1, "c"), (3, 4, "d"), (8, 1, "e")], "report_id long, row_no long, source string")
    for column in ("device", "destination", "service", "port_range_low", "port_range_high", "protocol", "comments"):
        rows = rows.withColumn(column, rows.source)
    assert sorted((r.row_id, r.source) for r in event_files.numbered(rows).collect()) == [(1, "d"), (2, "b"), (3, "c"), (4, "a"), (5, "e")]
