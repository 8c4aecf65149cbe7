"""CSV sheets read back to the same cells as the tables they were written from."""

from __future__ import annotations

import os

from zonewarden.sources import sheets


# Writing keeps surrounding whitespace, as hand-typed sheets have it.
WRITE = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
         "ignoreTrailingWhiteSpace": "false"}


def _cells(rows):
    return sorted(tuple("" if v is None else v for v in r) for r in rows)


def test_request_sheets_round_trip(spark, odd_dir, tmp_path):
    table = spark.read.parquet(os.path.join(odd_dir, "flow_requests.parquet"))
    cols = ["device", *sheets.REQUEST_COLUMNS]
    path = str(tmp_path / "sheets")
    table.select(*cols).write.options(**WRITE).csv(path)
    back = sheets.read_request_sheets(spark, path)
    assert back.count() == table.count()
    assert back.select("row_id").distinct().count() == table.count()
    assert _cells(back.select(*cols).collect()) == _cells(table.select(*cols).collect())


def test_columns_go_by_each_sheets_own_header(spark, tmp_path):
    """Two made-up sheets whose columns are in different order, one lacking a column."""
    (tmp_path / "a one.csv").write_text("Source,Destination,Protocol\n10.0.0.1,10.0.0.2,TCP\n")
    (tmp_path / "b.csv").write_text("Destination,Source\n10.0.0.4,10.0.0.3\n")
    got = sheets.read_sheet(spark, str(tmp_path)).collect()
    assert sorted((r.source, r.destination, r.protocol) for r in got) == [
        ("10.0.0.1", "10.0.0.2", "TCP"), ("10.0.0.3", "10.0.0.4", None)]
