"""JSON exports read back to the same rows as the tables they were written from."""

from __future__ import annotations

import os

import pytest

from zonewarden.sources.exports import EXPORT_SCHEMAS, read_export


@pytest.mark.parametrize("kind", sorted(EXPORT_SCHEMAS))
def test_json_export_round_trip(spark, odd_dir, tmp_path, kind):
    table = spark.read.parquet(os.path.join(odd_dir, f"{kind}.parquet"))
    path = str(tmp_path / kind)
    table.write.json(path)
    back = read_export(spark, kind, path)
    assert back.columns == table.columns
    assert back.count() == table.count()
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
