"""Sinks round-trip exactly, and the event stream survives restarts without repeats."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from zonewarden.streaming import events as stream


def test_stream_restart_appends_each_event_once(spark, small_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(small_dir, "conn_events.parquet"))
    ids = [r["event_id"] for r in raw.select("event_id").distinct().orderBy("event_id").limit(60).collect()]
    picked = raw.where(F.col("event_id").isin(ids)).dropDuplicates(["event_id"])
    first = picked.where(F.col("event_id") <= ids[39])
    # Second report repeats ten events of the first and adds twenty new ones.
    second = picked.where(F.col("event_id") > ids[29])
    inbox = tmp_path / "inbox"
    target, progress = str(tmp_path / "typed"), str(tmp_path / "progress")
    first.unionByName(first.limit(5)).coalesce(1).write.parquet(str(inbox / "batch1"))
    src = str(inbox / "*" / "*.parquet")
    out = stream.run_stream(spark, src, raw.schema, stream.typed_with_date, target, progress)
    assert out.count() == 40
    second.coalesce(1).write.parquet(str(inbox / "batch2"))
    out = stream.run_stream(spark, src, raw.schema, stream.typed_with_date, target, progress)
    assert out.count() == 60
    assert out.select("event_id").distinct().count() == 60
    # A run with nothing new changes nothing.
    out = stream.run_stream(spark, src, raw.schema, stream.typed_with_date, target, progress)
    assert out.count() == 60
