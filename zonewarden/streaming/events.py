"""Continuous ingestion of connection-event reports.

Reports arrive as files; each micro-batch is typed with the same narrow
expressions as the batch reader, then appended to a target table without
repeating any ``event_id``:

* within a batch, copies are dropped on ``event_id``;
* across batches, the batch is anti-joined with the target.  The target is
  partitioned by ``event_date`` (the day of ``first_packet``), and a copy of
  an event has the same ``first_packet``, so the anti-join reads only the
  partitions of the days present in the batch (a literal partition filter);
* the stream's checkpoint records which files were processed, so a restart
  resumes where it stopped, and a batch replayed after a failure finds its
  rows already present and appends nothing.

No watermark is used, so late rows are never dropped, and no per-key state is
kept in the state store: the target table itself is the record of what has
been seen.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewarden.sources.events import events_to_requests, type_events

DATE_COL = "event_date"


def _table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except Exception:
        return False


def append_new(batch: DataFrame, target: str, key: str = "event_id") -> None:
    """Append rows of ``batch`` whose ``key`` is not yet in ``target``.

    Only the target partitions of the days present in the batch are read: the
    batch's distinct days (a handful, bounded by the span of late arrivals)
    become a literal partition filter, which prunes the scan to those folders.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates([key]).persist()
    try:
        days = [r[0] for r in fresh.select(DATE_COL).distinct().collect()]
        if not days:
            return
        if _table_exists(spark, target):
            seen = spark.read.parquet(target).where(F.col(DATE_COL).isin(days)).select(DATE_COL, key)
            fresh_new = fresh.join(seen, [DATE_COL, key], "left_anti")
        else:
            fresh_new = fresh
        fresh_new.write.mode("append").partitionBy(DATE_COL).parquet(target)
    finally:
        fresh.unpersist()


def run_stream(spark: SparkSession, source: str, schema, transform: Callable[[DataFrame], DataFrame],
               target: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file now in ``source`` and return the target table.

    ``transform`` maps raw event rows to output rows that keep
    ``first_packet``-derived ``event_date``.  The query runs with an
    ``availableNow`` trigger, so it stops once caught up; calling it again
    later processes only files added since.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.parquet(source)
    out = transform(raw)
    q = (
        out.writeStream.foreachBatch(lambda df, _epoch: append_new(df, target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return read_target(spark, target, out.columns)


def read_target(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    """Rows of a target table without its partition column."""
    return spark.read.parquet(target).select(*[c for c in columns if c != DATE_COL])


def typed_with_date(raw: DataFrame) -> DataFrame:
    """Typed events plus their ``event_date`` partition value."""
    return type_events(raw).withColumn(DATE_COL, F.to_date("first_packet"))


def requests_with_date(rule_name: str, comment: str | None) -> Callable[[DataFrame], DataFrame]:
    """Transform of raw events into request rows for one rule, with ``event_date``."""
    def transform(raw: DataFrame) -> DataFrame:
        return events_to_requests(typed_with_date(raw), rule_name, comment, carry=(DATE_COL,))

    return transform
