"""CSV sheets as people and devices hand them over.

Request sheets, service correction lists, hit-count reports and connection
event reports often arrive as CSV files rather than tables.  These readers
load them with every cell as text (no type inference, so ``8080.0``, ``nan``
and ``-`` reach the cleaning steps as typed), normalise header names to
``snake_case``, and give the result the column names the other readers
expect.  A folder or glob of many sheets is read in parallel like any other
file source.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewarden.sources.events import REPORT_TITLES

# Quoted cells may hold commas, quotes and line breaks.
SHEET_OPTIONS = {
    "header": "true", "inferSchema": "false", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
REQUEST_COLUMNS = ("source", "destination", "service", "port_range_low", "port_range_high", "protocol",
                   "comments", "policy_name")


def header_name(title: str) -> str:
    """``Source Port / ICMP Type`` -> ``source_port_icmp_type``."""
    return re.sub(r"[^0-9a-z]+", "_", title.strip().lower()).strip("_")


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files at ``path``, those with the same first line together."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                         F.col("_metadata.file_block_start").alias("start"),
                                         F.monotonically_increasing_id().alias("line"))
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    groups = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header").collect()
    return [[unquote(f) for f in g.files] for g in groups]


def read_sheet(spark: SparkSession, path: str, renames: dict[str, str] | None = None) -> DataFrame:
    """Every cell of the CSV files at ``path`` as text, headers in ``snake_case``.

    ``renames`` maps normalised header names to the names callers expect.
    ``sheet`` holds the file each row came from.  Files may differ in columns and
    their order: cells go by the header of their own file, and a column that a
    file lacks is NULL in its rows.
    """
    renames, sheets = renames or {}, None
    for files in _files_by_header(spark, path) or [path]:
        df = spark.read.options(**SHEET_OPTIONS).csv(files)
        cols = [F.col(f"`{c}`").cast("string").alias(renames.get(header_name(c), header_name(c))) for c in df.columns]
        df = df.select(*cols, F.input_file_name().alias("sheet"))
        sheets = df if sheets is None else sheets.unionByName(df, allowMissingColumns=True)
    return sheets


def read_request_sheets(spark: SparkSession, path: str, device: str | None = None) -> DataFrame:
    """Request sheets in the request-table layout.

    ``row_id`` increases in sheet order and is unique across all files read
    together.  Sheets without a ``device`` column take ``device``.  Missing
    optional columns (``comments``, ``policy_name``) are NULL.
    """
    df = read_sheet(spark, path)
    if "device" not in df.columns:
        df = df.withColumn("device", F.lit(device).cast("string"))
    for c in REQUEST_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df.select(F.monotonically_increasing_id().alias("row_id"), "device", "sheet", *REQUEST_COLUMNS)


def read_correction_list(spark: SparkSession, path: str) -> DataFrame:
    """A service correction list: ``fix_id`` in list order, then service, port bounds and protocol."""
    df = read_sheet(spark, path)
    for c in ("port_range_high",):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df.select(F.monotonically_increasing_id().alias("fix_id"), "service", "port_range_low",
                     "port_range_high", "protocol")


def read_hit_count_report(spark: SparkSession, path: str, device: str | None = None,
                          policy: str | None = None) -> DataFrame:
    """A hit-count report: ``rule_name``, ``hit_count``, ``last_hit`` as text, with device and policy.

    ``device`` and ``policy`` fill in when the report has no such columns
    (a report usually covers one policy of one device).
    """
    df = read_sheet(spark, path, {"name": "rule_name", "hit_count": "hit_count", "last_hit_time": "last_hit"})
    if "device" not in df.columns:
        df = df.withColumn("device", F.lit(device).cast("string"))
    if "policy" not in df.columns:
        df = df.withColumn("policy", F.lit(policy).cast("string"))
    if "last_hit" not in df.columns:
        df = df.withColumn("last_hit", F.lit(None).cast("string"))
    return df.select(F.monotonically_increasing_id().alias("report_row"), "device", "policy", "rule_name",
                     "hit_count", "last_hit")


def read_event_report(spark: SparkSession, path: str) -> DataFrame:
    """A connection-event report with its titled columns under the event-table names."""
    return read_sheet(spark, path, {header_name(t): f for t, f in REPORT_TITLES})
