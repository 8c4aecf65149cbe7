"""Saved connection-event report files, HTML or CSV, as request rows for planning.

Each row of the input is one whole file.  A small parser turns a file into its
rows of cells; finding titles, choosing a rule's events and cleaning cells are
column expressions.
"""

from __future__ import annotations

import csv
import io
from html.parser import HTMLParser

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewarden.functions.text import strip_ws
from zonewarden.session import materialize
from zonewarden.sources.events import DEFAULT_SERVICE, leading_int

RULE_TITLE = "Access Control Rule"
# Report titles that fill the fields of a request, unless a caller maps others.
REQUEST_TITLES = {
    "source": "Initiator IP",
    "destination": "Responder IP",
    "service": "Application Protocol",
    "port_range_high": "Destination Port / ICMP Code",
    "protocol": "Protocol",
}


class _FirstTable(HTMLParser):
    """Collects the cells of a page's first table."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.rows: list[list[str]] = []
        self.inside = self.done = self.in_cell = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "table":
            self.inside = not self.done
        elif self.inside and tag == "tr":
            self.rows.append([])
            self.in_cell = False
        elif self.inside and tag in ("td", "th") and self.rows:
            self.rows[-1].append("")
            self.in_cell = True

    def handle_endtag(self, tag: str) -> None:
        if tag == "table" and self.inside:
            self.inside, self.done = False, True
        if tag in ("td", "th", "tr", "table"):
            self.in_cell = False

    def handle_data(self, data: str) -> None:
        if self.in_cell:
            self.rows[-1][-1] += data


def file_rows(file_name: str, body: str | None) -> list[list[str]]:
    """Rows of cells of a report: the first table of an ``.html`` file, else all CSV records but blank lines."""
    if ".html" in (file_name or ""):
        page = _FirstTable()
        page.feed(body or "")
        page.close()
        return page.rows
    csv.field_size_limit(1 << 30)
    return [row for row in csv.reader(io.StringIO((body or "").lstrip("\ufeff"), newline="")) if row]


def _cell(title: str) -> Column:
    """The trimmed cell under ``title``, NULL where it is empty or missing."""
    at = F.array_position("titles", F.lit(title)).cast("int")
    text = strip_ws(F.get("cells", at - 1))
    return F.when(text != "", text)


def requests_from_reports(reports: DataFrame, rule_name: str, comment: str | None,
                          titles: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Request rows for the events that reports list for ``rule_name``, and the reports that can't be used.

    ``reports``: ``report_id, device, file_name, body``.  ``titles`` maps
    request fields to report titles, in place of those of
    :data:`REQUEST_TITLES`.  The first row of a report holds its titles, in any
    order; ``row_no`` counts the rows after it.  Unusable reports have a
    ``reason``: no table, or the titles they lack.
    """
    titles = REQUEST_TITLES | (titles or {})
    needed = F.array(*[F.lit(t) for t in dict.fromkeys([RULE_TITLE, *titles.values()])])
    parse = F.udf(lambda name, body: file_rows(name, body), "array<array<string>>")
    parsed = materialize(reports.select("report_id", "device", "file_name", parse("file_name", "body").alias("rows")))
    parsed = parsed.withColumn("titles", F.transform(F.get("rows", F.lit(0)), strip_ws))
    parsed = parsed.withColumn("lacks", F.array_except(needed, F.coalesce("titles", F.array().cast("array<string>"))))
    unusable = parsed.where(F.size("lacks") > 0).select(
        "report_id", "device", "file_name",
        F.when(F.col("titles").isNull(), F.lit("no table"))
        .otherwise(F.concat(F.lit("lacks "), F.array_join("lacks", ", "))).alias("reason"),
    )
    rows = parsed.where(F.size("lacks") == 0).select(
        "report_id", "device", "titles", F.posexplode("rows").alias("row_no", "cells"))
    found = rows.where((F.col("row_no") > 0) & (_cell(RULE_TITLE) == rule_name)).select(
        "report_id",
        F.col("row_no").cast("long").alias("row_no"),
        "device",
        _cell(titles["source"]).alias("source"),
        _cell(titles["destination"]).alias("destination"),
        F.coalesce(_cell(titles["service"]), F.lit(DEFAULT_SERVICE)).alias("service"),
        F.lit(None).cast("string").alias("port_range_low"),
        leading_int(_cell(titles["port_range_high"])).cast("string").alias("port_range_high"),
        F.upper(_cell(titles["protocol"])).alias("protocol"),
        F.lit(comment).cast("string").alias("comments"),
    )
    return found, unusable


def numbered(rows: DataFrame) -> DataFrame:
    """Request rows of reports in the request-sheet layout, ``row_id`` counting from 1 by report, then row.

    Each report's numbers start after the rows of the reports before it, so only one count
    per report is ever sorted in one place.
    """
    rank = F.row_number().over(Window.partitionBy("report_id").orderBy("row_no"))
    counts = rows.groupBy("report_id").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("report_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return rows.withColumn("rank", rank).join(counts.select("report_id", before.alias("before")), "report_id").select(
        (F.col("before") + F.col("rank")).cast("long").alias("row_id"), "device", "source", "destination", "service", "port_range_low",
        "port_range_high", "protocol", "comments", F.lit(None).cast("string").alias("policy_name"))
