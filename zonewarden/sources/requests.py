"""Request sheets: raw rows to validated flows.

A request row asks for traffic from ``source`` to ``destination`` on a port
range and protocol.  Sheets are typed by hand, so every reader here keeps every
row and says why a row is unusable instead of guessing.  All steps are narrow
(no shuffle): they can run directly on a streaming source as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewarden.functions.addresses import with_address
from zonewarden.functions.fence import fence
from zonewarden.functions.ports import clean_bound, with_port_pair
from zonewarden.functions.text import clean_cell, clean_protocol, clean_service

ACCEPTED_PROTOCOLS = ("TCP", "UDP", "ANY")
REQUEST_COLUMNS = (
    "row_id", "device", "source", "destination", "service", "protocol", "port",
    "comments", "policy_name",
)


# DuckDB SQL stating the result of clean_requests, written independently as a check.
CLEAN_REQUESTS_SQL = r"""
WITH t AS (
  SELECT row_id, device,
         nullif(nullif(regexp_replace(source, '^\s+|\s+$', '', 'g'), ''), 'nan') AS source,
         nullif(nullif(regexp_replace(destination, '^\s+|\s+$', '', 'g'), ''), 'nan') AS destination,
         nullif(nullif(regexp_replace(service, '^\s+|\s+$', '', 'g'), ''), 'nan') AS service,
         nullif(nullif(regexp_replace(port_range_low, '^\s+|\s+$', '', 'g'), ''), 'nan') AS lo,
         nullif(nullif(regexp_replace(port_range_high, '^\s+|\s+$', '', 'g'), ''), 'nan') AS hi,
         regexp_replace(upper(nullif(nullif(regexp_replace(protocol, '^\s+|\s+$', '', 'g'), ''), 'nan')),
                        '[^A-Za-z0-9]+', '_', 'g') AS proto,
         nullif(nullif(regexp_replace(comments, '^\s+|\s+$', '', 'g'), ''), 'nan') AS comments,
         nullif(nullif(regexp_replace(policy_name, '^\s+|\s+$', '', 'g'), ''), 'nan') AS policy_name
  FROM flow_requests
)
SELECT row_id, device, source, destination,
       regexp_replace(service, '[^A-Za-z0-9]+', '_', 'g') AS service,
       nullif(nullif(regexp_replace(regexp_replace(lo, '\.0.*$', ''), '^\s+|\s+$', '', 'g'), ''), 'nan')
         AS port_range_low,
       nullif(nullif(regexp_replace(regexp_replace(hi, '\.0.*$', ''), '^\s+|\s+$', '', 'g'), ''), 'nan')
         AS port_range_high,
       CASE WHEN starts_with(proto, 'TCP') OR starts_with(proto, 'UDP') THEN split_part(proto, '_', 1)
            ELSE proto END AS protocol,
       comments, policy_name
FROM t
WHERE source IS NOT NULL
"""

# DuckDB SQL stating the result of split_protocols, over the clean_requests rows.
SPLIT_PROTOCOLS_SQL = r"""
SELECT row_id, substring(protocol, 1, 3) AS protocol,
       coalesce(substring(protocol, 1, 3) IN ('TCP', 'UDP', 'ANY'), false) AS accepted
FROM (""" + CLEAN_REQUESTS_SQL + r""")
"""

# DuckDB SQL stating the result of normalize_ports.
NORMALIZE_PORTS_SQL = r"""
WITH b AS (
  SELECT row_id,
         nullif(nullif(regexp_replace(regexp_replace(
           nullif(nullif(regexp_replace(port_range_low, '^\s+|\s+$', '', 'g'), ''), 'nan'),
           '\.0.*$', ''), '^\s+|\s+$', '', 'g'), ''), 'nan') AS l,
         nullif(nullif(regexp_replace(regexp_replace(
           nullif(nullif(regexp_replace(port_range_high, '^\s+|\s+$', '', 'g'), ''), 'nan'),
           '\.0.*$', ''), '^\s+|\s+$', '', 'g'), ''), 'nan') AS h
  FROM flow_requests
), n AS (
  SELECT row_id,
         (l IS NULL OR l IN ('0', '65535') OR lower(l) = 'any')
           AND (h IS NULL OR h IN ('0', '65535') OR lower(h) = 'any') AS wild,
         CASE WHEN regexp_full_match(coalesce(l, h), '[0-9]+') AND TRY_CAST(coalesce(l, h) AS INTEGER) <= 65535
              THEN TRY_CAST(coalesce(l, h) AS INTEGER) END AS lo_n,
         CASE WHEN regexp_full_match(coalesce(h, l), '[0-9]+') AND TRY_CAST(coalesce(h, l) AS INTEGER) <= 65535
              THEN TRY_CAST(coalesce(h, l) AS INTEGER) END AS hi_n
  FROM b
), v AS (
  SELECT *, coalesce(lo_n IS NOT NULL AND hi_n IS NOT NULL AND lo_n <= hi_n, false) AS ok FROM n
)
SELECT row_id,
       CASE WHEN wild THEN 'any'
            WHEN ok AND lo_n = hi_n THEN CAST(lo_n AS VARCHAR)
            WHEN ok THEN CAST(lo_n AS VARCHAR) || '-' || CAST(hi_n AS VARCHAR) END AS port,
       CASE WHEN wild THEN 0 WHEN ok THEN lo_n END AS lo,
       CASE WHEN wild THEN 65535 WHEN ok THEN hi_n END AS hi,
       wild OR ok AS valid
FROM v
"""


def _optional(df: DataFrame, name: str):
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def clean_requests(raw: DataFrame) -> DataFrame:
    """Drop rows without a source and canonicalise text cells.

    Cells are trimmed (``nan`` is NULL); service and protocol have punctuation
    runs turned into ``_``, a TCP/UDP protocol keeps its first token; port
    bounds lose a trailing ``.0``.  Addresses are only trimmed here.
    """
    return raw.select(
        "row_id",
        "device",
        clean_cell(F.col("source")).alias("source"),
        clean_cell(F.col("destination")).alias("destination"),
        clean_service(F.col("service")).alias("service"),
        clean_bound(F.col("port_range_low")).alias("port_range_low"),
        clean_bound(F.col("port_range_high")).alias("port_range_high"),
        clean_protocol(F.col("protocol")).alias("protocol"),
        clean_cell(_optional(raw, "comments")).alias("comments"),
        clean_cell(_optional(raw, "policy_name")).alias("policy_name"),
    ).where(F.col("source").isNotNull())


def normalize_addresses(raw: DataFrame, sides=("source", "destination")) -> DataFrame:
    """One row per request row and side with the canonical address.

    Columns ``row_id, side, raw, value, valid, is_net``.  Invalid or missing
    cells give NULL ``value`` and ``valid`` false.
    """
    stacked = raw.select(
        "row_id",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("raw")) for s in sides])
        ).alias("c"),
    ).select("row_id", "c.side", "c.raw")
    return with_address(stacked, "raw", "a").select(
        "row_id",
        "side",
        "raw",
        F.col("a_value").alias("value"),
        F.col("a_valid").alias("valid"),
        F.coalesce(F.col("a_kind").isin("net", "net6"), F.lit(False)).alias("is_net"),
    )


def normalize_ports(raw: DataFrame) -> DataFrame:
    """One row per request row: ``row_id, port, lo, hi, valid``."""
    return with_port_pair(raw, "port_range_low", "port_range_high", "p").select(
        "row_id",
        F.col("p_port").alias("port"),
        F.col("p_lo").alias("lo"),
        F.col("p_hi").alias("hi"),
        F.col("p_valid").alias("valid"),
    )


def split_protocols(cleaned: DataFrame) -> DataFrame:
    """Mark each cleaned request as supported (TCP, UDP or ANY) or rejected.

    The protocol is cut to three characters first, as the controller does.
    Returns ``row_id, protocol, accepted``; accepted plus rejected rows equal
    the input.
    """
    cut = F.substring(F.col("protocol"), 1, 3)
    return cleaned.select(
        "row_id",
        cut.alias("protocol"),
        F.coalesce(cut.isin(*ACCEPTED_PROTOCOLS), F.lit(False)).alias("accepted"),
    )


ADDRESS_PARTS = ("value", "valid", "kind", "lo", "hi", "len")


def ingest_requests(raw: DataFrame, keep_parsed: bool = False) -> DataFrame:
    """Validate every raw request row into a flow with a status and reason.

    ``status`` is ``ok`` or ``rejected``; ``reason`` is the first failing check
    of ``no_source``, ``bad_source``, ``bad_destination``, ``bad_protocol``,
    ``bad_port``.  A failing field is NULL while the others are still formed,
    so a reviewer sees the whole row.  With ``keep_parsed`` the parsed address
    columns (``src_kind``, ``src_lo``, ``src_hi``, ``src_len`` and the same for
    ``dst``) and the numeric port bounds are kept for later joins.
    """
    df = raw.withColumn("_src_raw", clean_cell(F.col("source")))
    df = with_address(df, "source", "src")
    df = with_address(df, "destination", "dst")
    df = with_port_pair(df, "port_range_low", "port_range_high", "pp")
    df = df.withColumn("_proto", clean_protocol(F.col("protocol")))
    proto_ok = F.coalesce(F.col("_proto").isin(*ACCEPTED_PROTOCOLS), F.lit(False))
    df = df.withColumn(
        "reason",
        F.when(F.col("_src_raw").isNull(), F.lit("no_source"))
        .when(~F.col("src_valid"), F.lit("bad_source"))
        .when(~F.col("dst_valid"), F.lit("bad_destination"))
        .when(~proto_ok, F.lit("bad_protocol"))
        .when(~F.col("pp_valid"), F.lit("bad_port")),
    )
    parsed = []
    if keep_parsed:
        parsed = [F.col(f"{side}_{part}") for side in ("src", "dst") for part in ("kind", "lo", "hi", "len")]
        parsed += [F.col("pp_lo").alias("port_lo"), F.col("pp_hi").alias("port_hi")]
    out = df.select(
        "row_id",
        "device",
        F.col("src_value").alias("source"),
        F.col("dst_value").alias("destination"),
        clean_service(F.col("service")).alias("service"),
        F.when(proto_ok, F.col("_proto")).alias("protocol"),
        F.col("pp_port").alias("port"),
        clean_cell(_optional(raw, "comments")).alias("comments"),
        clean_cell(_optional(raw, "policy_name")).alias("policy_name"),
        F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        *parsed,
    )
    return fence(out, ["status", "reason"])


def accepted_requests(ingested: DataFrame) -> DataFrame:
    """Only the rows of :func:`ingest_requests` with status ``ok``."""
    return ingested.where(F.col("status") == "ok")


def rejected_protocols(raw: DataFrame) -> DataFrame:
    """Protocols that requests name but that are not supported, with ``n_requests`` per device."""
    named = raw.select("device", clean_protocol(F.col("protocol")).alias("protocol"))
    return (named.where(~F.coalesce(F.col("protocol").isin(*ACCEPTED_PROTOCOLS), F.lit(False)))
            .groupBy("device", "protocol").agg(F.count(F.lit(1)).alias("n_requests")))


def tag_changes(accepted: DataFrame) -> DataFrame:
    """Mark change requests: ``is_add`` is 1 when the comment is exactly ``add``."""
    return accepted.select(
        "row_id",
        F.when(F.col("comments") == "add", F.lit(1)).otherwise(F.lit(0)).alias("is_add"),
    )
