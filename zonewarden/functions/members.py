"""Rule members as spans of numbers, and an index that finds the spans holding a number by equality.

A span lies in the smallest aligned block that holds it, which has a prefix
length and a key.  A number can only lie in spans of the blocks that hold it,
one for each length, so that a range search becomes an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewarden.functions.addresses import IPV4_RE, computed_once, ipv4_to_long, prefix_key, v4_bounds_of_text
from zonewarden.functions.ports import MAX_PORT, split_qualified

ANY = "any"
ICMP = "ICMP"


def address_span(text: Column) -> Column:
    """``text, scope, lo, hi`` of an address member; a network with host bits set counts as that host."""
    first, last = F.substring_index(text, "-", 1), F.substring_index(text, "-", -1)
    is_range = text.contains("-") & first.rlike(IPV4_RE) & last.rlike(IPV4_RE)
    ends = lambda lo, hi: F.struct(lo.alias("lo"), hi.alias("hi"))
    of_block = computed_once(v4_bounds_of_text(text), lambda b: F.when(b["lo"] != b["address"], ends(b["address"], b["address"])).otherwise(
        ends(b["lo"], b["hi"])))
    bounds = F.when(is_range, ends(ipv4_to_long(first), ipv4_to_long(last))).otherwise(of_block)
    return computed_once(bounds, lambda b: F.struct(text.alias("text"), F.lit("ip").alias("scope"), b["lo"].alias("lo"), b["hi"].alias("hi")))


def port_span(text: Column) -> Column:
    """``text, scope, lo, hi`` of a port member; its scope is the protocol."""
    port = split_qualified(text)
    return F.struct(text.alias("text"), port["protocol"].alias("scope"), port["lo"].alias("lo"), port["hi"].alias("hi"))


def address_point(text: Column) -> Column:
    """``scope, n`` of a logged address; anything but IPv4 is a scope of its own, which only equal members share."""
    v4 = text.rlike(IPV4_RE)
    return F.struct(F.when(v4, F.lit("ip")).otherwise(text).alias("scope"),
                    F.when(v4, ipv4_to_long(text)).otherwise(F.lit(0).cast("long")).alias("n"))


def port_point(protocol: Column, port: Column) -> Column:
    """``scope, n`` of a logged protocol and port."""
    name = F.upper(protocol)
    return F.struct(name.alias("scope"), F.when(name == ICMP, F.coalesce(port, F.lit(0))).otherwise(port).cast("long").alias("n"))


def admitting_span(text: Column, ports: bool) -> Column:
    """``scope, lo, hi`` of the logged addresses or ports that a member admits; ``any`` and names that admit none have no ``lo``.

    ``ICMP`` and every ``1:...`` member admit all ICMP traffic.
    """
    if ports:
        icmp, span = (text == ICMP) | text.startswith("1:"), port_span(text)
        return F.struct(F.when(icmp, F.lit(ICMP)).otherwise(F.upper(span["scope"])).alias("scope"),
                        F.when(icmp, F.lit(0)).otherwise(span["lo"]).cast("long").alias("lo"),
                        F.when(icmp, F.lit(MAX_PORT)).otherwise(span["hi"]).cast("long").alias("hi"))
    span, v6 = address_span(text), text.contains(":")
    return F.struct(F.when(v6, text).otherwise(F.lit("ip")).alias("scope"), F.when(v6, F.lit(0)).otherwise(span["lo"]).cast("long").alias("lo"),
                    F.when(v6, F.lit(0)).otherwise(span["hi"]).cast("long").alias("hi"))


def _block_length(lo: Column, hi: Column) -> Column:
    differ = lo.bitwiseXOR(hi)
    return F.when(differ == 0, F.lit(32)).otherwise(F.lit(32) - F.length(F.bin(differ))).cast("int")


def _lookups(points: DataFrame, indexed: DataFrame, keys: list[str]) -> DataFrame:
    """``points``, once for each block length that ``indexed`` spans of the same ``keys`` and ``scope`` have."""
    lengths = indexed.groupBy(*keys, "scope").agg(F.collect_set("block_len").alias("lengths"))
    return points.where(F.col("n").isNotNull()).join(lengths, [*keys, "scope"]).withColumn("block_len", F.explode("lengths")).drop("lengths")


def spans_holding(points: DataFrame, spans: DataFrame, keys: list[str]) -> DataFrame:
    """All pairs of ``points`` (``keys``, ``scope``, ``n``) and the ``spans`` (``keys``, ``scope``, ``lo``, ``hi``) that hold them.

    The result has the columns of both.  A point is looked up at the block lengths, at most 33, that the spans of its own
    ``keys`` and ``scope`` have; one without such spans is not looked up at all.
    """
    indexed = spans.where(F.col("lo") <= F.col("hi")).withColumn("block_len", _block_length(F.col("lo"), F.col("hi"))).withColumn(
        "block", prefix_key(F.col("lo"), F.col("block_len")))
    probes = _lookups(points, indexed, keys).withColumn("block", prefix_key(F.col("n"), F.col("block_len")))
    found = probes.join(indexed, [*keys, "scope", "block_len", "block"])
    return found.where((F.col("lo") <= F.col("n")) & (F.col("n") <= F.col("hi"))).drop("block_len", "block", "lo", "hi")
