"""Connected components of a link table, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewarden.session import materialize


def _state(links: DataFrame) -> tuple:
    """Number of links and an order-free digest of them: equal for equal tables."""
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return tuple(row)


def connected(links: DataFrame) -> DataFrame:
    """For every value in ``links`` (a, b) the smallest value that links lead to: columns member, component.

    Links turn into stars by two steps that keep what is connected: every value hands its larger neighbours to the
    smallest value around it, then its smaller ones.  Each round shortens long chains by far more than one link, and
    is checkpointed.  A value without links to others does not appear.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    before = _state(links)
    while True:
        both = links.union(links.select(F.col("b"), F.col("a")).toDF("a", "b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .union(least.select("a", F.col("least").alias("b"))).distinct())
        links = materialize(smaller)
        after = _state(links)
        if after == before:
            break
        before = after
    return (links.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "member")
            .union(links.select("b", F.col("b")).distinct()))
