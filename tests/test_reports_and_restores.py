"""Reports and snapshots give back what was saved; the odd values are made up."""

from pyspark.sql import functions as F
from zonewarden.functions.ports import split_qualified


def test_protocol_without_ports(spark):
    values = spark.createDataFrame([("ICMP",), ("TCP:80",), ("any",)], "v string")
    got = {r.v: tuple(r.p) for r in values.select("v", split_qualified(F.col("v")).alias("p")).collect()}
    assert got == {"ICMP": ("ICMP", None, None), "TCP:80": ("TCP", 80, 80), "any": ("any", 0, 65535)}
