"""Load the exported tables of a fleet from one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonewarden.session import join_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet``.

    Catalyst prunes columns and pushes filters into this scan, so callers
    select only what they use.
    """
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))
