"""Chain-following queries over order lines, each taking (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargostat.operators import lineage as G
from cargostat.sources.tables import Tables


def return_chain_root(spark: SparkSession, folder: str) -> DataFrame:
    return G.return_chain_root(Tables(spark, folder).order_lines)


def split_line_root(spark: SparkSession, folder: str) -> DataFrame:
    return G.split_line_root(Tables(spark, folder).order_lines)
