"""Small DataFrame helpers the text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargostat.sources.sinks import ensure_checkpoint_dir
from cargostat.sources.tables import scan_table


def read(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    return scan_table(spark, folder, table).select(*columns)


def keep_result(df: DataFrame) -> DataFrame:
    """Compute once and keep in the shared checkpoint folder, so a lost executor loses nothing."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def components(edges: DataFrame) -> DataFrame:
    """Connected components of (a, b) links: one row (id, component) per linked vertex, component = smallest id.

    Alternates large-star and small-star steps: each vertex hands its neighbours over to its
    smallest neighbour until every component is a star, in a number of steps that grows with
    the logarithm of the longest path. Only pairs of ids move; nothing is collected.
    """
    links = keep_result(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("u <> v").distinct())
    state = None
    while state != (state := links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()):
        both = links.union(links.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        links = keep_result(small.select("e.*").where("u <> v").distinct())
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        links.select("v", "v").distinct())
