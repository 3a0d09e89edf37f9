"""From raw documents to shuffled training shards: each stage reads what the one before it kept.

    run(spark, folder)

applies the stages to `documents.parquet` in the folder, which also holds `labels` and `benchmark`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargostat.llm.benchmark_leaks import benchmark_leaks
from cargostat.llm.frames import read
from cargostat.llm.near_duplicates import near_duplicate_classes
from cargostat.llm.shuffled_shards import shuffle_into_shards, text_bytes
from cargostat.llm.source_mixing import mix_sources, words_of
from cargostat.llm.toxic_clauses import THRESHOLD, fit_grammar, score_toxicity
from cargostat.sources.sinks import fresh_folder


def with_key(docs: DataFrame) -> DataFrame:
    """Rows with a key of doc_id and text, which is never null: a doc_id may be missing or stand for several texts."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def by_key(docs: DataFrame) -> DataFrame:
    """Key, under the name doc_id, and text: what a decision on single rows needs."""
    return with_key(docs).select(F.col("row_key").alias("doc_id"), "text")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows whose key is not among the doc_ids of `rejected`."""
    return with_key(docs).join(rejected.select(F.col("doc_id").alias("row_key")).distinct(), "row_key", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    grammar = fit_grammar(docs, read(spark, sf_dir, "labels", "doc_id", "toxic"))
    return without(docs, score_toxicity(by_key(docs), grammar).where(F.col("score") >= THRESHOLD))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest doc_id; those without doc_id come last."""
    groups = near_duplicate_classes(by_key(docs)).select(F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    kept = groups.join(with_key(docs).select("row_key", "doc_id").distinct(), "row_key").groupBy("component_id").agg(
        F.min(order).alias("first")).select("first.row_key")
    return with_key(docs).join(kept, "row_key").dropDuplicates(["row_key"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without(docs, benchmark_leaks(by_key(docs), read(spark, sf_dir, "benchmark", "item_id", "text")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, those of underweight sources repeated up to their target weight."""
    return mix_sources(docs, words_of()).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row with its shard and its slot there."""
    return shuffle_into_shards(docs, text_bytes())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to documents, writing what each keeps to the shared folder; returns the sharded rows."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        target = fresh_folder(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, sf_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
