"""Two-pass external shuffle: scatter records into memory-sized buckets, then shuffle each bucket and write it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargostat.llm.frames import read
from cargostat.sources.sinks import fresh_folder

SHARDS = 24
SEED = 17
BUCKET_BYTES = 16 << 20
#: Buckets that one task shuffles, one after the other.
BUCKETS_A_TASK = 4


def shard_of(key: Column, shards: int) -> Column:
    """The shard whose hash with the key is highest, so that one shard more takes keys only into itself."""
    return F.array_max(F.array(*[F.struct(F.xxhash64(key, F.lit(j), F.lit(SEED)).alias("bid"), F.lit(j).alias("shard"))
                                 for j in range(shards)])).getField("shard")


def shuffle_into_shards(records: DataFrame, size: Column, key: str = "doc_id", shards: int = SHARDS,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Deal records to shards by key and put each shard in random order: adds shard and slot (gapless from 0).

    Pass one scatters records by a seeded hash into buckets of about `bucket_bytes` (by `size`, the
    bytes a record takes); pass two shuffles each bucket in memory (Fisher-Yates, seeded). A bucket
    starts in its shard where the buckets before it end, which needs only their row counts. Null
    keys and repeated rows are dealt like others; columns already named shard or slot are replaced.
    """
    spark = records.sparkSession
    records = records.drop("shard", "slot")
    total = records.agg(F.sum(size)).first()[0] or 0
    buckets = int(total // (shards * bucket_bytes)) + 1
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), shards * buckets // BUCKETS_A_TASK)
    place = [shard_of(F.col(key), shards).alias("shard"),
             F.pmod(F.xxhash64(F.col(key), size, F.lit(SEED)), F.lit(buckets)).alias("bucket")]

    before = Window.partitionBy("shard").orderBy("bucket")
    starts = records.select(*place).groupBy("shard", "bucket").count().select(
        "shard", "bucket", (F.sum("count").over(before) - F.col("count")).alias("start"))
    shuffled = records.select(*place, F.struct(*records.columns).alias("record")).repartition(tasks, "shard", "bucket").groupBy(
        "shard", "bucket").agg(F.sort_array(F.collect_list("record")).alias("sorted")).select(
        "shard", "bucket", F.shuffle("sorted", SEED).alias("records"))
    return shuffled.join(starts, ["shard", "bucket"]).select("shard", "start", F.posexplode("records").alias("at", "record")).select(
        "record.*", "shard", (F.col("start") + F.col("at")).alias("slot"))


def write_shards(sharded: DataFrame, target: str) -> None:
    """One folder for each shard; rows stand in slot order within a file."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(target)


def text_bytes(text: str = "text") -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shuffled shards; per document read back: shard, slot, checksum, and its shard if there were one more."""
    target = fresh_folder(spark, "shards")
    write_shards(shuffle_into_shards(read(spark, folder, "documents", "*"), text_bytes()), target)
    return spark.read.parquet(target).select(
        "doc_id", text_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))
