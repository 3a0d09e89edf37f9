"""Structured Streaming over the order-history feed.

History rows arrive in any order and may be loaded weeks after the event,
so no watermark is used to drop late rows: repeated history ids are removed
by streaming de-duplication and the aggregates are kept in the state store
(update mode). Each micro-batch appends the aggregates it changed, tagged
with its batch id, to an output folder; the current result is, per key, the
row of the highest batch. A replayed batch (after a failure) appends rows
identical to those of its first attempt, so replays never change the result,
and the checkpoint folder makes a restart resume exactly where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargostat.config import DEFAULT_RULES, Rules
from cargostat.plans.order_line_fact import HISTORY_SCHEMA
from cargostat.sources.sinks import fresh_folder
from cargostat.sources.tables import table_path

LATE_LOAD_DAYS = 7


def history_stream(spark: SparkSession, path_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The history files under `path_glob` as a stream with the declared schema."""
    reader = spark.readStream.schema(HISTORY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path_glob)


def _append_batches(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(out)
    return write


def run_until_caught_up(updates: DataFrame, out: str, checkpoint: str) -> None:
    """Process everything available now, append changed aggregates to `out`, then stop."""
    query = (updates.writeStream.outputMode("update").foreachBatch(_append_batches(out))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def current_rows(spark: SparkSession, out: str, key: list[str]) -> DataFrame:
    """Per key, the aggregate row written by the highest batch."""
    rows = spark.read.parquet(out)
    value_cols = [c for c in rows.columns if c not in key and c != "batch_id"]
    latest = F.max_by(F.struct(*value_cols), F.col("batch_id"))
    return rows.groupBy(*key).agg(latest.alias("v")).select(*key, *[F.col(f"v.{c}").alias(c) for c in value_cols])


# --- latest state per line -------------------------------------------------

def line_state_updates(stream: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Streaming aggregate per line: latest request, promise and quantity, and distinct changes."""
    line_id = F.when(F.col("source_id") == rules.legacy_source_id, F.col("line_key")) \
        .otherwise(F.col("fulfilment_line_id").cast("string"))
    rows = stream.select(line_id.alias("line_id"), "history_id", "source_id", "event_ts", "request_ts",
                         "promise_ts", "ordered_qty").filter(F.col("line_id").isNotNull())
    latest = F.max_by(F.struct("source_id", "event_ts", "request_ts", "promise_ts", "ordered_qty"),
                      F.struct("event_ts", "history_id"))
    return (rows.dropDuplicates(["history_id"]).groupBy("line_id")
            .agg(latest.alias("s"), F.count("*").alias("event_count")))


def line_state_result(spark: SparkSession, out: str) -> DataFrame:
    cur = current_rows(spark, out, ["line_id"])
    return cur.select("line_id", F.col("s.source_id").alias("source_id"),
                      F.col("s.event_ts").alias("last_event_ts"), F.col("s.request_ts").alias("request_ts"),
                      F.col("s.promise_ts").alias("promise_ts"), F.col("s.ordered_qty").alias("ordered_qty"),
                      "event_count")


def stream_line_latest_state(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the per-line latest-state stream over the history feed and return the current result."""
    base = out or fresh_folder(spark, "line_latest_state")
    updates = line_state_updates(history_stream(spark, table_path(folder, "order_history") + "*"))
    run_until_caught_up(updates, f"{base}/rows", f"{base}/_checkpoint")
    return line_state_result(spark, f"{base}/rows")


# --- hourly change counts ---------------------------------------------------

def hourly_change_updates(stream: DataFrame, late_days: int = LATE_LOAD_DAYS) -> DataFrame:
    """Streaming counts per (event hour, user, line) of distinct changes and late-loaded changes."""
    late = F.col("loaded_ts") > F.timestamp_add("DAY", F.lit(late_days), F.col("event_ts"))
    rows = stream.select("history_id", F.date_trunc("hour", "event_ts").cast("timestamp_ntz").alias("hour"), "user_name",
                         "fulfilment_line_id", late.alias("late"))
    return (rows.dropDuplicates(["history_id"]).groupBy("hour", "user_name", "fulfilment_line_id")
            .agg(F.count("*").alias("changes"), F.count(F.when(F.col("late"), 1)).alias("late_rows")))


def hourly_change_result(spark: SparkSession, out: str) -> DataFrame:
    cur = current_rows(spark, out, ["hour", "user_name", "fulfilment_line_id"])
    return cur.groupBy("hour", "user_name").agg(
        F.sum("changes").cast("bigint").alias("changes"),
        F.count("fulfilment_line_id").alias("lines"),
        F.sum("late_rows").cast("bigint").alias("late_rows"))


def stream_hourly_change_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the hourly change-count stream over the history feed and return the current result."""
    base = out or fresh_folder(spark, "hourly_change_counts")
    updates = hourly_change_updates(history_stream(spark, table_path(folder, "order_history") + "*"))
    run_until_caught_up(updates, f"{base}/rows", f"{base}/_checkpoint")
    return hourly_change_result(spark, f"{base}/rows")
