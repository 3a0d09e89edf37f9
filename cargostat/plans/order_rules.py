"""Order-line rule queries and order-line reports, each taking (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargostat.config import DEFAULT_RULES as R
from cargostat.functions.columns import hours_between, is_cancelled, month_start
from cargostat.operators import lookups as L
from cargostat.operators import orders as O
from cargostat.sources.sinks import fresh_folder, overwrite_table
from cargostat.sources.tables import Tables

KEY = "fulfilment_line_id"


def line_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return O.line_amounts(Tables(spark, folder).order_lines)


def line_quantities(spark: SparkSession, folder: str) -> DataFrame:
    return O.line_quantities(Tables(spark, folder).order_lines)


def line_flags(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return O.line_flags(t.order_lines, t.order_headers, R)


def summarize_active_holds(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return O.summarize_active_holds(t.order_lines, t.order_holds, R.holds_as_of)


def line_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return O.line_lifecycle(t.order_lines, t.order_headers, t.order_holds, R.holds_as_of, R)


def classify_transaction(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return O.classify_transaction(t.order_lines, t.order_headers, R)


def convert_units(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return O.convert_units(t.order_lines, t.products)


def root_line_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return O.root_line_amounts(Tables(spark, folder).order_lines)


def cost_and_margin(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return O.cost_and_margin(t.order_lines, t.order_headers, R)


def end_customer_key(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return O.end_customer_key(t.order_lines, t.products, R)


def trace_return_origin(spark: SparkSession, folder: str) -> DataFrame:
    return O.trace_return_origin(Tables(spark, folder).order_lines)


def sales_territory(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return O.sales_territory(t.order_lines, t.customer_sites, t.plants, R)


def date_time_keys(spark: SparkSession, folder: str) -> DataFrame:
    return O.date_time_keys(Tables(spark, folder).order_lines)


def line_hash_key(spark: SparkSession, folder: str) -> DataFrame:
    return O.line_hash_key(Tables(spark, folder).order_lines)


def resolve_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.resolve_surrogate_keys(t.order_lines, t.customer_sites, t.products, t.plants)


def resolve_destination_key(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.resolve_destination_key(t.order_lines, t.order_headers, t.customer_sites)


def validate_order_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Write every failing (line, rule) to a quarantine table and return what was written."""
    t = Tables(spark, folder)
    failed = L.validate_order_lines(t.order_lines, t.customer_sites, t.products, t.plants)
    target = quarantine or fresh_folder(spark, "line_quarantine")
    overwrite_table(failed, target)
    return spark.read.parquet(target)


def operational_backlog_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Open shippable quantity and value by plant and requested planning week."""
    t = Tables(spark, folder)
    lines = O.with_header(t.order_lines, t.order_headers,
                          {"open_flag": "header_open_flag", "cancelled_flag": "header_cancelled_flag"})
    flags = O.line_flag_columns(R)
    backlog = lines.filter(flags["operational_backlog_flag"] == "Y") \
        .withColumn("net_amount", O.line_amounts_columns()["net_amount"])
    backlog = L.assign_week(backlog, L.week_days(t.planning_weeks), F.col("request_ts"), "request")
    return (backlog.groupBy("plant_code", F.col("request_year").alias("planning_year"),
                            F.col("request_week").alias("planning_week"))
            .agg(F.count("*").alias("backlog_lines"), F.sum("ordered_qty").alias("backlog_qty"),
                 F.sum("net_amount").alias("backlog_net_amount")))


def fill_rate_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """Shipped-to-ordered fill rate per product family and request month (cancelled lines left out)."""
    t = Tables(spark, folder)
    lines = t.order_lines.filter(~F.coalesce(is_cancelled("line_status", R), F.lit(False)))
    lines = L.lookup(lines, t.products, "item_code", "item_code", {"family": "family"})
    agg = lines.groupBy("family", month_start("request_ts").alias("month")).agg(
        F.sum("ordered_qty").alias("ordered"), F.sum("shipped_qty").alias("shipped"))
    return agg.withColumn("fill_rate", F.when(F.col("ordered") != 0, F.col("shipped") / F.col("ordered")))


def hold_duration_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """How many holds of each code were placed and how long the closed ones lasted, in hours."""
    h = Tables(spark, folder).order_holds
    closed = F.col("hold_start_ts").isNotNull() & F.col("hold_end_ts").isNotNull()
    hours = hours_between("hold_start_ts", "hold_end_ts")
    return h.groupBy("hold_code").agg(
        F.count("*").alias("holds"),
        F.count(KEY).alias("line_holds"),
        F.count(F.when(closed, 1)).alias("closed_holds"),
        F.avg(F.when(closed, hours)).alias("mean_hours"),
        F.max(F.when(closed, hours)).alias("max_hours"),
    )
