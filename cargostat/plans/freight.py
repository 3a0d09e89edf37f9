"""Freight allocation queries and the allocation job, each taking (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargostat.functions.columns import month_start, norm
from cargostat.operators import allocation as A
from cargostat.operators.lookups import lookup
from cargostat.sources.sinks import add_audit_columns, append_rows, fresh_folder
from cargostat.sources.tables import Tables

KEY = A.SHIPMENT_KEY


def _base(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.allocation_base(t.shipments, t.shipment_lines)


def expand_shipment_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.expand_shipment_lines(t.shipments, t.shipment_lines).select(
        *KEY, "delivery_id", "order_number", "stop_number", "package_qty", "shipped_qty", "pickup_appt_ts",
        "delivery_appt_ts")


def shipment_totals(spark: SparkSession, folder: str) -> DataFrame:
    return A.shipment_totals(Tables(spark, folder).shipment_lines)


def shipment_count_weights(spark: SparkSession, folder: str) -> DataFrame:
    return _base(spark, folder).select(*KEY, *[e.alias(n) for n, e in A.count_weights().items()])


def prorate_measures(spark: SparkSession, folder: str) -> DataFrame:
    return _base(spark, folder).select(*KEY, "share", *[e.alias(n) for n, e in A.prorate_columns().items()])


def effective_freight_cost(spark: SparkSession, folder: str) -> DataFrame:
    return _base(spark, folder).select(*KEY, *[e.alias(n) for n, e in A.effective_cost_columns().items()])


def shipment_line_quantities(spark: SparkSession, folder: str) -> DataFrame:
    return _base(spark, folder).select(*KEY, *[e.alias(n) for n, e in A.line_quantity_columns().items()])


def freight_allocation_check(spark: SparkSession, folder: str) -> DataFrame:
    return A.freight_allocation_check(_base(spark, folder))


def freight_cost_per_case_by_lane(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated spend per case for each plant-to-state lane and ship month."""
    t = Tables(spark, folder)
    base = A.allocation_base(t.shipments, t.shipment_lines)
    rows = base.select(
        "ship_from_plant", "ship_to_site", month_start("ship_ts").alias("month"),
        A.effective_cost_columns()["cost_total_spend"].alias("spend"),
        A.line_quantity_columns()["ordered_cases"].alias("cases"))
    rows = lookup(rows, t.customer_sites, "ship_to_site", "site_code", {"state": "dest_state"})
    agg = rows.groupBy("ship_from_plant", "dest_state", "month").agg(
        F.sum("spend").alias("spend"), F.sum("cases").alias("cases"))
    return agg.withColumn("cost_per_case", F.when(F.col("cases") != 0, F.col("spend") / F.col("cases")))


def carrier_invoice_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Invoiced against estimated total spend per carrier and month, invoiced shipments only."""
    s = Tables(spark, folder).shipments
    s = s.filter((F.col("invoice_total") > 0) & F.col("invoiced_total_spend").isNotNull()
                 & F.col("estimated_total_spend").isNotNull())
    agg = s.groupBy(norm("carrier_name").alias("carrier"), month_start("ship_ts").alias("month")).agg(
        F.count("*").alias("shipments"),
        F.sum("invoiced_total_spend").cast("decimal(38,4)").alias("invoiced"),
        F.sum("estimated_total_spend").cast("decimal(38,4)").alias("estimated"))
    ratio = F.col("invoiced").cast("double") / F.col("estimated").cast("double") - F.lit(1.0)
    return agg.withColumn("variance_ratio", F.when(F.col("estimated") != 0, ratio))



def build_freight_allocation(spark: SparkSession, folder: str, target: str | None = None,
                             run_id: int | None = None) -> DataFrame:
    """The shipment-line fact with allocated costs and quantities, appended to `target`."""
    t = Tables(spark, folder)
    base = lookup(A.allocation_base(t.shipments, t.shipment_lines), t.customer_sites, "ship_to_site", "site_code",
                  {"direct_store_flag": "site_direct_store_flag", "channel": "site_channel"})
    fact = base.select(
        *KEY, "delivery_id", "order_number", "stop_number", "pickup_appt_ts", "delivery_appt_ts", "share",
        "ship_from_plant", "ship_to_site", "carrier_name", "transport_mode", "ship_ts", "invoice_total",
        A.shipment_delivery_class().alias("delivery_class"),
        F.when(norm("transport_mode") == "DROP TRAILER", "Y").otherwise("N").alias("drop_flag"),
        *[e.alias(n) for n, e in A.count_weights().items()],
        *[e.alias(n) for n, e in A.prorate_columns().items()],
        *[e.alias(n) for n, e in A.effective_cost_columns().items()],
        *[e.alias(n) for n, e in A.line_quantity_columns().items()],
    )
    fact = add_audit_columns(fact, run_id=run_id if run_id is not None else 0)
    target = target or fresh_folder(spark, "freight_allocation")
    append_rows(fact, target, fact.columns)
    return spark.read.parquet(target)
