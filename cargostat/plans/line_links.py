"""Queries that link order lines with receipts, shipment documents, returns, customers and other sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargostat.operators import links
from cargostat.sources.sinks import fresh_folder, overwrite_table
from cargostat.sources.tables import Tables


def attach_transfer_receipt(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return links.with_transfer_receipt(t.source_fulfilments, t.source_lines, t.order_records)


def lookup_bill_of_lading(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return links.with_bill_of_lading(t.order_lines, t.shipment_lines, t.shipments)


def attach_order_documents(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return links.with_documents(t.order_lines, t.customer_sites, links.shipment_numbers(t.shipment_lines, t.shipments),
                                attach_transfer_receipt(spark, folder))


def keep_known_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Change history of the orders that are still open."""
    t = Tables(spark, folder)
    return links.keep_known_orders(t.order_history, t.order_headers.where("open_flag = 'Y'"))


def flag_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines that were later returned."""
    return links.with_returned_flag(Tables(spark, folder).order_lines)


def lookup_single_value(spark: SparkSession, folder: str) -> DataFrame:
    """One customer region for every order line."""
    t = Tables(spark, folder)
    return links.with_location_region(t.order_lines, t.customer_sites)


def join_on_normalized_text(spark: SparkSession, folder: str) -> DataFrame:
    """The sites of each customer, however its name is spelt."""
    return links.with_main_site(Tables(spark, folder).customer_sites)


def union_order_keys(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the order numbers of lines, history and shipments as one table; report how many orders these share."""
    t = Tables(spark, folder)
    sources = {"order_lines": t.order_lines, "order_history": t.order_history, "shipments": t.shipments}
    target = target or fresh_folder(spark, "order_numbers")
    overwrite_table(links.stacked_order_numbers(sources), target, partition_by=["source"])
    return links.shared_orders(spark.read.parquet(target), list(sources))
