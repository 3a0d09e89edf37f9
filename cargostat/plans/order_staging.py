"""From the order system's extracts to the keyed order-line table, and reports that read the extracts."""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargostat.config import DEFAULT_RULES, Rules
from cargostat.functions.columns import crc32_key
from cargostat.operators import orders as O
from cargostat.operators import records, references
from cargostat.operators.backlog import past_due_backlog
from cargostat.operators.links import with_transfer_receipt
from cargostat.operators.lookups import destination_columns, join_order_hierarchy, lookup, surrogate
from cargostat.sources.sinks import add_audit_columns, fresh_folder, overwrite_table
from cargostat.sources.tables import Tables

KEY = O.KEY
DATES = {"created": "created_ts", "ordered": "ordered_ts", "request": "request_ts", "promise": "promise_ts",
         "ship_confirm": "ship_confirm_ts"}


def order_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return references.with_exchange_rates(t.order_headers, t.reference_values).select("header_id", "usd_rate", "reporting_rate")


def resolve_calendar_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    lines = O.with_header(t.order_lines, t.order_headers, {"ordered_ts": "ordered_ts"}).select(KEY, *DATES.values())
    return references.with_calendar_keys(lines, t.reference_values, t.planning_weeks, DATES).drop(*DATES.values())


def lookup_lane_miles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    lines = lookup(t.order_lines.select(KEY, "plant_code", "ship_to_site"), t.customer_sites, "ship_to_site", "site_code",
                   {"postcode": "ship_to_postcode"})
    return references.with_lane_miles(lines, t.reference_values).select(KEY, "lane_miles")


def latest_address(spark: SparkSession, folder: str) -> DataFrame:
    return records.latest_address(Tables(spark, folder).order_records)


def first_transfer_receipt(spark: SparkSession, folder: str) -> DataFrame:
    return records.first_transfer_receipt(Tables(spark, folder).order_records)


def attach_context_attributes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return records.with_context_attributes(t.order_lines.select(KEY, "header_id"), t.order_records).drop("header_id")


def transfer_receipt_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return records.transfer_receipt_gaps(t.source_lines, t.source_fulfilments, t.order_records)


def past_due_backlog_trend(spark: SparkSession, folder: str, until: _dt.date = _dt.date(2025, 12, 31)) -> DataFrame:
    t = Tables(spark, folder)
    return past_due_backlog(t.order_lines, t.order_headers, t.order_history, t.planning_weeks, until)


def staged_lines(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per fulfilment line of a submitted order, with its keys, flags, amounts and attributes.

    Orders get their exchange rates and addresses before they meet the lines. What
    is found by large tables is looked up for the lines' codes alone, so that whole
    lines are not shuffled anew for every such table. A line is requested for its ship date, else its arrival date, and takes
    the order's freight terms before its own.
    """
    headers = references.with_exchange_rates(t.order_headers, t.reference_values, rules)
    headers = lookup(headers, records.latest_address(t.order_records), "header_id", "header_id", {"address_site": "address_site"})
    df = t.source_fulfilments.join(t.source_lines, "line_id").withColumn(
        "request_ts", F.coalesce("request_ship_ts", "request_arrival_ts")).drop("request_ship_ts", "request_arrival_ts")
    df = join_order_hierarchy(headers, df).withColumn("freight_terms", F.coalesce("header_freight_terms", "freight_terms"))
    df = df.withColumnsRenamed({f"header_{c}": c for c in (
        "order_number", "source_id", "order_type", "currency", "ordered_ts", "usd_rate", "reporting_rate", "address_site", "bill_to_site")})

    codes = [KEY, "header_id", "plant_code", "ship_to_site", "bill_to_site"]
    # Lines that repeat share one row of codes, so they meet what was found for them once each.
    found = lookup(df.select(codes).distinct(), t.customer_sites, "ship_to_site", "site_code", {
        "site_sk": "__site", "country": "site_country", "state": "site_state", "postcode": "ship_to_postcode"})
    found = lookup(found, t.customer_sites, "bill_to_site", "site_code", {"site_sk": "__bill_site"})
    found = references.with_lane_miles(found, t.reference_values)
    found = O.with_active_holds(found, t.order_holds, rules.holds_as_of)
    found = records.with_context_attributes(found, t.order_records)
    found = lookup(found, O.trace_return_origin(df), KEY, KEY, {c: c for c in (
        "original_line_id", "original_line_number", "original_order_number")})
    found = lookup(found, with_transfer_receipt(t.source_fulfilments, t.source_lines, t.order_records), KEY, KEY, {
        "receipt_number": "receipt_number", "first_receipt_ts": "first_receipt_ts"})
    found = found.withColumnsRenamed({c: f"__of_{c}" for c in codes})
    df = df.join(found, reduce(and_, [F.col(c).eqNullSafe(F.col(f"__of_{c}")) for c in codes]))

    df = lookup(df, t.plants, "plant_code", "plant_code", {"plant_sk": "__plant", "country": "plant_country", "state": "plant_state"})
    df = lookup(df, t.products, "item_code", "item_code", {
        "item_sk": "__item", "end_customer_code": "end_customer_code", **{f: f for f in O.UNIT_FACTORS.values()}})
    df = references.with_calendar_keys(df, t.reference_values, t.planning_weeks, DATES)

    margin = O.margin_columns(rules)
    added = {
        "site_sk": surrogate("ship_to_site", "__site"), "plant_sk": surrogate("plant_code", "__plant"),
        "item_sk": surrogate("item_code", "__item"), "end_customer_key": O.end_customer_number(rules),
        "line_hash": crc32_key(F.concat_ws("~", "order_number", "line_number")), "territory": O.territory(rules),
        **destination_columns("__site", "__bill_site"), **O.line_quantity_columns(), **O.root_amount_columns(), **O.date_time_key_columns(),
        **O.line_flag_columns(rules), **O.line_amounts_columns(), **O.unit_columns(), **O.transaction_columns(rules),
        **O.lifecycle_columns(rules), **margin, "margin_usd": margin["margin"] * F.col("usd_rate"),
    }
    parts = [c for c in df.columns if c.startswith(("__", "header_")) and c != "header_id"]
    return df.withColumns(added).drop(*parts, "end_customer_code", *O.UNIT_FACTORS.values())


def stage_order_lines(spark: SparkSession, folder: str, target: str | None = None, run_id: int | None = None) -> DataFrame:
    """Write the keyed order-line table from the order system's extracts (full overwrite)."""
    target = target or fresh_folder(spark, "staged_order_lines")
    overwrite_table(add_audit_columns(staged_lines(Tables(spark, folder)), run_id=run_id), target)
    return spark.read.parquet(target)


def sales_by_fiscal_period(spark: SparkSession, folder: str) -> DataFrame:
    """Billed sales, returns and margin in the reporting currency, per fiscal period and territory."""
    t = Tables(spark, folder)
    periods = references.of_type(t.reference_values, "CALENDAR_DAY")
    lines = staged_lines(t).where("billing_flag = 'Y'")
    lines = lookup(lines, periods, "ordered_day_key", "value_id", {"fiscal_year": "fiscal_year", "fiscal_period": "fiscal_period"})
    returned = F.col("line_category") == "RETURN"

    def total(amount: str, rows) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col(amount) * F.col("reporting_rate"))), F.lit(0.0))

    return lines.groupBy("fiscal_year", "fiscal_period", "territory").agg(
        F.count("*").alias("lines"), F.count(F.when(F.col("reporting_rate").isNull(), 1)).alias("unconverted_lines"),
        total("net_amount", ~returned).alias("sales_usd"), total("net_amount", returned).alias("returns_usd"),
        total("margin", ~returned).alias("sales_margin_usd"))
