"""What is recorded beside the order lines: addresses, attribute slots and transfer receipts.

Records repeat, so each function first reduces them to one row per order,
line or transfer line; sums of two kinds of rows are taken before they meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargostat.operators.lookups import lookup, spread_lookup

KEY = "fulfilment_line_id"
SLOTS = ("text_1", "text_2", "text_3")


def of_type(records: DataFrame, *record_types: str) -> DataFrame:
    return records.where(F.col("record_type").isin(*record_types))


def latest_address(records: DataFrame) -> DataFrame:
    """Each order's bill-to address updated last; an address without an update time counts as the oldest."""
    known = of_type(records, "BILL_TO").where("header_id is not null")
    return known.groupBy("header_id").agg(F.max(F.struct("updated_ts", "record_id", "text_1")).alias("r")).select(
        "header_id", F.col("r.record_id").alias("address_id"), F.col("r.text_1").alias("address_site"),
        F.col("r.updated_ts").alias("address_updated_ts"))


def first_transfer_receipt(records: DataFrame) -> DataFrame:
    """Each transfer line's earliest delivery at its destination; one without a time counts as the earliest."""
    known = of_type(records, "DELIVER").where("transfer_line_id is not null")
    return known.groupBy("transfer_line_id").agg(F.min(F.struct("received_ts", "record_id", "text_1")).alias("r")).select(
        "transfer_line_id", F.col("r.record_id").alias("receipt_id"), F.col("r.text_1").alias("receipt_number"),
        F.col("r.received_ts").alias("first_receipt_ts"))


def with_context_attributes(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Name the attribute slots of the order's and the line's own entries; the entry made last counts."""
    partner = F.col("record_type") == "TRADING_PARTNER"
    entry = F.struct("record_id", *SLOTS)
    known = of_type(records, "TRADING_PARTNER", "UPDATE_FIELDS")
    of_order = known.where(partner & F.col(KEY).isNull()).groupBy("header_id").agg(F.max(entry).alias("o"))
    of_line = known.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.max(F.when(partner, entry)).alias("p"), F.max(F.when(~partner, entry)).alias("u"))
    df = spread_lookup(lines, of_order, {"header_id": "header_id"}, {"o": "__order"})
    df = lookup(df, of_line, KEY, KEY, {"p": "__partner", "u": "__update"})
    names = {"__order": ("order_partner", "order_department", "order_document"),
             "__partner": ("line_partner", "line_department", "line_document"),
             "__update": ("return_reason", "return_approved", "return_remark")}
    return df.withColumns({name: F.col(source)[slot] for source, named in names.items()
                           for slot, name in zip(SLOTS, named, strict=True)}).drop(*names)


def transfer_receipt_gaps(lines: DataFrame, fulfilments: DataFrame, records: DataFrame) -> DataFrame:
    """Quantity shipped on each internal transfer line against the quantity its destination received."""
    shipped = fulfilments.join(lines.where("transfer_line_id is not null").select("line_id", "transfer_line_id"), "line_id") \
        .groupBy("transfer_line_id").agg(
            F.min(F.struct(KEY, "plant_code", "ship_to_site")).alias("first"),
            F.coalesce(F.sum("shipped_qty"), F.lit(0.0)).alias("shipped_qty"), F.min("ship_confirm_ts").alias("first_ship_ts"))
    received = of_type(records, "DELIVER").groupBy("transfer_line_id").agg(
        F.sum("received_qty").alias("received_qty"), F.max("received_ts").alias("last_receipt_ts"))
    got = F.coalesce("received_qty", F.lit(0.0))
    return shipped.join(received, "transfer_line_id", "left").select(
        "transfer_line_id", "first.plant_code", "first.ship_to_site", "shipped_qty", got.alias("received_qty"),
        (F.col("shipped_qty") - got).alias("gap_qty"), "first_ship_ts", "last_receipt_ts")
