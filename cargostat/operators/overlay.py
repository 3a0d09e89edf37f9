"""Overlaying late-arriving patch feeds on the order lines, column by column.

The patch table holds eight feeds (patch_no 1-8), keyed by line_key. Each
feed's patch_no filter and its few columns are pushed into its own Parquet
scan, so every patch row is shuffled once (with its feed) and the base is
shuffled once by line_key; the eight left joins then all run on that one
partitioning without further exchanges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per fact column: the sources that fill it, first non-NULL wins.
# ("P<n>", column) is feed n's column; ("base", column) is the order line's.
PRECEDENCE: dict[str, list[tuple[str, str]]] = {
    "destination_site": [("P1", "destination_site")],
    "run_id": [("P1", "run_id")],
    "shipment_id": [("P2", "shipment_id"), ("base", "shipment_id")],
    "delivery_id": [("P2", "delivery_id"), ("base", "delivery_id")],
    "ship_confirm_ts": [("P2", "ship_confirm_ts"), ("base", "ship_confirm_ts")],
    "delivery_appt_ts": [("P2", "delivery_appt_ts"), ("base", "delivery_appt_ts")],
    "arrival_edi_ts": [("P2", "arrival_edi_ts"), ("base", "arrival_edi_ts")],
    "destination_region": [("P3", "destination_region"), ("P2", "destination_region")],
    "carrier_name": [("P4", "carrier_name"), ("P2", "carrier_name"), ("base", "carrier_name")],
    "load_type": [("P4", "load_type"), ("P2", "load_type"), ("base", "load_type")],
    "dock_door": [("P4", "dock_door")],
    "feed_ship_ts": [("P6", "feed_ship_ts"), ("P5", "feed_ship_ts"), ("base", "feed_ship_ts")],
    "feed_shipped_qty": [("P6", "feed_shipped_qty"), ("P5", "feed_shipped_qty"), ("base", "feed_shipped_qty")],
    "original_request_ts": [("P7", "original_request_ts"), ("base", "request_ts")],
    "original_ordered_qty": [("P7", "original_ordered_qty"), ("base", "ordered_qty")],
    "line_status": [("P8", "line_status"), ("base", "line_status")],
}

FACT_COLUMNS = [
    ("fulfilment_line_id", "bigint"), ("line_key", "string"), ("header_id", "bigint"), ("order_number", "string"),
    ("line_number", "string"), ("source_id", "int"), ("line_category", "string"), ("booked_flag", "string"),
    ("line_status", "string"), ("item_code", "string"), ("plant_code", "string"), ("ship_to_site", "string"),
    ("uom", "string"), ("item_type", "string"), ("shippable_flag", "string"), ("make_to_order_code", "string"),
    ("root_line_id", "bigint"), ("reference_line_id", "bigint"), ("shipment_id", "bigint"),
    ("delivery_id", "bigint"), ("carrier_name", "string"), ("load_type", "string"), ("transport_mode", "string"),
    ("freight_terms", "string"), ("ordered_qty", "double"), ("cancelled_qty", "double"),
    ("shipped_qty", "double"), ("feed_shipped_qty", "double"), ("list_price", "decimal(18,4)"),
    ("selling_price", "decimal(18,4)"), ("unit_cost", "decimal(18,4)"), ("created_ts", "timestamp_ntz"),
    ("request_ts", "timestamp_ntz"), ("promise_ts", "timestamp_ntz"), ("pickup_appt_ts", "timestamp_ntz"),
    ("delivery_appt_ts", "timestamp_ntz"), ("early_delivery_ts", "timestamp_ntz"),
    ("late_delivery_ts", "timestamp_ntz"), ("arrival_web_ts", "timestamp_ntz"),
    ("arrival_edi_ts", "timestamp_ntz"), ("ship_confirm_ts", "timestamp_ntz"), ("feed_ship_ts", "timestamp_ntz"),
    ("updated_ts", "timestamp_ntz"), ("shipping_note", "string"), ("destination_site", "string"),
    ("destination_region", "string"), ("dock_door", "string"), ("original_request_ts", "timestamp_ntz"),
    ("original_ordered_qty", "double"), ("run_id", "bigint"),
]


def feed_columns() -> dict[str, list[str]]:
    """Columns each feed contributes, derived from the precedence table."""
    out: dict[str, list[str]] = {}
    for sources in PRECEDENCE.values():
        for src, c in sources:
            if src != "base" and c not in out.setdefault(src, []):
                out[src].append(c)
    return out


def overlay_patches(base: DataFrame, patches: DataFrame,
                    precedence: dict[str, list[tuple[str, str]]] = PRECEDENCE) -> DataFrame:
    """Per column, the first non-NULL of the listed feeds and the base.

    No de-duplication: a base row meeting k rows of a feed is repeated k
    times; patch keys absent from the base add nothing.
    """
    df = base.alias("base")
    for feed, cols in sorted(feed_columns().items()):
        n = int(feed[1:])
        right = patches.filter(F.col("patch_no") == n).select(
            F.col("line_key").alias(f"__{feed}_key"), *[F.col(c).alias(f"{feed}__{c}") for c in cols])
        df = df.join(right, F.col("base.line_key") == F.col(f"__{feed}_key"), "left").drop(f"__{feed}_key")
    out = []
    for name, dtype in FACT_COLUMNS:
        if name in precedence:
            parts = [F.col(f"base.{c}") if src == "base" else F.col(f"{src}__{c}") for src, c in precedence[name]]
            expr = parts[0] if len(parts) == 1 else F.coalesce(*parts)
        else:
            expr = F.col(f"base.{name}")
        out.append(expr.cast(dtype).alias(name))
    return df.select(*out)
