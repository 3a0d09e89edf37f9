"""Order-line rules: amounts, quantities, flags, lifecycle, classification and keys.

Each function takes the current order lines (plus the dimensions it needs)
and returns one row per line keyed by fulfilment_line_id.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargostat.config import DEFAULT_RULES, Rules
from cargostat.functions.columns import (
    crc32_key, date_key, is_cancelled, join_key, norm, parse_whole_number, time_key, wall_clock, yn,
)
from cargostat.operators.lookups import lookup, spread_lookup

KEY = "fulfilment_line_id"


def _d(c: str):
    return F.col(c).cast("double")


def line_amounts_columns() -> dict:
    """Amount expressions over a line row (quantities as double, prices as decimal)."""
    q = F.coalesce(F.col("ordered_qty"), F.lit(0.0))
    c = F.coalesce(F.col("cancelled_qty"), F.lit(0.0))
    return {
        "cost_amount": q * _d("unit_cost"),
        "net_amount": q * _d("selling_price"),
        "list_amount": q * _d("list_price"),
        "discount_amount": q * (F.col("list_price") - F.col("selling_price")).cast("double"),
        "cancelled_amount": c * _d("selling_price"),
    }


def line_amounts(lines: DataFrame) -> DataFrame:
    """Cost, net, list, discount and cancelled amounts in order currency."""
    return lines.select(KEY, *[e.alias(n) for n, e in line_amounts_columns().items()])


def line_quantity_columns() -> dict:
    return {
        "sales_qty": F.col("ordered_qty"),
        "total_ordered_qty": F.coalesce("ordered_qty", F.lit(0.0)) + F.coalesce("cancelled_qty", F.lit(0.0)),
        "invoiced_qty": F.abs("shipped_qty"),
    }


def line_quantities(lines: DataFrame) -> DataFrame:
    return lines.select(KEY, *[e.alias(n) for n, e in line_quantity_columns().items()])


def line_flag_columns(rules: Rules = DEFAULT_RULES) -> dict:
    """Flag expressions over a line row joined to its header's open and cancelled flags.

    Whether a line is cancelled is unknown if its status or its header's flag is; its flags are then N.
    """
    cancelled = is_cancelled("line_status", rules) | (F.col("header_cancelled_flag") == "Y")
    shippable = F.coalesce(F.col("shippable_flag") == "Y", F.lit(False))
    fin = F.coalesce((F.col("header_open_flag") == "Y") & (F.col("ordered_qty") > 0), F.lit(False)) & ~cancelled
    return {
        "billing_flag": yn(~cancelled),
        "shippable_line_flag": yn(~cancelled & shippable),
        "financial_backlog_flag": yn(fin),
        "operational_backlog_flag": yn(fin & shippable),
        "service_flag": yn(F.col("item_type") == rules.service_item_type),
    }


def with_header(lines: DataFrame, headers: DataFrame, columns: dict[str, str]) -> DataFrame:
    return lookup(lines, headers, "header_id", "header_id", columns)


def line_flags(lines: DataFrame, headers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    df = with_header(lines, headers, {"open_flag": "header_open_flag", "cancelled_flag": "header_cancelled_flag"})
    return df.select(KEY, *[e.alias(n) for n, e in line_flag_columns(rules).items()])


def with_active_holds(lines: DataFrame, holds: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Add the count of holds in force at `as_of`, order-wide or on the line, and their latest update.

    Holds are aggregated per header (order-wide) and per line before they meet
    the lines, so an order with many lines never multiplies hold rows.
    """
    as_of = as_of or DEFAULT_RULES.holds_as_of
    t = wall_clock(as_of)
    active = holds.filter((F.col("hold_start_ts").isNull() | (F.col("hold_start_ts") <= t))
                          & (F.col("hold_end_ts").isNull() | (F.col("hold_end_ts") >= t)))
    order_wide = (active.filter(F.col(KEY).isNull()).groupBy("header_id")
                  .agg(F.count("*").alias("__n_order"), F.max("updated_ts").alias("__u_order")))
    on_line = (active.filter(F.col(KEY).isNotNull()).groupBy("header_id", KEY)
               .agg(F.count("*").alias("__n_line"), F.max("updated_ts").alias("__u_line")))
    df = spread_lookup(lines, order_wide, {"header_id": "header_id"}, {"__n_order": "__n_order", "__u_order": "__u_order"}).join(on_line, ["header_id", KEY], "left")
    n = F.coalesce("__n_order", F.lit(0)) + F.coalesce("__n_line", F.lit(0))
    return df.withColumns({"active_holds": n.cast("bigint"), "last_hold_update_ts": F.greatest("__u_order", "__u_line")}) \
        .drop("__n_order", "__n_line", "__u_order", "__u_line")


def summarize_active_holds(lines: DataFrame, holds: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """The lines with holds in force at `as_of`, their count and latest update."""
    held = with_active_holds(lines.select(KEY, "header_id"), holds, as_of)
    return held.where("active_holds > 0").select(KEY, "active_holds", "last_hold_update_ts")


def lifecycle_columns(rules: Rules = DEFAULT_RULES) -> dict:
    """Lifecycle expressions over a line row with its active_holds and header_created_ts."""
    s = norm("line_status")
    return {
        "lifecycle_status": F.when(s.isin(rules.closed_status, *rules.cancelled_statuses), s)
        .when(F.col("active_holds") > 0, F.lit("BLOCKED")).otherwise(F.col("line_status")),
        "closed_ts": F.when(s == rules.closed_status, F.col("updated_ts")),
        "entered_ts": F.least("header_created_ts", "created_ts"),
    }


def line_lifecycle(lines: DataFrame, headers: DataFrame, holds: DataFrame,
                   as_of: _dt.datetime | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    df = with_active_holds(lines.select(KEY, "header_id", "line_status", "created_ts", "updated_ts"), holds, as_of)
    df = with_header(df, headers, {"created_ts": "header_created_ts"})
    return df.select(KEY, *[e.alias(n) for n, e in lifecycle_columns(rules).items()])


def transaction_columns(rules: Rules = DEFAULT_RULES) -> dict:
    """Classification over a line row with its order_type."""
    transfer = F.coalesce(F.col("order_type").isin(*rules.transfer_order_types), F.lit(False))
    return {
        "order_class": F.when(transfer, "INTERNAL").otherwise("EXTERNAL"),
        "ship_method": F.when(transfer, "SELF_SHIP").otherwise("DROP_SHIP"),
        "type_key": join_key([F.col("line_category"), F.col("order_type"), F.col("transport_mode")]),
        "return_number": F.when(F.col("line_category") == "RETURN", F.col("order_number")),
    }


def classify_transaction(lines: DataFrame, headers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    df = with_header(lines.select(KEY, "header_id", "line_category", "transport_mode", "order_number"),
                     headers, {"order_type": "order_type"})
    return df.select(KEY, *[e.alias(n) for n, e in transaction_columns(rules).items()])


UNIT_FACTORS = {"bottles": "to_bottle", "cases": "to_case", "pack24": "to_pack24", "pallets": "to_pallet"}


def unit_columns(null_as_zero: bool = True) -> dict:
    """Quantities in other units over a line row with its product's factors."""
    out = {f"{q}_{unit}": F.col(f"{q}_qty") * F.col(f) for q in ("ordered", "shipped") for unit, f in UNIT_FACTORS.items()}
    return {n: F.coalesce(e, F.lit(0.0)) for n, e in out.items()} if null_as_zero else out


def convert_units(lines: DataFrame, products: DataFrame, null_as_zero: bool = True) -> DataFrame:
    """Ordered and shipped quantities in bottles, cases, 24-pack equivalents and pallets."""
    df = lookup(lines.select(KEY, "item_code", "ordered_qty", "shipped_qty"), products, "item_code",
                "item_code", {f: f for f in UNIT_FACTORS.values()})
    return df.select(KEY, *[e.alias(n) for n, e in unit_columns(null_as_zero).items()])


def root_amount_columns() -> dict:
    """Amounts shown only on root lines so split lines are not counted twice."""
    amounts = line_amounts_columns()
    root_id = F.coalesce("root_line_id", KEY)
    is_root = root_id == F.col(KEY)
    return {
        "root_id": root_id, "root_flag": yn(is_root),
        "root_net_amount": F.when(is_root, amounts["net_amount"]),
        "root_list_amount": F.when(is_root, amounts["list_amount"]),
        "root_discount_amount": F.when(is_root, amounts["list_amount"] - amounts["net_amount"]),
    }


def root_line_amounts(lines: DataFrame) -> DataFrame:
    return lines.select(KEY, *[e.alias(n) for n, e in root_amount_columns().items()])


def margin_columns(rules: Rules = DEFAULT_RULES) -> dict:
    """Cost and margin over a line row, on service and shippable lines alone."""
    qualifies = F.coalesce(F.col("item_type") == rules.service_item_type, F.lit(False)) | \
        F.coalesce(F.col("shippable_flag") == "Y", F.lit(False))
    cost = _d("unit_cost") * F.col("ordered_qty")
    margin = line_amounts_columns()["net_amount"] - cost
    return {"line_cost": F.when(qualifies, cost), "margin": F.when(qualifies, margin)}


def cost_and_margin(lines: DataFrame, headers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    df = with_header(lines, headers, {"rate": "__rate"})
    own = margin_columns(rules)
    return df.select(KEY, *[e.alias(n) for n, e in own.items()], (own["margin"] * F.col("__rate")).alias("margin_usd"))


def end_customer_number(rules: Rules = DEFAULT_RULES) -> Column:
    """The number in a product's end_customer_code, -1 without one."""
    rest = F.substring(F.col("end_customer_code"), rules.end_customer_prefix_len + 1, 1 << 30)
    return F.coalesce(parse_whole_number(rest, "bigint"), F.lit(-1).cast("bigint"))


def end_customer_key(lines: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    df = lookup(lines.select(KEY, "item_code"), products, "item_code", "item_code",
                {"end_customer_code": "end_customer_code"})
    return df.select(KEY, end_customer_number(rules).alias("end_customer_key"))


def trace_return_origin(lines: DataFrame) -> DataFrame:
    """The original line a return refers to (one step), with its number and order number."""
    returns = lines.filter(F.col("line_category") == "RETURN").select(KEY, "reference_line_id")
    orig = lines.select(F.col(KEY).alias("original_line_id"),
                        F.col("line_number").alias("original_line_number"),
                        F.col("order_number").alias("original_order_number"))
    return returns.join(orig, returns["reference_line_id"] == orig["original_line_id"], "left") \
        .select(KEY, "original_line_id", "original_line_number", "original_order_number")


def territory(rules: Rules = DEFAULT_RULES) -> Column:
    """Territory code over a line row with country and state of its site and plant."""
    return (F.when(F.col("ship_to_site").isin(*rules.listed_accounts), F.concat("plant_country", F.lit("-"), "plant_state"))
            .when(F.col("site_country") == rules.us_country, F.concat(F.lit(rules.us_country + "-"), "site_state"))
            .otherwise(F.concat("site_country", F.lit("-*"))))


def sales_territory(lines: DataFrame, sites: DataFrame, plants: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    df = lookup(lines.select(KEY, "ship_to_site", "plant_code"), sites, "ship_to_site", "site_code",
                {"country": "site_country", "state": "site_state"})
    df = lookup(df, plants, "plant_code", "plant_code", {"country": "plant_country", "state": "plant_state"})
    return df.select(KEY, territory(rules).alias("territory"))


def date_time_key_columns() -> dict:
    out = {}
    for name in ("created", "request", "promise", "ship_confirm"):
        out |= {f"{name}_date_key": date_key(f"{name}_ts"), f"{name}_time_key": time_key(f"{name}_ts")}
    return out


def date_time_keys(lines: DataFrame) -> DataFrame:
    return lines.select(KEY, *[e.alias(n) for n, e in date_time_key_columns().items()])


def line_hash_key(lines: DataFrame) -> DataFrame:
    """32-bit checksum of the natural key; it can collide, so joins keep using line_key."""
    return lines.select(KEY, "line_key", crc32_key("line_key").alias("line_hash"))
