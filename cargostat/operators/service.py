"""Service-level rules over order lines: arrival, delivery, on-time and lead-time measures.

Rules are column expressions over a *line context*: an order line joined to
the attributes it needs from its ship-to site (`site_*`), plant (`plant_*`),
product (`item_*`), header (`header_*`) and arrival correction. Building the
context once and selecting many rules from it keeps every rule in one
projection instead of one join per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargostat.config import DEFAULT_RULES, Rules
from cargostat.functions.columns import (
    home_day, is_cancelled, norm, parse_decimal_attribute, parse_numeric_attribute, shift_to_row_zone,
    usable_zone, utc_to_zone, next_business_day, yn, zone_to_zone,
)
from cargostat.operators.lookups import lookup, spread_lookup

KEY = "fulfilment_line_id"

SITE_COLUMNS = ["customer_name", "country", "state", "region", "time_zone", "direct_store_flag", "channel",
                "buffer_minutes_text", "lead_days_text"]
PLANT_COLUMNS = ["plant_name", "country", "state", "time_zone"]
ITEM_COLUMNS = ["family", "to_bottle", "to_case", "to_pack24", "to_pallet", "pack_factor_text"]
HEADER_COLUMNS = ["status", "order_type", "open_flag", "cancelled_flag", "rate", "created_ts"]


# --- dimensions reshaped once -------------------------------------------

def site_parameter_columns(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Buffer minutes and contract lead days parsed from a site's text attributes."""
    return [
        parse_numeric_attribute("buffer_minutes_text", rules.buffer_minutes_default,
                                rules.buffer_minutes_default, "int", rules.text_sentinels).alias("buffer_minutes"),
        parse_numeric_attribute("lead_days_text", rules.lead_days_if_sentinel, rules.lead_days_if_null,
                                "int", rules.text_sentinels).alias("contract_lead_days"),
    ]


def site_service_parameters(sites: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return sites.select("site_code", *site_parameter_columns(rules))


def merge_arrival_corrections(fixes: DataFrame) -> DataFrame:
    """One current correction per delivery: the latest entry (then highest fix id) with an arrival."""
    pick = F.max_by(F.struct("arrival_ts", "fix_id", "entered_ts"), F.struct("entered_ts", "fix_id"))
    return (fixes.filter(F.col("arrival_ts").isNotNull()).groupBy("delivery_id").agg(pick.alias("c"))
            .select("delivery_id", F.col("c.arrival_ts").alias("arrival_ts"), F.col("c.fix_id").alias("fix_id"),
                    F.col("c.entered_ts").alias("entered_ts")))


def product_pack_factor(rules: Rules = DEFAULT_RULES) -> Column:
    return parse_decimal_attribute("item_pack_factor_text", 0, None, rules.text_sentinels)


# --- the line context -----------------------------------------------------

def line_context(lines: DataFrame, sites: DataFrame | None = None, plants: DataFrame | None = None,
                 products: DataFrame | None = None, headers: DataFrame | None = None,
                 corrections: DataFrame | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Join an order line to the dimension attributes the service rules read."""
    df = lines
    if sites is not None:
        site = sites.select("site_code", *SITE_COLUMNS, *site_parameter_columns(rules))
        df = lookup(df, site, "ship_to_site", "site_code",
                    {c: f"site_{c}" for c in SITE_COLUMNS + ["buffer_minutes", "contract_lead_days"]}
                    | {"site_code": "site_found"})
    if plants is not None:
        df = lookup(df, plants, "plant_code", "plant_code", {c: f"plant_{c}" for c in PLANT_COLUMNS})
    if products is not None:
        df = lookup(df, products, "item_code", "item_code",
                    {c: f"item_{c}" for c in ITEM_COLUMNS} | {"item_code": "item_found"})
    if headers is not None:
        df = with_header_columns(df, headers)
    if corrections is not None:
        df = spread_lookup(df, corrections, {"delivery_id": "delivery_id"}, {"arrival_ts": "fix_arrival_ts"})
    return df


# --- rule expressions -------------------------------------------------------

def is_grace_customer(rules: Rules = DEFAULT_RULES) -> Column:
    return F.coalesce(norm("site_customer_name").startswith(rules.grace_customer_prefix), F.lit(False))


def is_pickup(rules: Rules = DEFAULT_RULES, with_pairs: bool = True) -> Column:
    """Customer-pickup load, a pickup carrier, or (optionally) a pickup carrier-customer pair."""
    carrier = norm("carrier_name")
    cond = F.coalesce(norm("load_type") == rules.pickup_load_type, F.lit(False)) | \
        F.coalesce(carrier.isin(*rules.pickup_carriers), F.lit(False))
    if with_pairs:
        for name, customer in rules.pickup_carrier_customer_pairs:
            cond = cond | F.coalesce((carrier == name) & norm("site_customer_name").startswith(customer),
                                     F.lit(False))
    return cond


def fill_quantity_columns() -> dict:
    req, shp = F.col("ordered_qty"), F.col("shipped_qty")
    short = req - shp
    return {
        "short_cases": short,
        "short_bottles": short * F.col("item_to_bottle"),
        "short_pack24": (req - F.coalesce(shp, F.lit(0.0))) * F.col("item_to_pack24"),
        "short_pallets": short * F.col("item_to_pallet"),
        "in_full_flag": yn(req.isNotNull() & shp.isNotNull() & (req == shp)),
        "feed_shipped_capped": F.when(F.col("feed_shipped_qty") > req, req).otherwise(F.col("feed_shipped_qty")),
    }


def arrival_columns() -> dict:
    web, edi, fix = F.col("arrival_web_ts"), F.col("arrival_edi_ts"), F.col("fix_arrival_ts")
    return {
        "arrival_ts": F.coalesce(fix, F.least(web, edi)),
        "arrival_source": F.when(fix.isNotNull(), "FIX")
        .when(web.isNotNull() & (edi.isNull() | (web <= edi)), "WEB")
        .when(edi.isNotNull(), "EDI"),
    }


def delivery_window_columns() -> dict:
    early, late = F.col("early_delivery_ts"), F.col("late_delivery_ts")
    ok = early.isNotNull() & late.isNotNull() & (early != late)
    return {"window_start_ts": F.when(ok, early), "window_end_ts": F.when(ok, late)}


def pickup_local(rules: Rules = DEFAULT_RULES) -> Column:
    """Pickup appointment rewritten from the plant's zone into a US customer's zone."""
    pz, sz = F.coalesce("plant_time_zone", F.lit("UTC")), F.coalesce("site_time_zone", F.lit("UTC"))
    sentinel = lambda z: F.col(z).isNotNull() & F.col(z).isin(*rules.zone_sentinels)
    shift = (F.coalesce(F.col("site_country") == rules.us_country, F.lit(False))
             & ~sentinel("plant_time_zone") & ~sentinel("site_time_zone") & (pz != sz))
    return F.when(shift, zone_to_zone("pickup_appt_ts", pz, sz)).otherwise(F.col("pickup_appt_ts"))


def delivered_ts(rules: Rules = DEFAULT_RULES) -> Column:
    """Actual delivery: by customer kind (grace customer, pickup, delivered load)."""
    appt, conf, feed = F.col("pickup_appt_ts"), F.col("ship_confirm_ts"), F.col("feed_ship_ts")
    return (F.when(is_grace_customer(rules), F.coalesce(appt, conf, feed))
            .when(is_pickup(rules), F.least(appt, conf, feed))
            .otherwise(F.least(F.col("arrival_ts"), conf, feed)))


def committed_ts(rules: Rules = DEFAULT_RULES) -> Column:
    fp = F.col("final_promise_ts")
    return F.when(is_grace_customer(rules), next_business_day(fp)).otherwise(fp)


def deadline_ts(rules: Rules = DEFAULT_RULES) -> Column:
    """Time by which the line had to arrive."""
    wend, appt = F.col("window_end_ts"), F.col("delivery_appt_ts")
    buffer = F.coalesce(F.col("site_buffer_minutes"), F.lit(rules.buffer_minutes_default))
    return (F.when(is_pickup(rules), F.col("request_ts"))
            .when(wend.isNotNull() & (appt.isNull() | (wend > appt)), wend)
            .when(appt.isNotNull(), F.timestamp_add("MINUTE", buffer, appt)))


def on_time_status(rules: Rules = DEFAULT_RULES) -> Column:
    """On time, late or carrier status message missing; first matching rule wins."""
    late, on, missing = F.lit(rules.late_label), F.lit(rules.on_time_label), F.lit(rules.missing_status_label)
    prom_d = F.to_date("final_promise_ts")
    req_d, appt_d = F.to_date("request_ts"), F.to_date("delivery_appt_ts")
    arrival = F.col("arrival_ts")
    pickup = F.when(req_d > prom_d, late).when(F.col("pickup_local_ts") <= F.col("request_ts"), on).otherwise(late)
    no_arrival = F.when(F.col("delivery_appt_ts").isNull() | (appt_d > prom_d), late).otherwise(missing)
    delivered = F.when(appt_d > prom_d, late).when(arrival < F.col("deadline_ts"), on).otherwise(late)
    status = F.when(is_pickup(rules, with_pairs=False), pickup).when(arrival.isNull(), no_arrival)
    if rules.drop_trailer_rule:
        drop = norm("transport_mode") == rules.drop_trailer_mode
        status = status.when(drop, F.when(F.to_date(arrival) <= prom_d, on).otherwise(late))
    return status.otherwise(delivered)


def days_after_commit(rules: Rules = DEFAULT_RULES) -> Column:
    """Home-zone days from the committed date to the delivery; a missing side counts as 0."""
    d = F.datediff(home_day("delivered_ts", rules), home_day("committed_ts", rules))
    return F.coalesce(d, F.lit(0))


def want_date_status(rules: Rules = DEFAULT_RULES) -> Column:
    d = F.col("days_after_commit")
    return (F.when(F.col("delivered_ts").isNull(), rules.cwd_late_label)
            .when(d <= 0, rules.cwd_label)
            .when((d == 1) & ~is_grace_customer(rules), rules.cwd_plus_one_label)
            .otherwise(rules.cwd_late_label))


def recovery_days(rules: Rules = DEFAULT_RULES) -> Column:
    dd, fp, cd = F.to_date("delivered_ts"), F.to_date("final_promise_ts"), F.to_date("committed_ts")
    grace = F.when(F.col("want_date_status") == rules.cwd_label, F.when(dd <= fp, 0).when(dd > fp, 1)) \
        .otherwise(F.datediff(dd, fp))
    return F.when(is_grace_customer(rules), grace).otherwise(F.datediff(dd, cd)).cast("int")


def classify_delivery_columns(rules: Rules = DEFAULT_RULES) -> dict:
    dsd = F.coalesce(F.col("site_direct_store_flag") == rules.direct_store_flag, F.lit(False))
    club = F.coalesce(F.col("site_channel") == rules.club_channel, F.lit(False))
    return {
        "delivery_class": F.when(dsd & club, "DSD CLUB").when(dsd, "DSD NON-CLUB").otherwise("DC"),
        "drop_flag": yn(norm("transport_mode") == rules.drop_trailer_mode),
    }


def local_time_columns(rules: Rules = DEFAULT_RULES) -> dict:
    ts = F.col("ship_confirm_ts")
    return {
        "ship_home_ts": utc_to_zone(ts, rules.home_zone),
        "ship_plant_ts": shift_to_row_zone(ts, "plant_time_zone", rules, min_len=1),
        "ship_customer_ts": shift_to_row_zone(ts, "site_time_zone", rules, min_len=1),
    }


def reporting_time_columns(rules: Rules = DEFAULT_RULES) -> dict:
    home = F.coalesce(F.col("order_number").startswith(rules.home_report_order_prefix), F.lit(False))
    zone_ok = usable_zone("site_time_zone", rules, min_len=1)
    return {
        "report_ship_ts": F.when(home, utc_to_zone("ship_confirm_ts", rules.home_zone))
        .otherwise(F.col("ship_confirm_ts")),
        "report_arrival_ts": F.when(home, utc_to_zone("arrival_ts", rules.home_zone)).otherwise(F.col("arrival_ts")),
        "report_promise_ts": F.when(zone_ok, utc_to_zone("promise_ts", F.col("site_time_zone")))
        .otherwise(utc_to_zone("promise_ts", rules.home_zone)),
    }


def creation_in_customer_zone(rules: Rules = DEFAULT_RULES) -> Column:
    return F.when(usable_zone("site_time_zone", rules), utc_to_zone("created_ts", F.col("site_time_zone"))) \
        .otherwise(F.col("created_ts"))


def lead_time_days(rules: Rules = DEFAULT_RULES) -> Column:
    """Days from creation (customer zone) to the original request, or the final one on a lone CREATE."""
    target = F.when((F.col("event_kind") == "CREATE") & (F.col("latest_flag") == "Y"), F.col("current_request_ts")) \
        .otherwise(F.col("original_request_ts"))
    d = F.datediff(F.to_date(target), F.to_date(F.col("created_customer_ts")))
    return F.greatest(F.coalesce(d, F.lit(0)), F.lit(0)).cast("int")


def lead_time_compliance_columns(rules: Rules = DEFAULT_RULES) -> dict:
    lead, contract = F.col("lead_time_days"), F.col("contract_lead_days")
    standard = F.when(norm("make_to_order_code") == rules.make_to_order_code,
                      F.lit(rules.make_to_order_lead_days)).otherwise(contract).cast("int")
    return {
        "rush_status": F.when(contract.isNull(), rules.not_rush_label)
        .when(lead < F.least(contract, F.lit(rules.rush_cap_days)), rules.rush_label)
        .otherwise(rules.not_rush_label),
        "standard_lead_days": standard,
        "adherence": F.when(lead >= standard, rules.adhere_label).otherwise(rules.not_adhere_label),
    }


def reportable_condition(rules: Rules = DEFAULT_RULES, status: str = "header_status",
                         order_type: str = "header_order_type") -> Column:
    """Booked, not a return, header not merely entered, listed order type; NULL anywhere fails."""
    return ((F.col("booked_flag") == "Y") & (F.col("line_category") != "RETURN")
            & (F.col(status) != rules.entered_status) & F.col(order_type).isin(*rules.reportable_order_types))


def with_header_columns(lines: DataFrame, headers: DataFrame, how: str = "left") -> DataFrame:
    """The line with its header's attributes as `header_*` columns (one join for every rule that needs them)."""
    return lookup(lines, headers, "header_id", "header_id",
                  {c: f"header_{c}" for c in HEADER_COLUMNS} | {"header_id": "header_found"}, how=how)


def filter_reportable_lines(lines: DataFrame, headers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lines that service reporting counts: booked, not returns, header not merely entered, listed order type."""
    joined = with_header_columns(lines, headers, how="inner")
    return joined.filter(reportable_condition(rules)).select(*lines.columns)


def cancellation_columns(rules: Rules = DEFAULT_RULES) -> dict:
    """Load type blanked for cancelled (or unknown-status) lines; cancel reason on their UPDATE events."""
    header_bad = F.coalesce(is_cancelled("header_status", rules), F.lit(True))
    line_bad = F.coalesce(is_cancelled("line_status", rules), F.lit(True))
    line_cancelled = F.coalesce(is_cancelled("line_status", rules), F.lit(False))
    return {
        "load_type_out": F.when(~header_bad & ~line_bad, F.col("load_type")),
        "cancel_reason": F.when((F.col("event_kind") == "UPDATE") & line_cancelled, F.col("reason_code")),
    }


def cancel_bucket_columns(rules: Rules = DEFAULT_RULES) -> dict:
    cancelled = F.coalesce(is_cancelled("line_status", rules), F.lit(True))
    reason = F.when(is_cancelled("line_status", rules), F.col("last_reason"))
    return {
        "cancel_reason": reason,
        "cancel_bucket": F.when(~cancelled, F.lit(None).cast("string"))
        .when(reason.startswith(rules.supplier_reason_prefix), "SUPPLIER")
        .when(reason.startswith(rules.customer_reason_prefix), "CUSTOMER")
        .otherwise("OTHER"),
    }


def pack_equivalent_columns(rules: Rules = DEFAULT_RULES) -> dict:
    pf = F.col("pack_factor")
    feed = F.col("feed_shipped_qty") * pf
    ordered = F.col("ordered_qty") * pf
    return {
        "pack_factor": pf,
        "cancelled_packs": F.col("cancelled_qty") * pf,
        "original_packs": F.col("original_qty") * pf,
        "feed_shipped_packs": F.when(feed > ordered, ordered).otherwise(feed),
        "feed_short_packs": (F.col("ordered_qty") - F.col("feed_shipped_qty")) * pf,
        "balance_qty": F.col("original_qty") - F.col("ordered_qty"),
    }


def product_attributes(products: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    copack = F.coalesce(F.col("product_type") == rules.copack_product_type, F.lit(False))
    pick = lambda alt, own: F.when(copack, F.col(alt)).otherwise(F.col(own))
    return products.select(
        "item_code",
        pick("alt_category", "family").alias("sales_category"),
        pick("alt_brand", "brand").alias("report_brand"),
        pick("alt_flavour", "flavour").alias("report_flavour"),
        pick("alt_business_unit", "business_unit").alias("report_business_unit"),
    )
