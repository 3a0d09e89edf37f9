"""Freight allocation: prorating shipment quantities and costs to shipment lines.

A shipment is expanded to one row per loaded line (or one row when it has
none); its totals are a partial aggregate of the lines, so a shipment with
very many lines is combined map-side and never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 22 freight cost components, each with an invoiced_ and estimated_ amount.
COST_COMPONENTS = (
    "line_haul", "fuel", "lumper", "stop_off", "toll", "non_accommodating", "layover", "redelivery",
    "redirect", "return_fee", "driver_unload", "detention", "source_detention", "destination_detention",
    "flat_rate", "preloading", "diversion", "tier_cost", "other_accessorial", "all_accessorial",
    "other_charges", "total_spend",
)
PRORATED_MEASURES = ("distance", "weight", "volume", "planned_cost", "freight_allowance")
UNIT_FACTORS = {"bottles": "to_bottle", "cases": "to_case", "pack24": "to_pack24", "pallets": "to_pallet"}
SHIPMENT_KEY = ["shipment_id", "shipment_line_id"]


def shipment_totals(lines: DataFrame) -> DataFrame:
    """Loaded quantity (NULLs ignored) and line count per shipment."""
    return lines.groupBy("shipment_id").agg(F.sum("package_qty").alias("total_qty"),
                                            F.count("*").alias("line_count"))


def expand_shipment_lines(shipments: DataFrame, lines: DataFrame, extra_shipment_cols=()) -> DataFrame:
    """One row per line of an existing shipment, or one row for a shipment without lines."""
    ship = shipments.select("shipment_id", F.col("delivery_id").alias("__s_delivery_id"),
                            "order_number", F.col("pickup_appt_ts").alias("__s_pickup"),
                            F.col("delivery_appt_ts").alias("__s_delivery"), *extra_shipment_cols)
    ln = lines.select("shipment_id", "shipment_line_id", "stop_number", "package_qty", "shipped_qty",
                      *UNIT_FACTORS.values(), F.col("pickup_appt_ts").alias("__l_pickup"),
                      F.col("delivery_appt_ts").alias("__l_delivery"))
    out = ship.join(ln, "shipment_id", "left")
    return out.select(
        "shipment_id", "shipment_line_id", F.col("__s_delivery_id").alias("delivery_id"), "order_number",
        "stop_number", "package_qty", "shipped_qty",
        F.coalesce("__l_pickup", "__s_pickup").alias("pickup_appt_ts"),
        F.coalesce("__l_delivery", "__s_delivery").alias("delivery_appt_ts"),
        *UNIT_FACTORS.values(), *extra_shipment_cols,
    )


def share() -> Column:
    """Quantity share of a row: 1/n for a zero total, 1 for no total, else quantity / total."""
    return (F.when(F.col("total_qty") == 0, F.try_divide(F.lit(1.0), F.col("line_count")))
            .when(F.col("total_qty").isNull(), F.lit(1.0))
            .otherwise(F.try_divide(F.col("package_qty"), F.col("total_qty"))))


def count_weights() -> dict:
    return {
        "even_weight": F.when(F.col("line_count").isNull(), F.lit(1.0))
        .otherwise(F.try_divide(F.lit(1.0), F.col("line_count"))),
        "qty_weight": F.when(F.col("total_qty").isNull(), F.lit(1.0))
        .otherwise(F.try_divide(F.col("package_qty"),
                                F.when(F.col("total_qty") == 0, F.lit(1.0)).otherwise(F.col("total_qty")))),
    }


def _amount(name: str) -> Column:
    return F.col(name).cast("double")


def prorate_columns() -> dict:
    s = F.col("share")
    out = {f"alloc_{m}": _amount(m) * s for m in PRORATED_MEASURES}
    for x in COST_COMPONENTS:
        out[f"alloc_invoiced_{x}"] = _amount(f"invoiced_{x}") * s
        out[f"alloc_estimated_{x}"] = _amount(f"estimated_{x}") * s
    # The invoiced redirect amount has no share for shipments without lines: it stays NULL there.
    out["alloc_invoiced_redirect"] = F.when(F.col("total_qty").isNotNull(), out["alloc_invoiced_redirect"])
    return out


def effective_cost_columns(toll_uses_estimate: bool = True) -> dict:
    """Invoiced component when the shipment is invoiced (total > 0), else the estimate; times share."""
    invoiced = F.coalesce(F.col("invoice_total") > 0, F.lit(False))
    out = {}
    for x in COST_COMPONENTS:
        inv = _amount(f"estimated_{x}") if (x == "toll" and toll_uses_estimate) else _amount(f"invoiced_{x}")
        out[f"cost_{x}"] = F.when(invoiced, inv).otherwise(_amount(f"estimated_{x}")) * F.col("share")
    return out


def line_quantity_columns() -> dict:
    has_line = F.col("shipment_line_id").isNotNull()
    out = {}
    for unit, f in UNIT_FACTORS.items():
        out[f"ordered_{unit}"] = F.when(has_line, F.col("package_qty") * F.col(f))
    for unit, f in UNIT_FACTORS.items():
        factor = F.when(F.col(f) == 0, F.lit(1.0)).otherwise(F.col(f)) if unit == "pallets" else F.col(f)
        out[f"shipped_{unit}"] = F.when(has_line, F.col("shipped_qty") * factor)
    return out


def allocation_base(shipments: DataFrame, lines: DataFrame) -> DataFrame:
    """Expanded rows with the shipment's measures and cost amounts, its totals and the share."""
    measure_cols = [*PRORATED_MEASURES, "invoice_total",
                    *[f"{k}_{x}" for x in COST_COMPONENTS for k in ("invoiced", "estimated")],
                    "ship_from_plant", "ship_to_site", "ship_ts", "carrier_name", "internal_org_code",
                    "transport_mode"]
    expanded = expand_shipment_lines(shipments, lines, measure_cols)
    return expanded.join(shipment_totals(lines), "shipment_id", "left").withColumn("share", share())


def freight_allocation_check(base: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per shipment: allocated planned cost and spend against the shipment's own amounts."""
    cost = effective_cost_columns()
    rows = base.select("shipment_id", prorate_columns()["alloc_planned_cost"].alias("alloc_planned_cost"),
                       cost["cost_total_spend"].alias("cost_total_spend"),
                       _amount("planned_cost").alias("planned_cost"),
                       F.when(F.coalesce(F.col("invoice_total") > 0, F.lit(False)), _amount("invoiced_total_spend"))
                       .otherwise(_amount("estimated_total_spend")).alias("spend_basis"))
    agg = rows.groupBy("shipment_id").agg(
        F.sum("alloc_planned_cost").alias("allocated_planned_cost"),
        F.sum("cost_total_spend").alias("allocated_spend"),
        F.max("planned_cost").alias("__planned"), F.max("spend_basis").alias("__basis"))
    planned_gap = F.col("allocated_planned_cost") - F.col("__planned")
    spend_gap = F.col("allocated_spend") - F.col("__basis")
    within = lambda gap, basis: F.coalesce(F.abs(gap) <= F.abs(basis) * tolerance, F.lit(False))
    return agg.select(
        "shipment_id", "allocated_planned_cost", planned_gap.alias("planned_gap"), "allocated_spend",
        spend_gap.alias("spend_gap"),
        F.when(within(planned_gap, F.col("__planned")) & within(spend_gap, F.col("__basis")), "Y")
        .otherwise("N").alias("balanced_flag"),
    )


def shipment_delivery_class(direct_store_flag: str = "Y", club_channel: str = "CLUB") -> Column:
    """Destination class of a shipment row joined to its site (`site_direct_store_flag`, `site_channel`).

    A shipment to one of the company's own organisations (a non-zero internal
    organisation code) is 'OTHERS'; otherwise club or non-club direct store
    delivery, or distribution centre.
    """
    internal = F.coalesce((F.col("internal_org_code").isNotNull()) & (F.trim("internal_org_code") != "0")
                          & (F.trim("internal_org_code") != ""), F.lit(False))
    dsd = F.coalesce(F.col("site_direct_store_flag") == direct_store_flag, F.lit(False))
    club = F.coalesce(F.col("site_channel") == club_channel, F.lit(False))
    return (F.when(internal, "OTHERS").when(dsd & club, "DSD CLUB").when(dsd, "DSD NON-CLUB")
            .otherwise("DC"))
