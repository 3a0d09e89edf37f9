"""The service-metrics job: one row per line event with every service measure.

Plan shape (see `build_service_metrics`):

1. change log, hash-partitioned by line, with all line windows;
2. per-line values read off the log (latest row, grouped reasons) - no shuffle,
   as the log is already partitioned by line;
3. the line context (site, plant, product, header, arrival correction);
4. per-order values (first reschedule reason, earliest promise candidates,
   status counters) as partial aggregates, attached to a *narrow* key table
   so only ids and a few values move when an order is hot;
5. per-line measures joined back to the log on the line key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargostat.config import DEFAULT_RULES, Rules
from cargostat.functions.columns import norm, promise_to_utc
from cargostat.operators import history as H
from cargostat.operators import service as S
from cargostat.operators.lookups import assign_week, spread_lookup, week_days
from cargostat.sources.sinks import ensure_checkpoint_dir

KEY = "fulfilment_line_id"


@dataclass
class ServiceInputs:
    lines: DataFrame
    history: DataFrame
    headers: DataFrame
    sites: DataFrame
    plants: DataFrame
    products: DataFrame
    fixes: DataFrame
    weeks: DataFrame


def inputs_from_tables(t) -> ServiceInputs:
    return ServiceInputs(t.order_lines, t.order_history, t.order_headers, t.customer_sites, t.plants,
                         t.products, t.arrival_fixes, t.planning_weeks)


def change_log(lines: DataFrame, history: DataFrame, rules: Rules = DEFAULT_RULES, notes: tuple[str, ...] = ()) -> DataFrame:
    """The change log with windows, from/to dates, effective reasons and change classes; `notes`: further history columns."""
    log = H.build_change_log(lines, history, rules, notes)
    log = H.with_line_windows(log, rules)
    log = H.with_change_from_to(log, rules)
    log = H.with_effective_reason(log, rules)
    log = H.with_change_class(log, rules)
    return H.with_supplier_change(log)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint folder and cut its lineage.

    Used where one intermediate feeds several branches: it is computed once,
    and an executor lost later recomputes from the checkpoint, not from the
    raw tables.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _override_customer(rules: Rules):
    return F.coalesce(norm("site_customer_name").startswith(rules.promise_override_customer_prefix), F.lit(False))


def order_values(line_base: DataFrame, log: DataFrame, rules: Rules = DEFAULT_RULES, kept: tuple[str, ...] = ()) -> DataFrame:
    """Per-line copies of order-wide values, computed without any order-wide window; `kept`: columns of the lines that come along.

    The earliest final promise of an order depends on the order's first
    reason, which is constant per order, so it is assembled from three
    partial minima (request and original request of override-customer
    lines, converted promise of the others) and the reason.
    """
    override = F.col("__override")
    first_reason = H.order_first_reason(log)
    minima = line_base.groupBy("order_number").agg(
        F.min(F.when(override, F.col("request_ts"))).alias("__min_request"),
        F.min(F.when(override, F.col("original_request_ts"))).alias("__min_original"),
        F.min(F.when(~override, F.col("__promise_utc"))).alias("__min_promise"),
    )
    per_order = minima.join(first_reason, "order_number", "left")
    excused = F.coalesce(norm("order_first_reason").isin(*rules.promise_override_reasons), F.lit(False))
    per_order = per_order.select(
        "order_number", "order_first_reason",
        F.least(F.when(excused, F.col("__min_request")).otherwise(F.col("__min_original")),
                F.col("__min_promise")).alias("order_min_promise_ts"),
    )
    counted = line_base.filter(F.col("item_code").isNotNull())
    by_order = counted.groupBy("order_number", "line_status").agg(F.count("*").alias("__n_order"))
    by_shipment = counted.groupBy("shipment_id", "line_status").agg(F.count("*").alias("__n_shipment"))
    keys = line_base.select(KEY, "order_number", "line_status", "shipment_id", "item_code", *kept)
    # One order may hold a tenth of all lines, and lines not yet shipped share the missing shipment.
    keyed = spread_lookup(keys, per_order, {"order_number": "order_number"}, {
        "order_first_reason": "order_first_reason", "order_min_promise_ts": "order_min_promise_ts"})
    keyed = spread_lookup(keyed, by_order, {"order_number": "order_number", "line_status": "line_status"},
                          {"__n_order": "__n_order"}, null_safe=True)
    keyed = spread_lookup(keyed, by_shipment, {"shipment_id": "shipment_id", "line_status": "line_status"},
                          {"__n_shipment": "__n_shipment"}, null_safe=True)
    has_item = F.col("item_code").isNotNull()
    return keyed.select(
        KEY, *kept, "order_first_reason", "order_min_promise_ts",
        F.when(has_item, F.try_divide(F.lit(1.0), F.col("__n_order"))).alias("line_order_counter"),
        F.when(has_item, F.try_divide(F.lit(1.0), F.col("__n_shipment"))).alias("line_shipment_counter"),
    )


def ordered_pack_columns() -> dict:
    return {f"line_ordered_{unit}": F.col("ordered_qty") * F.col(f"item_to_{one}")
            for unit, one in (("bottles", "bottle"), ("pack24", "pack24"), ("pallets", "pallet"))}


def line_service_frame(inp: ServiceInputs, log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per line with every line-level service measure."""
    from_log = log.filter(F.col("latest_flag") == "Y").select(
        KEY, "original_request_ts", F.col("original_qty").alias("latest_original_qty"), F.col("line_shortage_reason").alias("shortage_reason"),
        F.col("line_cancelled_shortage_reason").alias("__cancelled_shortage"),
        F.col("line_last_reason").alias("last_reason"))
    own = {"__override": _override_customer(rules), "__promise_utc": promise_to_utc("promise_ts", rules)}
    # The order-wide values need few columns of a line. Only these are materialized for the aggregates
    # that read them, so whole lines pass the plan once.
    narrow = S.line_context(inp.lines, inp.sites, rules=rules).withColumns(own).select(
        KEY, "order_number", "line_status", "shipment_id", "item_code", "request_ts", *own)
    read_off = tuple(c for c in from_log.columns if c != KEY)
    ov = order_values(checkpointed(narrow.join(from_log, KEY)), log, rules, read_off)
    corrections = S.merge_arrival_corrections(inp.fixes)
    ctx = S.line_context(inp.lines, inp.sites, inp.plants, inp.products, inp.headers, corrections, rules)
    df = ctx.join(ov, KEY).withColumns(own | {
        "cancelled_shortage_reason": F.when(F.coalesce(S.is_cancelled("line_status", rules), F.lit(False)),
                                            F.col("__cancelled_shortage")),
    })
    excused = F.coalesce(norm("order_first_reason").isin(*rules.promise_override_reasons), F.lit(False))
    df = df.withColumns({
        "final_promise_ts": F.when(F.col("__override"), F.when(excused, F.col("request_ts"))
                                   .otherwise(F.col("original_request_ts"))).otherwise(F.col("__promise_utc")),
        **S.arrival_columns(),
        **S.delivery_window_columns(),
        "pickup_local_ts": S.pickup_local(rules),
        "pack_factor": S.product_pack_factor(rules),
        "created_customer_ts": S.creation_in_customer_zone(rules),
    })
    df = df.withColumns({
        "delivered_ts": S.delivered_ts(rules),
        "committed_ts": S.committed_ts(rules),
        "deadline_ts": S.deadline_ts(rules),
    })
    df = df.withColumns({"on_time_status": S.on_time_status(rules), "days_after_commit": S.days_after_commit(rules)})
    df = df.withColumn("want_date_status", S.want_date_status(rules))
    df = df.withColumns({"recovery_days": S.recovery_days(rules), **S.fill_quantity_columns(),
                         **S.classify_delivery_columns(rules)})
    df = df.withColumns({
        **ordered_pack_columns(),
        "contract_lead_days": F.col("site_contract_lead_days"),
        "buffer_minutes": F.col("site_buffer_minutes"),
        **{k: v for k, v in S.cancellation_columns(rules).items() if k == "load_type_out"},
        **S.cancel_bucket_columns(rules),
    })
    df = df.withColumnRenamed("cancel_reason", "line_cancel_reason")
    days = week_days(inp.weeks)
    df = assign_week(df, days, F.col("original_request_ts"), "request")
    df = assign_week(df, days, F.col("final_promise_ts"), "promise",
                     columns=("planning_year", "planning_week", "week_label"))
    return df


LINE_COLUMNS = [
    "ship_to_site", "plant_code", "item_code", "carrier_name", "shipment_id", "delivery_id", "line_status",
    "load_type", "transport_mode", "make_to_order_code", "ship_confirm_ts", "pickup_appt_ts", "delivery_appt_ts",
    "order_first_reason", "final_promise_ts", "order_min_promise_ts", "arrival_ts", "arrival_source",
    "window_start_ts", "window_end_ts", "pickup_local_ts", "delivered_ts", "committed_ts", "deadline_ts",
    "on_time_status", "days_after_commit", "want_date_status", "recovery_days", "short_cases", "short_bottles",
    "short_pack24", "short_pallets", "in_full_flag", "feed_shipped_capped", "delivery_class", "drop_flag",
    "shortage_reason", "cancelled_shortage_reason", "load_type_out", "line_cancel_reason", "last_reason",
    "created_customer_ts", "contract_lead_days", "buffer_minutes", "request_year", "request_week",
    "promise_year", "promise_week", "promise_week_label", "line_ordered_qty", "line_shipped_qty",
    "line_cancelled_qty", "line_ordered_bottles", "line_ordered_pack24", "line_ordered_pallets",
    "line_order_counter", "line_shipment_counter", "pack_factor", "latest_original_qty", "cancel_bucket",
    "line_promise_ts", "feed_shipped_qty",
]

EVENT_COLUMNS = [
    "fulfilment_line_id", "history_id", "order_number", "line_key", "source_id", "line_source_id", "event_kind",
    "event_ts", "request_ts", "promise_ts", "ordered_qty", "reason_code", "user_name", "change_counter",
    "event_seq", "latest_flag", "original_qty", "neighbour_request_ts", "neighbour_promise_ts",
    "original_request_ts", "current_request_ts", "current_promise_ts", "request_from_ts", "request_to_ts",
    "promise_from_ts", "promise_to_ts", "effective_reason", "change_direction", "change_type",
    "supplier_change_flag",
]


#: Measures that only a line's latest event carries, so that sums over events count each line once.
LATEST_MEASURES = {
    "m_ordered_qty": "line_ordered_qty", "m_shipped_qty": "line_shipped_qty", "m_cancelled_qty": "line_cancelled_qty",
    "m_short_cases": "short_cases", "m_short_pack24": "short_pack24", "m_ordered_bottles": "line_ordered_bottles",
    "m_ordered_pack24": "line_ordered_pack24", "m_ordered_pallets": "line_ordered_pallets",
}


def latest_measure_columns() -> dict:
    latest = F.col("latest_flag") == "Y"
    return {out: F.when(latest, F.col(c)).otherwise(F.lit(0.0)) for out, c in LATEST_MEASURES.items()} | {
        "item_counter": F.when(latest, F.lit(1))}


def service_frames(inp: ServiceInputs, rules: Rules = DEFAULT_RULES, reportable_only: bool = True, notes: tuple[str, ...] = (),
                   details: tuple[str, ...] = ()):
    """(log, per-line measures, per-event metrics) over all or only reportable lines.

    The metrics also carry `notes`, further history columns, and `details`, further line columns.
    """
    # Headers are joined once; their columns ride along for the reportable test and the rules.
    lines = S.with_header_columns(inp.lines, inp.headers, how="inner" if reportable_only else "left")
    if reportable_only:
        lines = lines.filter(S.reportable_condition(rules))
    inp = ServiceInputs(lines, inp.history, None, inp.sites, inp.plants, inp.products, inp.fixes, inp.weeks)
    # The log feeds the per-line values, the per-order reasons and the final join. It is checkpointed
    # so its shuffle, sort and windows run once; it keeps its line partitioning, and later runs over
    # changed inputs compute their own.
    ensure_checkpoint_dir(lines.sparkSession)
    log = change_log(lines, inp.history, rules, notes).checkpoint()
    per_line = line_service_frame(inp, log, rules).withColumns({
        "line_ordered_qty": F.col("ordered_qty"), "line_shipped_qty": F.col("shipped_qty"),
        "line_cancelled_qty": F.col("cancelled_qty"), "line_promise_ts": F.col("promise_ts")})
    narrow = per_line.select(KEY, *LINE_COLUMNS, *details)
    metrics = log.select(*EVENT_COLUMNS, *notes).join(narrow, KEY)
    latest = F.col("latest_flag") == "Y"
    line_cancelled = F.coalesce(S.is_cancelled("line_status", rules), F.lit(False))
    metrics = metrics.withColumns({
        "lead_time_days": S.lead_time_days(rules),
        "cancel_reason": F.when((F.col("event_kind") == "UPDATE") & line_cancelled, F.col("reason_code")),
        "order_counter": F.when(latest, F.col("line_order_counter")),
        "shipment_counter": F.when(latest, F.col("line_shipment_counter")),
        **latest_measure_columns(),
    })
    metrics = metrics.withColumns(S.lead_time_compliance_columns(rules))
    return log, per_line, metrics


def build_service_metrics(inp: ServiceInputs, rules: Rules = DEFAULT_RULES, reportable_only: bool = True) -> DataFrame:
    """One row per line event of the reportable lines with all service measures."""
    return service_frames(inp, rules, reportable_only)[2]
