"""Per-line service-rule queries, each taking (spark, folder).

Simple rules build a line context with only the dimensions they read, and
rules on events join it to the change log. Rules that depend on the final
promise take the line measures of the service-metrics plan over every line.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargostat.config import DEFAULT_RULES as R
from cargostat.operators import history as H
from cargostat.operators import service as S
from cargostat.plans.service_metrics import (LATEST_MEASURES, inputs_from_tables, latest_measure_columns, ordered_pack_columns,
                                             service_frames)
from cargostat.sources.sinks import fresh_folder, overwrite_table, read_state, write_state
from cargostat.sources.tables import Tables

KEY = "fulfilment_line_id"
EVENT_KEY = [KEY, "history_id"]


def _frames(spark: SparkSession, folder: str):
    return service_frames(inputs_from_tables(Tables(spark, folder)), R, reportable_only=False)


def _per_line(spark: SparkSession, folder: str) -> DataFrame:
    return _frames(spark, folder)[1]


def _events(t: Tables) -> DataFrame:
    """All line events with the values of their line's windows, partitioned by line."""
    return H.with_line_windows(H.build_change_log(t.order_lines, t.order_history, R), R)


def _latest(t: Tables, **columns: str) -> DataFrame:
    """One row per line: values of its latest event, by their new names."""
    return _events(t).filter(F.col("latest_flag") == "Y").select(KEY, *[F.col(c).alias(n) for n, c in columns.items()])


def _select(df: DataFrame, cols: dict) -> DataFrame:
    return df.select(KEY, *[e.alias(n) for n, e in cols.items()])


def fill_quantities(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _select(S.line_context(t.order_lines, products=t.products), S.fill_quantity_columns())


def merge_into_corrections(spark: SparkSession, entries: DataFrame, table: str) -> DataFrame:
    """Merge a batch of entries into the written table of one current correction per delivery.

    Each merge writes a new version beside the last and commits it when complete, so a merge that
    stops midway changes nothing. Batches may come in any order, and a repeated one changes no row.
    """
    state = read_state(spark, table)
    entries = entries.select("delivery_id", "arrival_ts", "fix_id", "entered_ts")
    if state is not None:
        entries = spark.read.parquet(state["folder"]).unionByName(entries)
    version = 0 if state is None else state["version"] + 1
    out = f"{table}/v={version}-{uuid.uuid4().hex}"
    overwrite_table(S.merge_arrival_corrections(entries), out)
    write_state(spark, table, {"version": version, "folder": out})
    return spark.read.parquet(out)


def merge_arrival_corrections(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge all manual arrival corrections into the table at `target`, a new one unless given."""
    return merge_into_corrections(spark, Tables(spark, folder).arrival_fixes, target or fresh_folder(spark, "arrival_corrections"))


def reconcile_arrival(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    ctx = S.line_context(t.order_lines, corrections=S.merge_arrival_corrections(t.arrival_fixes))
    return _select(ctx, S.arrival_columns())


def delivery_window(spark: SparkSession, folder: str) -> DataFrame:
    return _select(Tables(spark, folder).order_lines, S.delivery_window_columns())


def pickup_in_destination_zone(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    ctx = S.line_context(t.order_lines, sites=t.customer_sites, plants=t.plants)
    return _select(ctx, {"pickup_local_ts": S.pickup_local(R)})


def site_service_parameters(spark: SparkSession, folder: str) -> DataFrame:
    return S.site_service_parameters(Tables(spark, folder).customer_sites, R)


def filter_reportable_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return S.filter_reportable_lines(t.order_lines, t.order_headers, R).select(KEY, "order_number")


def reporting_times(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    ctx = S.line_context(t.order_lines, sites=t.customer_sites,
                         corrections=S.merge_arrival_corrections(t.arrival_fixes))
    ctx = ctx.withColumns(S.arrival_columns())
    return _select(ctx, S.reporting_time_columns(R))


def product_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return S.product_attributes(Tables(spark, folder).products, R)


def classify_delivery(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _select(S.line_context(t.order_lines, sites=t.customer_sites), S.classify_delivery_columns(R))


def local_time_views(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    ctx = S.line_context(t.order_lines, sites=t.customer_sites, plants=t.plants)
    return _select(ctx, S.local_time_columns(R))


def actual_delivery_date(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    ctx = S.line_context(t.order_lines, sites=t.customer_sites,
                         corrections=S.merge_arrival_corrections(t.arrival_fixes))
    return _select(ctx.withColumns(S.arrival_columns()), {"delivered_ts": S.delivered_ts(R)})


def delivery_deadline(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    ctx = S.line_context(t.order_lines, sites=t.customer_sites).withColumns(S.delivery_window_columns())
    return _select(ctx, {"deadline_ts": S.deadline_ts(R)})


def final_promise_date(spark: SparkSession, folder: str) -> DataFrame:
    return _per_line(spark, folder).select(KEY, "final_promise_ts")


def committed_date(spark: SparkSession, folder: str) -> DataFrame:
    return _per_line(spark, folder).select(KEY, "committed_ts")


def on_time_status(spark: SparkSession, folder: str) -> DataFrame:
    return _per_line(spark, folder).select(KEY, "on_time_status")


def want_date_status(spark: SparkSession, folder: str) -> DataFrame:
    return _per_line(spark, folder).select(KEY, "want_date_status", F.col("days_after_commit").cast("int"))


def recovery_days(spark: SparkSession, folder: str) -> DataFrame:
    return _per_line(spark, folder).select(KEY, "recovery_days")


def assign_planning_week(spark: SparkSession, folder: str) -> DataFrame:
    return _per_line(spark, folder).select(KEY, "request_year", "request_week", "promise_year", "promise_week")


def cancel_reason_bucket(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    lines = t.order_lines.select(KEY, "line_status").join(_latest(t, last_reason="line_last_reason"), KEY)
    return _select(lines, S.cancel_bucket_columns(R))


def pack_equivalent_measures(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    lines = S.line_context(t.order_lines, products=t.products).select(
        KEY, "ordered_qty", "cancelled_qty", "feed_shipped_qty", S.product_pack_factor(R).alias("pack_factor"))
    return _select(lines.join(_latest(t, original_qty="original_qty"), KEY), S.pack_equivalent_columns(R))


def apply_cancellation_rules(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    lines = S.with_header_columns(t.order_lines, t.order_headers).select(KEY, "line_status", "load_type", "header_status")
    events = H.build_change_log(t.order_lines, t.order_history, R).select(*EVENT_KEY, "event_kind", "reason_code")
    return events.join(lines, KEY).select(*EVENT_KEY, *[c.alias(n) for n, c in S.cancellation_columns(R).items()])


def _lead_times(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    lines = S.line_context(t.order_lines, sites=t.customer_sites).select(
        KEY, "make_to_order_code", F.col("site_contract_lead_days").alias("contract_lead_days"),
        S.creation_in_customer_zone(R).alias("created_customer_ts"))
    return _events(t).join(lines, KEY).withColumn("lead_time_days", S.lead_time_days(R))


def lead_time_days(spark: SparkSession, folder: str) -> DataFrame:
    return _lead_times(spark, folder).select(*EVENT_KEY, "lead_time_days")


def lead_time_compliance(spark: SparkSession, folder: str) -> DataFrame:
    return _lead_times(spark, folder).select(
        *EVENT_KEY, *[c.alias(n) for n, c in S.lead_time_compliance_columns(R).items()])


def mask_superseded_measures(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    lines = S.line_context(t.order_lines, products=t.products).withColumns({
        **S.fill_quantity_columns(), **ordered_pack_columns(), "line_ordered_qty": F.col("ordered_qty"),
        "line_shipped_qty": F.col("shipped_qty"), "line_cancelled_qty": F.col("cancelled_qty")})
    return _events(t).select(*EVENT_KEY, "latest_flag").join(lines.select(KEY, *LATEST_MEASURES.values()), KEY).select(
        *EVENT_KEY, *[c.alias(n) for n, c in latest_measure_columns().items()])
