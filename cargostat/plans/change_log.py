"""Queries over the line-event change log, each taking (spark, folder).

They all run over every order line (the service-metrics job restricts to
reportable lines; these expose the same rules for any line).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargostat.config import DEFAULT_RULES
from cargostat.functions.columns import wall_clock
from cargostat.operators import history as H
from cargostat.operators.lookups import spread_lookup
from cargostat.plans.service_metrics import change_log, inputs_from_tables, service_frames
from cargostat.sources.tables import Tables

KEY = "fulfilment_line_id"
EVENT_KEY = [KEY, "history_id"]

# Moment at which line_state_as_of rebuilds line states by default.
DEFAULT_STATE_AS_OF = _dt.datetime(2025, 6, 30)


def _log(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return change_log(t.order_lines, t.order_history, DEFAULT_RULES)


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    return service_frames(inputs_from_tables(Tables(spark, folder)), DEFAULT_RULES, reportable_only=False)[2]


def build_change_log(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return H.build_change_log(t.order_lines, t.order_history).select(*H.LOG_COLUMNS)


def flag_latest_change(spark: SparkSession, folder: str) -> DataFrame:
    return _log(spark, folder).select(*EVENT_KEY, F.col("event_seq").cast("int"), "latest_flag")


def previous_or_current_qty(spark: SparkSession, folder: str) -> DataFrame:
    return _log(spark, folder).select(*EVENT_KEY, "original_qty")


def neighbour_dates(spark: SparkSession, folder: str) -> DataFrame:
    return _log(spark, folder).select(*EVENT_KEY, "neighbour_request_ts", "neighbour_promise_ts")


def original_request_date(spark: SparkSession, folder: str) -> DataFrame:
    return _log(spark, folder).filter(F.col("latest_flag") == "Y").select(KEY, "original_request_ts")


def change_from_to(spark: SparkSession, folder: str) -> DataFrame:
    return _log(spark, folder).select(*EVENT_KEY, "request_from_ts", "request_to_ts", "promise_from_ts",
                                      "promise_to_ts")


def effective_change_reason(spark: SparkSession, folder: str) -> DataFrame:
    return _log(spark, folder).select(*EVENT_KEY, "effective_reason")


def classify_change(spark: SparkSession, folder: str) -> DataFrame:
    return _log(spark, folder).select(*EVENT_KEY, "change_direction", "change_type")


def flag_supplier_change(spark: SparkSession, folder: str) -> DataFrame:
    return _log(spark, folder).select(*EVENT_KEY, "supplier_change_flag")


def first_reschedule_reason(spark: SparkSession, folder: str) -> DataFrame:
    log = _log(spark, folder)
    per_order = H.order_first_reason(log)
    return spread_lookup(log.select(*EVENT_KEY, "order_number"), per_order, {"order_number": "order_number"},
                         {"order_first_reason": "order_first_reason"}).select(*EVENT_KEY, "order_number", "order_first_reason")


def shortage_reason(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    log = change_log(t.order_lines, t.order_history)
    return H.line_shortage_reasons(log, t.order_lines)


def order_status_counter(spark: SparkSession, folder: str) -> DataFrame:
    return _metrics(spark, folder).select(*EVENT_KEY, "order_counter", "shipment_counter")


def earliest_order_promise(spark: SparkSession, folder: str) -> DataFrame:
    return _metrics(spark, folder).select(*EVENT_KEY, "order_min_promise_ts")


def line_state_as_of(spark: SparkSession, folder: str, as_of: _dt.datetime = DEFAULT_STATE_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    past = t.order_history.where(F.col("event_ts") <= wall_clock(as_of))
    return H.line_state_as_of(H.build_change_log(t.order_lines, past), as_of)
