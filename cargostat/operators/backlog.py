"""Order backlog as it stood at past moments, read off the change log."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargostat.config import DEFAULT_RULES, Rules
from cargostat.functions.columns import is_cancelled, norm
from cargostat.operators.history import KEY, build_change_log, line_window
from cargostat.operators.orders import with_header


def past_due_backlog(lines: DataFrame, headers: DataFrame, history: DataFrame, weeks: DataFrame,
                     until: _dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Open and past-due lines and quantity per plant at the end of each planning week up to `until`.

    Every event of a line holds from the midnight after it to the next event
    or the shipment. Events of a plant that hold over the same days are added
    up first; only these sums are repeated for the weeks they span.
    """
    no = F.lit(False)
    cancelled = F.coalesce(is_cancelled("line_status", rules), no) | F.coalesce(F.col("header_cancelled_flag") == "Y", no)
    gone = F.col("ship_confirm_ts").isNull() & F.coalesce(norm("line_status").isin(*rules.finished_statuses), no)
    kept = with_header(lines, headers, {"cancelled_flag": "header_cancelled_flag"}).where(
        (F.col("shippable_flag") == "Y") & ~cancelled & ~gone)

    log = build_change_log(kept, history, rules)
    events = log.select(KEY, "event_ts", "promise_ts", "ordered_qty", F.lead("event_ts").over(line_window()).alias("next_ts"))
    first = F.date_add(F.to_date("event_ts"), 1)
    last = F.least(F.to_date("next_ts"), F.to_date("ship_confirm_ts"), F.date_add(F.lit(until), 1))
    spans = events.join(kept.select(KEY, "plant_code", "ship_confirm_ts"), KEY).select(
        "plant_code", "ordered_qty", first.alias("first"), last.alias("last"),
        F.date_add(F.to_date("promise_ts"), 1).alias("due")).where("first <= last")
    spans = spans.groupBy("plant_code", "first", "last", "due").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("ordered_qty"), F.lit(0.0)).alias("qty"))

    ends = weeks.where(F.col("end_date") <= F.lit(until)).agg(
        F.collect_set(F.struct(F.date_add("end_date", 1).alias("at"), "week_id")).alias("ends"))
    spanned = spans.withColumn("ends", ends.scalar()).withColumn(
        "end", F.explode(F.filter("ends", lambda e: e["at"].between(F.col("first"), F.col("last")))))
    late = F.col("end.at") >= F.col("due")
    return spanned.groupBy(F.col("end.week_id").alias("week_id"), "plant_code").agg(
        F.sum("n").alias("open_lines"), F.sum("qty").alias("open_qty"),
        F.sum(F.when(late, F.col("n")).otherwise(0)).alias("past_due_lines"),
        F.sum(F.when(late, F.col("qty")).otherwise(0.0)).alias("past_due_qty"))
