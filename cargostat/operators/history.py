"""The line-event change log and the window measures read off it.

The log holds one CREATE event per order line (current values) and one
UPDATE event per history change matched to that line. It is hash-partitioned
once by fulfilment_line_id; duplicate history rows are removed and every
line window is evaluated on that same partitioning, so the log is shuffled
only once. Values that span a whole order are never computed with an
order-wide window (one standing order can hold a tenth of all lines);
they are partial aggregates grouped by order and joined back per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargostat.config import DEFAULT_RULES, Rules
from cargostat.functions.columns import home_day, is_cancelled, norm, promise_to_utc, wall_clock

KEY = "fulfilment_line_id"
CREATE, UPDATE = "CREATE", "UPDATE"

LOG_COLUMNS = ["fulfilment_line_id", "history_id", "line_key", "order_number", "source_id", "event_kind",
               "event_ts", "request_ts", "promise_ts", "ordered_qty", "reason_code", "user_name",
               "change_counter"]


def kind_rank() -> Column:
    """CREATE sorts before UPDATE at equal event times."""
    return F.when(F.col("event_kind") == CREATE, 0).otherwise(1)


def line_window():
    """Line order: event time, CREATE before UPDATE, then history id.

    It orders by plain columns alone (CREATE is also first by name), so that all windows over a log share one sort.
    """
    return Window.partitionBy(KEY).orderBy("event_ts", "event_kind", "history_id")


def line_order_struct() -> Column:
    return F.struct(F.col("event_ts"), kind_rank().alias("k"), F.col("history_id"))


def build_change_log(lines: DataFrame, history: DataFrame, rules: Rules = DEFAULT_RULES, notes: tuple[str, ...] = ()) -> DataFrame:
    """Stack CREATE events and matched history UPDATE events, hash-partitioned by line.

    Besides the log columns the result carries, per event, the line's own
    source (`line_source_id`) and its final request and promise
    (`current_request_ts`, `current_promise_ts`, the promise converted to UTC), and `notes`,
    further text columns of history.
    """
    base = lines.select(
        KEY, "line_key", "order_number", F.col("source_id").alias("line_source_id"),
        F.col("request_ts").alias("current_request_ts"),
        promise_to_utc("promise_ts", rules).alias("current_promise_ts"),
    )
    creates = lines.select(
        KEY, F.lit(None).cast("bigint").alias("history_id"), "line_key", "order_number", "source_id",
        F.lit(CREATE).alias("event_kind"), F.col("created_ts").alias("event_ts"), "request_ts",
        promise_to_utc("promise_ts", rules).alias("promise_ts"), "ordered_qty",
        F.lit(None).cast("string").alias("reason_code"), F.lit(None).cast("string").alias("user_name"),
        F.lit(0).alias("change_counter"), F.col("source_id").alias("line_source_id"),
        F.col("request_ts").alias("current_request_ts"),
        promise_to_utc("promise_ts", rules).alias("current_promise_ts"), *[F.lit(None).cast("string").alias(n) for n in notes],
    )
    # One scan and one shuffle of history: each row offers its candidate keys ("K" + line_key for
    # legacy lines, "I" + line id for the others) and meets a single key table of the lines, so a
    # NULL key matches nothing and a line is only ever matched by the key of its own source.
    candidates = F.filter(F.array(F.concat(F.lit("K"), F.col("line_key")),
                                  F.concat(F.lit("I"), F.col(KEY).cast("string"))), lambda k: k.isNotNull())
    h = history.select(
        F.explode(candidates).alias("match_key"), "history_id", F.col("source_id").alias("h_source_id"),
        "event_ts", "request_ts", "promise_ts", "ordered_qty", "reason_code", "user_name", *notes,
    )
    legacy = F.col("line_source_id") == rules.legacy_source_id
    keyed = base.filter(F.col("line_source_id").isNotNull()).withColumn(
        "match_key", F.when(legacy, F.concat(F.lit("K"), F.col("line_key")))
        .otherwise(F.concat(F.lit("I"), F.col(KEY).cast("string"))))
    matched = h.join(keyed, "match_key")
    updates = matched.select(
        KEY, "history_id", "line_key", "order_number", F.col("h_source_id").alias("source_id"),
        F.lit(UPDATE).alias("event_kind"), "event_ts", "request_ts", "promise_ts", "ordered_qty",
        "reason_code", "user_name", F.lit(1).alias("change_counter"), "line_source_id",
        "current_request_ts", "current_promise_ts", *notes,
    )
    log = creates.unionByName(updates).repartition(KEY)
    # History rows sharing a history_id are exact copies: one change. They are neighbours in the order of the line
    # windows, which therefore need no sort of their own.
    copies = Window.partitionBy(KEY, "event_ts", "event_kind", "history_id").orderBy("history_id")
    return log.withColumn("__copy", F.row_number().over(copies)).where("__copy = 1").drop("__copy")


def is_legacy(rules: Rules = DEFAULT_RULES) -> Column:
    return F.col("line_source_id") == rules.legacy_source_id


def with_line_windows(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add event_seq, latest_flag, original_qty, neighbours, the original request and the line's grouped reasons.

    All expressions share one partitioning and one sort order, so Spark
    evaluates them in a single pass over the log.
    """
    w = line_window()
    full = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev_or_self = w.rowsBetween(-1, 0)
    self_or_next = w.rowsBetween(0, 1)
    prev_kind = F.lag("event_kind").over(w)
    reason = norm("reason_code")
    upd = F.col("event_kind") == UPDATE
    first_listed = lambda codes: F.first(F.when(upd & reason.isin(*codes), reason), ignorenulls=True).over(full)
    out = log.select(
        "*",
        F.row_number().over(w).alias("event_seq"),
        F.lead(F.lit(1)).over(w).isNull().alias("__latest"),
        F.first("ordered_qty").over(prev_or_self).alias("original_qty"),
        F.last("request_ts").over(self_or_next).alias("__next_request"),
        F.last("promise_ts").over(self_or_next).alias("__next_promise"),
        F.when(prev_kind.isNull() | (prev_kind == CREATE), F.col("request_ts"))
        .otherwise(F.lag("request_ts").over(w)).alias("__prev_request"),
        F.when(prev_kind.isNull() | (prev_kind == CREATE), F.col("promise_ts"))
        .otherwise(F.lag("promise_ts").over(w)).alias("__prev_promise"),
        F.nth_value("request_ts", 2).over(full).alias("__second_request"),
        first_listed(rules.shortage_reasons).alias("line_shortage_reason"),
        first_listed(rules.cancelled_shortage_reasons).alias("line_cancelled_shortage_reason"),
        F.last(F.when(upd & F.col("reason_code").isNotNull(), reason), ignorenulls=True).over(full)
        .alias("line_last_reason"),
    )
    legacy = is_legacy(rules)
    only = F.col("__latest") & (F.col("event_seq") == 1)
    return out.select(
        *[c for c in out.columns if not c.startswith("__")],
        F.when(F.col("__latest"), "Y").otherwise("N").alias("latest_flag"),
        F.when(legacy, F.col("__next_request")).otherwise(F.col("__prev_request")).alias("neighbour_request_ts"),
        F.when(legacy, F.col("__next_promise")).otherwise(F.col("__prev_promise")).alias("neighbour_promise_ts"),
        F.when(only, F.col("request_ts")).otherwise(F.col("__second_request")).alias("original_request_ts"),
    )


def with_change_from_to(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The request and promise each event changed from and to (needs with_line_windows)."""
    legacy = is_legacy(rules)
    latest = F.col("latest_flag") == "Y"
    create = F.col("event_kind") == CREATE
    n_req, n_prom = F.col("neighbour_request_ts"), F.col("neighbour_promise_ts")
    return log.withColumns({
        "request_from_ts": F.when(legacy & ~create, F.col("request_ts")).otherwise(n_req),
        "request_to_ts": F.when(latest, F.col("current_request_ts")).when(legacy, n_req)
        .otherwise(F.col("request_ts")),
        "promise_from_ts": F.when(create, n_req).when(legacy, F.col("promise_ts")).otherwise(n_prom),
        "promise_to_ts": F.when(create, n_req).when(latest, F.col("current_promise_ts")).when(legacy, n_prom)
        .otherwise(F.col("promise_ts")),
    })


def _moved(a: Column, b: Column, rules: Rules) -> Column:
    """True when two UTC wall clocks fall on different home-zone days; NULL sides never move."""
    return F.coalesce(home_day(a, rules) != home_day(b, rules), F.lit(False))


def with_effective_reason(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep an UPDATE's reason only if the request or promise moved to another home-zone day."""
    latest = F.col("latest_flag") == "Y"
    req_other = F.when(latest, F.col("current_request_ts")).otherwise(F.col("request_ts"))
    prom_other = F.when(latest, F.col("current_promise_ts")).otherwise(F.col("promise_ts"))
    moved = _moved(F.col("neighbour_request_ts"), req_other, rules) | \
        _moved(F.col("neighbour_promise_ts"), prom_other, rules)
    return log.withColumn("effective_reason",
                          F.when((F.col("event_kind") == UPDATE) & moved, F.col("reason_code")))


def with_change_class(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Push/pull of the promise (unshifted days) and customer/supplier/other change (home-zone days)."""
    upd = F.col("event_kind") == UPDATE
    pf, pt = F.to_date("promise_from_ts"), F.to_date("promise_to_ts")
    direction = F.when(pt > pf, "Push").when(pt < pf, "Pull")
    ctype = (F.when(_moved(F.col("promise_from_ts"), F.col("promise_to_ts"), rules), "Customer Change")
             .when(_moved(F.col("request_from_ts"), F.col("request_to_ts"), rules), "Supplier Change")
             .otherwise("Other"))
    return log.withColumns({"change_direction": F.when(upd, direction), "change_type": F.when(upd, ctype)})


def with_supplier_change(log: DataFrame) -> DataFrame:
    """'Y' where the request day moved and the promise day did not."""
    latest = F.col("latest_flag") == "Y"
    rf = F.to_date("request_from_ts")
    pf = F.to_date("promise_from_ts")
    on_latest = (rf != F.to_date("current_request_ts")) & (pf == F.to_date("current_promise_ts"))
    on_other = (rf != F.to_date("request_to_ts")) & (pf == F.to_date("promise_ts"))
    create_latest = latest & (F.col("event_kind") == CREATE)
    flag = F.when(create_latest, F.lit(None)).when(latest, F.when(on_latest, "Y")).otherwise(F.when(on_other, "Y"))
    return log.withColumn("supplier_change_flag", flag.cast("string"))


# --- per-order and per-line values (aggregates, never order-wide windows) ---

def order_first_reason(log: DataFrame) -> DataFrame:
    """Per order: the effective reason of its earliest event that has one.

    Events are ordered by time, line, CREATE first, history id. min_by is a
    partial aggregate, so a huge order is combined map-side before the shuffle.
    """
    order = F.struct(F.col("event_ts"), F.col(KEY), kind_rank().alias("k"), F.col("history_id"))
    return (log.filter(F.col("effective_reason").isNotNull())
            .groupBy("order_number")
            .agg(F.min_by("effective_reason", order).alias("order_first_reason")))


def per_line_values(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per line, in one aggregation over the line-partitioned log (no shuffle):

    original request (same on every event), the latest event's previous
    quantity, the first UPDATE reason in each shortage list, and the last
    UPDATE reason that is not NULL.
    """
    reason = norm("reason_code")
    upd = F.col("event_kind") == UPDATE
    first_in = lambda codes: F.min_by(F.when(upd & reason.isin(*codes), reason),
                                      F.when(upd & reason.isin(*codes), line_order_struct()))
    has_reason = upd & F.col("reason_code").isNotNull()
    return log.groupBy(KEY).agg(
        F.max("original_request_ts").alias("original_request_ts"),
        F.max_by("original_qty", "event_seq").alias("latest_original_qty"),
        first_in(rules.shortage_reasons).alias("shortage_reason"),
        first_in(rules.cancelled_shortage_reasons).alias("__cancelled_shortage"),
        F.max_by(F.when(has_reason, reason), F.when(has_reason, line_order_struct())).alias("last_reason"),
    )


def line_shortage_reasons(log: DataFrame, lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per line: first UPDATE reason in the shortage list, and the cancelled-line variant."""
    status = lines.select(KEY, is_cancelled("line_status", rules).alias("__cancelled"))
    return per_line_values(log, rules).join(status, KEY, "left").select(
        KEY, "shortage_reason",
        F.when(F.coalesce("__cancelled", F.lit(False)), F.col("__cancelled_shortage"))
        .alias("cancelled_shortage_reason"))


def line_state_as_of(log: DataFrame, as_of) -> DataFrame:
    """Each line's request, promise and quantity as of its last event at or before `as_of`."""
    t = wall_clock(as_of)
    state = F.max_by(F.struct("event_ts", "request_ts", "promise_ts", "ordered_qty"), line_order_struct())
    return (log.filter(F.col("event_ts") <= t).groupBy(KEY).agg(state.alias("s"))
            .select(KEY, F.col("s.event_ts").alias("state_ts"), F.col("s.request_ts").alias("request_ts"),
                    F.col("s.promise_ts").alias("promise_ts"), F.col("s.ordered_qty").alias("ordered_qty")))
