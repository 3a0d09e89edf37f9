"""The service-metrics job as a written table, its reporting view, and service reports.

Reports aggregate the per-event metrics with partial aggregation (map-side
combine before the shuffle), so a hot site or order is combined on every
executor before it meets one reducer. Windows run only over aggregated
tables whose size is bounded by the grouping keys (reasons, month x carrier).
"""

from __future__ import annotations

import datetime as _dt
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargostat.config import DEFAULT_RULES as R
from cargostat.functions.columns import hours_between, month_start, norm, wall_clock
from cargostat.operators import service as S
from cargostat.operators.lookups import lookup
from cargostat.plans.service_metrics import EVENT_COLUMNS, LINE_COLUMNS, inputs_from_tables, service_frames
from cargostat.plans.service_metrics import build_service_metrics as _build_metrics
from cargostat.sources.sinks import ensure_checkpoint_dir, fresh_folder, overwrite_table, publish_view, read_state, shared_root, write_state
from cargostat.sources.tables import Tables

KEY = "fulfilment_line_id"


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _build_metrics(inputs_from_tables(Tables(spark, folder)), R, reportable_only=True)


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return _metrics(spark, folder).filter(F.col("latest_flag") == "Y")


def build_service_metrics(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the per-event service metrics of reportable lines (full overwrite) and read them back.

    Each event carries its history row's comments and demand class, and its line's other columns. The
    written table is then on record as the latest for these inputs, which the report reads.
    """
    target = target or fresh_folder(spark, "service_metrics")
    t = Tables(spark, folder)
    details = [c for c in t.order_lines.columns if c not in EVENT_COLUMNS + LINE_COLUMNS]
    _, _, metrics = service_frames(inputs_from_tables(t), R, reportable_only=True, notes=("comments", "demand_class"), details=tuple(details))
    overwrite_table(metrics.select(*[c for c in metrics.columns if c not in details], *details), target)
    builds = _builds(spark, folder)
    last = read_state(spark, builds)
    write_state(spark, builds, {"version": last["version"] + 1 if last else 0, "folder": target})
    return spark.read.parquet(target)


def _builds(spark: SparkSession, folder: str) -> str:
    """Where the builds over one input folder are recorded."""
    return f"{shared_root(spark)}/cargostat/service_metrics/builds-{sha256(folder.rstrip('/').encode()).hexdigest()}"


REPORT_COLUMNS = {
    "fulfilment_line_id": "bigint", "history_id": "bigint", "latest_flag": "string",
    "on_time_status": "string", "want_date_status": "string", "in_full_flag": "string",
    "customer_region": "string", "plant_name": "string", "promise_week_label": "string", "item_code": "string",
    "sales_category": "string", "report_brand": "string", "report_flavour": "string",
    "report_business_unit": "string", "cancel_reason": "string", "cancel_bucket": "string",
    "pack_factor": "double", "cancelled_packs": "double", "original_packs": "double",
    "feed_shipped_packs": "double", "feed_short_packs": "double", "balance_qty": "double",
    "report_ship_ts": "timestamp_ntz", "report_arrival_ts": "timestamp_ntz", "report_promise_ts": "timestamp_ntz",
}


def service_metrics_report_view(metrics: DataFrame, sites: DataFrame, plants: DataFrame, products: DataFrame,
                                name: str = "service_metrics_report") -> DataFrame:
    """The reporting view over the written metrics: names, buckets, pack equivalents and report times.

    Item and plant are inner lookups, so rows whose codes match no product or
    plant drop out of the report.
    """
    m = metrics.select(
        KEY, "history_id", "latest_flag", "on_time_status", "want_date_status", "in_full_flag", "item_code",
        "plant_code", "ship_to_site", "order_number", "promise_week_label", "pack_factor",
        F.col("line_cancel_reason").alias("cancel_reason"), "cancel_bucket",
        F.col("line_cancelled_qty").alias("cancelled_qty"), F.col("line_ordered_qty").alias("ordered_qty"),
        "feed_shipped_qty", F.col("latest_original_qty").alias("original_qty"), "ship_confirm_ts", "arrival_ts",
        F.col("line_promise_ts").alias("promise_ts"))
    m = m.join(S.product_attributes(products, R), "item_code", "inner")
    m = m.join(plants.select("plant_code", "plant_name"), "plant_code", "inner")
    m = lookup(m, sites, "ship_to_site", "site_code", {"region": "customer_region", "time_zone": "site_time_zone"})
    m = m.withColumns({**S.pack_equivalent_columns(R), **S.reporting_time_columns(R)})
    return publish_view(m, name, REPORT_COLUMNS)


def service_metrics_report(spark: SparkSession, folder: str, metrics: str | None = None) -> DataFrame:
    """Publish the reporting view over the written metrics at `metrics`, or else over those written last.

    Metrics are never computed anew for a report; only where none have been written yet are they built first.
    """
    t = Tables(spark, folder)
    if metrics is None:
        last = read_state(spark, _builds(spark, folder))
        if last is None:
            build_service_metrics(spark, folder)
            last = read_state(spark, _builds(spark, folder))
        metrics = last["folder"]
    return service_metrics_report_view(spark.read.parquet(metrics), t.customer_sites, t.plants, t.products)


def otif_weekly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """On-time, in-full and OTIF counts and rate per promise week and ship-to site."""
    on_time = F.col("on_time_status") == R.on_time_label
    in_full = F.col("in_full_flag") == "Y"
    agg = _latest(spark, folder).groupBy("promise_year", "promise_week", "ship_to_site").agg(
        F.count("*").alias("lines"),
        F.count(F.when(on_time, 1)).alias("on_time_lines"),
        F.count(F.when(in_full, 1)).alias("in_full_lines"),
        F.count(F.when(on_time & in_full, 1)).alias("otif_lines"))
    return agg.withColumn("otif_rate", F.col("otif_lines") / F.col("lines"))


def reschedule_reason_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Reasons behind real reschedules ranked by events, with shares and a cumulative share.

    The ranking window runs over one row per reason, a table bounded by the
    number of reason codes, never over the events themselves.
    """
    rows = _metrics(spark, folder).filter(F.col("effective_reason").isNotNull()) \
        .select(norm("effective_reason").alias("reason"), KEY)
    per_reason = rows.groupBy("reason").agg(F.count("*").alias("events"), F.countDistinct(KEY).alias("lines"))
    everything = Window.partitionBy(F.lit(1))
    ordered = Window.partitionBy(F.lit(1)).orderBy(F.col("events").desc(), F.col("reason"))
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.col("events") / F.sum("events").over(everything)
    return per_reason.select(
        "reason", "events", "lines", share.alias("event_share"),
        F.rank().over(Window.partitionBy(F.lit(1)).orderBy(F.col("events").desc())).cast("int").alias("rank"),
        (F.sum("events").over(running) / F.sum("events").over(everything)).alias("cumulative_share"))


def carrier_on_time_ranking(spark: SparkSession, folder: str, min_lines: int = 20, top: int = 3) -> DataFrame:
    """Per delivery month, the best carriers by on-time rate among those with enough delivered lines."""
    rows = _latest(spark, folder).filter(F.col("delivered_ts").isNotNull() & F.col("carrier_name").isNotNull())
    agg = rows.groupBy(month_start("delivered_ts").alias("month"), norm("carrier_name").alias("carrier")).agg(
        F.count("*").alias("lines"),
        F.avg(F.when(F.col("on_time_status") == R.on_time_label, 1.0).otherwise(0.0)).alias("on_time_rate"))
    w = Window.partitionBy("month").orderBy(F.col("on_time_rate").desc(), F.col("lines").desc(), F.col("carrier"))
    return agg.filter(F.col("lines") >= min_lines).withColumn("rank", F.row_number().over(w).cast("int")) \
        .filter(F.col("rank") <= top)


def reschedule_churn_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """How often each site's lines were rescheduled, and in which direction."""
    m = _metrics(spark, folder)
    agg = m.groupBy("ship_to_site").agg(
        F.countDistinct(KEY).alias("lines"),
        F.count(F.when(F.col("event_kind") == "UPDATE", 1)).alias("updates"),
        F.count(F.when(F.col("change_direction") == "Push", 1)).alias("pushes"),
        F.count(F.when(F.col("change_direction") == "Pull", 1)).alias("pulls"),
        F.count(F.when(F.col("change_type") == "Customer Change", 1)).alias("customer_changes"),
        F.count(F.when(F.col("change_type") == "Supplier Change", 1)).alias("supplier_changes"))
    return agg.withColumn("updates_per_line", F.col("updates") / F.col("lines"))


def approx_distinct_sites_per_week(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct ship-to sites per promise week from mergeable HLL sketches (relative error about 1%).

    Below a few hundred distinct values the sketch keeps exact coupons, so
    small counts come out exact.
    """
    # The sketch skips NULL sites, so a week whose sites are all NULL still gets its row (0).
    return _latest(spark, folder).groupBy("promise_year", "promise_week").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ship_to_site", lg_config_k)).cast("bigint").alias("sites_estimate"))


def approx_lead_time_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of lead time per plant from mergeable quantile summaries."""
    return _latest(spark, folder).groupBy("plant_code").agg(
        F.count("*").alias("lines"),
        F.percentile_approx("lead_time_days", 0.5, accuracy).cast("int").alias("p50_days"),
        F.percentile_approx("lead_time_days", 0.9, accuracy).cast("int").alias("p90_days"))


def heavy_hitter_late_sites(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    """Ship-to sites holding at least `support` of all late deliveries.

    Counts are partial aggregates per site; the total of late rows is a
    scalar subquery, so nothing is collected to the driver.
    """
    late = _latest(spark, folder).filter(F.col("on_time_status") == R.late_label)
    total = late.agg(F.count("*")).scalar()
    per_site = late.filter(F.col("ship_to_site").isNotNull()).groupBy("ship_to_site") \
        .agg(F.count("*").alias("late_estimate"))
    return per_site.filter(F.col("late_estimate") >= F.lit(support) * total).select(
        "ship_to_site", "late_estimate", (F.col("late_estimate") / total).alias("late_share"))


# --- late delivery risk -------------------------------------------------------

RISK_CUTOFF = _dt.datetime(2025, 7, 1)


def risk_features(latest: DataFrame) -> DataFrame:
    """Facts known at ship time: line, site, plant, carrier and appointment/promise/request/ship times."""
    prom_d = F.to_date("final_promise_ts")
    appt_d = F.to_date("delivery_appt_ts")
    num = {
        "f_appt_after_promise": F.coalesce((appt_d > prom_d).cast("double"), F.lit(0.0)),
        "f_appt_missing": F.col("delivery_appt_ts").isNull().cast("double"),
        "f_appt_minus_promise_days": F.coalesce(F.datediff(appt_d, prom_d).cast("double"), F.lit(0.0)),
        "f_request_after_promise": F.coalesce((F.to_date("request_ts") > prom_d).cast("double"), F.lit(0.0)),
        "f_promise_minus_ship_h": F.coalesce(hours_between("ship_confirm_ts", "final_promise_ts"), F.lit(0.0)),
        "f_appt_minus_ship_h": F.coalesce(hours_between("ship_confirm_ts", "delivery_appt_ts"), F.lit(0.0)),
        "f_window": F.col("window_end_ts").isNotNull().cast("double"),
        "f_window_after_appt_h": F.coalesce(hours_between("delivery_appt_ts", "window_end_ts"), F.lit(0.0)),
        "f_pickup": (F.coalesce(norm("load_type") == R.pickup_load_type, F.lit(False))
                     | F.coalesce(norm("carrier_name").isin(*R.pickup_carriers), F.lit(False))).cast("double"),
        "f_buffer": F.coalesce(F.col("buffer_minutes").cast("double"), F.lit(60.0)),
        "f_ship_hour": F.coalesce(F.hour("ship_confirm_ts").cast("double"), F.lit(0.0)),
        "f_qty": F.log1p(F.greatest(F.coalesce("line_ordered_qty", F.lit(0.0)), F.lit(0.0))),
    }
    cat = {
        "c_carrier": F.coalesce(norm("carrier_name"), F.lit("?")),
        "c_plant": F.coalesce(F.col("plant_code"), F.lit("?")),
        "c_mode": F.coalesce(norm("transport_mode"), F.lit("?")),
        "c_load": F.coalesce(norm("load_type"), F.lit("?")),
    }
    return latest.select(KEY, "ship_confirm_ts", "on_time_status", *[e.alias(n) for n, e in {**num, **cat}.items()])


def late_delivery_risk(spark: SparkSession, folder: str, cutoff: _dt.datetime = RISK_CUTOFF) -> DataFrame:
    """Train a logistic model on lines shipped before `cutoff`; score the lines shipped from then on."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = risk_features(_latest(spark, folder).filter(F.col("ship_confirm_ts").isNotNull()))
    # One narrow row per shipped line, read by every fitting pass and by scoring: keep it once
    # instead of recomputing the service metrics for each pass.
    ensure_checkpoint_dir(spark)
    feats = feats.withColumn("label", (F.col("on_time_status") == R.late_label).cast("double")).checkpoint()
    num = [c for c in feats.columns if c.startswith("f_")]
    cat = [c for c in feats.columns if c.startswith("c_")]
    stages = [StringIndexer(inputCols=cat, outputCols=[f"{c}_i" for c in cat], handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_i" for c in cat], outputCols=[f"{c}_v" for c in cat],
                            handleInvalid="keep"),
              VectorAssembler(inputCols=num + [f"{c}_v" for c in cat], outputCol="features"),
              LogisticRegression(maxIter=30, regParam=0.001, elasticNetParam=0.0)]
    t = wall_clock(cutoff)
    train = feats.filter(F.col("ship_confirm_ts") < t)
    score = feats.filter(F.col("ship_confirm_ts") >= t)
    model = Pipeline(stages=stages).fit(train)
    return model.transform(score).select(KEY, vector_to_array("probability")[1].alias("late_probability"))
