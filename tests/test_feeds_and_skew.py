"""Late patches, reports over written tables, unknown zones, and keys that many rows share."""

from pyspark.sql import functions as F

from cargostat.functions.columns import shift_to_row_zone
from cargostat.operators.lookups import lookup, spread_lookup
from cargostat.plans import reports
from cargostat.sources.tables import scan_table
from tests.rows import table, ts


def test_the_report_reads_the_metrics_written_last(spark, sf0001, tmp_path, monkeypatch):
    folder = str(tmp_path)
    for name in ("order_headers", "order_lines", "order_history", "customer_sites", "plants", "products", "planning_weeks", "arrival_fixes"):
        scan_table(spark, sf0001, name).write.parquet(f"{folder}/{name}.parquet")
    before = reports.service_metrics_report(spark, folder).count()
    assert before > 0

    def build(*args, **kwargs):
        raise AssertionError("built again")

    with monkeypatch.context() as patched:
        patched.setattr(reports, "service_frames", build)
        assert reports.service_metrics_report(spark, folder).count() == before
    scan_table(spark, sf0001, "order_history").limit(0).write.mode("overwrite").parquet(f"{folder}/order_history.parquet")
    written = reports.build_service_metrics(spark, folder)
    assert {"comments", "demand_class", "selling_price", "line_number"} <= set(written.columns)
    assert 0 < reports.service_metrics_report(spark, folder).count() < before


def test_unknown_zones_leave_the_time_unchanged(spark):
    zones = ["Europe/Paris", "Mars/Olympus", "-", None, "UNKNOWN", "UTC"]
    df = spark.createDataFrame([(i, z) for i, z in enumerate(zones)], "i int, zone string").withColumn("t", F.lit(ts(1, 12)).cast("timestamp_ntz"))
    hours = {r.i: r.h for r in df.select("i", F.hour(shift_to_row_zone("t", "zone")).alias("h")).collect()}
    assert hours == {0: 14, 1: 12, 2: 12, 3: 12, 4: 12, 5: 12}


def test_rows_of_one_order_or_of_none_are_dealt_to_many_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        lines = spark.range(4000).select(F.col("id").alias("fulfilment_line_id"), F.when(F.col("id") % 2 == 0, "big").alias("order_number"))
        orders = spark.createDataFrame([("big", 1), ("small", 2)], "number string, value int")
        plain = lookup(lines, orders, "order_number", "number", {"value": "value"})
        spread = spread_lookup(lines, orders, {"order_number": "number"}, {"value": "value"})
        missing = spread_lookup(lines, orders.union(spark.createDataFrame([(None, 3)], orders.schema)), {"order_number": "number"}, {"value": "value"}, null_safe=True)

        def largest(df) -> int:
            return df.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0]

        assert largest(plain) >= 2000 and largest(spread) < 1100 and largest(missing) < 1100
        assert sorted(map(str, plain.collect())) == sorted(map(str, spread.collect()))
        assert {(r.order_number, r.value) for r in missing.distinct().collect()} == {("big", 1), (None, 3)}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
