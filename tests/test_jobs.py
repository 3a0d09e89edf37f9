"""Jobs with side effects: correction merge, history ingest, order-line upsert, and invariants."""

import pytest
from pyspark.sql import functions as F

from cargostat.functions.columns import hours_between
from cargostat.operators import service as S
from cargostat.plans import change_log, freight, reports, service_rules
from cargostat.sources.tables import Tables


def test_corrections_merge_in_any_order_and_batches(spark, sf001):
    fixes = Tables(spark, sf001).arrival_fixes
    whole = sorted(S.merge_arrival_corrections(fixes).collect())
    a, b = fixes.randomSplit([0.5, 0.5], seed=7)
    once = S.merge_arrival_corrections(a)
    # Merge the second batch into the result of the first, then rerun the same batch.
    merged = S.merge_arrival_corrections(once.unionByName(b, allowMissingColumns=True))
    again = S.merge_arrival_corrections(merged.unionByName(b, allowMissingColumns=True))
    assert sorted(merged.collect()) == whole == sorted(again.collect())


def test_one_latest_event_per_line(spark, sf001):
    flags = change_log.flag_latest_change(spark, sf001)
    per_line = flags.groupBy("fulfilment_line_id").agg(F.sum(F.when(F.col("latest_flag") == "Y", 1)).alias("n"))
    assert per_line.filter("n != 1").count() == 0
    assert per_line.count() == Tables(spark, sf001).order_lines.count()


def test_masked_measures_sum_to_line_totals(spark, sf001):
    masked = service_rules.mask_superseded_measures(spark, sf001).agg(
        F.sum("m_ordered_qty"), F.sum("m_shipped_qty"), F.sum("item_counter")).first()
    lines = Tables(spark, sf001).order_lines.agg(F.sum("ordered_qty"), F.sum("shipped_qty"), F.count("*")).first()
    assert masked[0] == pytest.approx(lines[0]) and masked[1] == pytest.approx(lines[1])
    assert masked[2] == lines[2]


def test_order_counter_sums_to_order_status_groups(spark, sf001):
    total = change_log.order_status_counter(spark, sf001).agg(F.sum("order_counter")).first()[0]
    groups = Tables(spark, sf001).order_lines.filter(F.col("item_code").isNotNull()) \
        .select("order_number", "line_status").distinct().count()
    assert total == pytest.approx(groups)


def test_allocations_add_up_for_fully_loaded_shipments(spark, sf001):
    check = freight.freight_allocation_check(spark, sf001)
    lines = Tables(spark, sf001).shipment_lines
    full = lines.groupBy("shipment_id").agg(
        F.count(F.when(F.col("package_qty").isNull(), 1)).alias("nulls"), F.sum("package_qty").alias("total")) \
        .filter("nulls = 0 AND total > 0")
    joined = check.join(full, "shipment_id").filter(F.col("allocated_planned_cost").isNotNull())
    assert joined.count() > 0
    assert joined.filter(F.abs(F.col("planned_gap")) > 1e-6 * F.abs(F.col("allocated_planned_cost"))).count() == 0


def test_results_do_not_depend_on_shuffle_partitions(spark, sf001):
    before = sorted(service_rules.on_time_status(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(service_rules.on_time_status(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert before == after


def test_corrections_table_keeps_its_rows_when_a_batch_is_merged_again(spark, sf0001, tmp_path):
    fixes = Tables(spark, sf0001).arrival_fixes
    first, second = fixes.where("fix_id % 2 = 0"), fixes.where("fix_id % 2 = 1")
    table = str(tmp_path / "corrections")
    for batch in (second, first, second):
        merged = service_rules.merge_into_corrections(spark, batch, table)
    assert sorted(merged.collect()) == sorted(S.merge_arrival_corrections(fixes).collect())


def test_hours_ignore_daylight_saving_of_the_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("select timestamp_ntz'2024-03-09 12:00:00' a, timestamp_ntz'2024-03-10 12:30:00' b").select(hours_between("a", "b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == 24.5


def test_report_reads_the_written_metrics_alone(spark, sf0001, tmp_path):
    table, part = str(tmp_path / "metrics"), str(tmp_path / "part")
    reports.build_service_metrics(spark, sf0001, table).where("latest_flag = 'Y'").write.parquet(part)
    flags = reports.service_metrics_report(spark, sf0001, part).select("latest_flag").distinct().collect()
    assert [r.latest_flag for r in flags] == ["Y"]
