"""Plan checks: no Python UDFs, no Cartesian products or nested-loop joins, pushed-down scans."""

import pytest

from cargostat.plans import freight, order_rules, service_rules
from cargostat.plans.service_metrics import change_log, inputs_from_tables, service_frames
from cargostat.sources.tables import Tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_service_metrics_plan(spark, sf001):
    _, _, metrics = service_frames(inputs_from_tables(Tables(spark, sf001)))
    plan = _plan(metrics)
    assert not [f for f in FORBIDDEN if f in plan]
    # The planning-week range join runs as a hash join on the day.
    assert "BroadcastHashJoin" in plan


def test_all_windows_of_the_change_log_share_one_sort(spark, sf001):
    t = Tables(spark, sf001)
    sorts = [line for line in _plan(change_log(t.order_lines, t.order_history)).splitlines() if " Sort [" in line and "event_ts" in line]
    assert len(sorts) == 1


def test_change_log_drops_copies_and_reads_line_values_in_one_pass_each(spark, sf001):
    t = Tables(spark, sf001)
    plan = _plan(change_log(t.order_lines, t.order_history))
    assert "Aggregate" not in plan
    assert plan.count(" Window [") == 2


@pytest.mark.parametrize("query", [order_rules.operational_backlog_by_week, service_rules.reporting_times,
                                   freight.prorate_measures])
def test_other_plans_have_no_slow_operators(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not [f for f in FORBIDDEN if f in plan]


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(freight.carrier_invoice_variance(spark, sf001))
    assert "PushedFilters: [IsNotNull(invoice_total), GreaterThan(invoice_total" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "estimated_fuel" not in scan and "invoiced_total_spend" in scan


@pytest.mark.parametrize(("query", "others"), [
    (service_rules.cancel_reason_bucket, set()), (service_rules.pack_equivalent_measures, {"products"}),
    (service_rules.apply_cancellation_rules, {"order_headers"}), (service_rules.lead_time_days, {"customer_sites"}),
    (service_rules.lead_time_compliance, {"customer_sites"}), (service_rules.mask_superseded_measures, {"products"})])
def test_event_rules_read_only_the_tables_they_need(spark, sf001, query, others):
    read = {path.rsplit("/", 1)[1].removesuffix(".parquet") for path in query(spark, sf001).inputFiles()}
    assert read == {"order_lines", "order_history"} | others
