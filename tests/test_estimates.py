"""Approximate and learned queries meet their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from cargostat.plans import reports


@pytest.fixture(scope="module")
def latest(spark, sf001):
    from cargostat.plans.reports import _latest
    return _latest(spark, sf001).select("promise_year", "promise_week", "ship_to_site", "plant_code",
                                        "lead_time_days", "on_time_status", "fulfilment_line_id").cache()


def test_distinct_sites_within_error(spark, sf001, latest):
    est = {(r[0], r[1]): r[2] for r in reports.approx_distinct_sites_per_week(spark, sf001).collect()}
    exact = {(r[0], r[1]): r[2] for r in latest.groupBy("promise_year", "promise_week")
             .agg(F.countDistinct("ship_to_site")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert est[k] == n if n < 100 else abs(est[k] - n) <= 0.05 * n


def test_lead_time_quantiles_within_rank_error(spark, sf001, latest):
    values = {}
    for r in latest.select("plant_code", "lead_time_days").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in reports.approx_lead_time_quantiles(spark, sf001).collect():
        v = sorted(values[r["plant_code"]])
        assert r["lines"] == len(v)
        for q, got in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            target = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(v))


def test_heavy_hitters(spark, sf001, latest):
    late = latest.filter(F.col("on_time_status") == "2. Late")
    total = late.count()
    exact = {r[0]: r[1] for r in late.filter(F.col("ship_to_site").isNotNull()).groupBy("ship_to_site")
             .count().collect()}
    got = {r[0]: r[1] for r in reports.heavy_hitter_late_sites(spark, sf001).collect()}
    assert {s for s, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[s] >= 0.009 * total and abs(got[s] - exact[s]) <= 0.001 * total for s in got)


def test_late_risk_ranks_held_out_lines(spark, sf001, latest):
    scored = reports.late_delivery_risk(spark, sf001)
    labels = latest.select("fulfilment_line_id", (F.col("on_time_status") == "2. Late").cast("int").alias("y"))
    rows = scored.join(labels, "fulfilment_line_id").collect()
    assert rows and all(0.0 <= r["late_probability"] <= 1.0 for r in rows)
    pos = [r["late_probability"] for r in rows if r["y"] == 1]
    neg = [r["late_probability"] for r in rows if r["y"] == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) >= 0.65
