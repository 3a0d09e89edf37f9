"""Freight allocation shares and weights, and patch precedence of the order-line fact."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cargostat.operators import allocation as A
from cargostat.operators.overlay import overlay_patches
from tests.rows import table


def _alloc(spark, quantities, invoice_total=None):
    ship = table(spark, "shipments", [{"shipment_id": 1, "delivery_id": 1, "order_number": "A",
                                       "shipment_number": "S1", "created_ts": dt.datetime(2025, 1, 1),
                                       "planned_cost": Decimal(100), "estimated_total_spend": Decimal(100),
                                       "invoice_total": None if invoice_total is None else Decimal(invoice_total),
                                       "estimated_fuel": Decimal(8)}])
    lines = table(spark, "shipment_lines", [
        {"shipment_line_id": i + 1, "shipment_id": 1, "delivery_id": 1, "line_key": f"k{i}", "stop_number": 1,
         "package_qty": q} for i, q in enumerate(quantities)])
    base = A.allocation_base(ship, lines)
    cols = {**A.prorate_columns(), **A.count_weights(), **A.effective_cost_columns()}
    return base.select("shipment_line_id", *[cols[c].alias(c) for c in
                                              ("alloc_planned_cost", "even_weight", "qty_weight", "cost_fuel")]) \
        .orderBy("shipment_line_id").collect()


@pytest.mark.parametrize("quantities,alloc,even,qty", [
    ([30.0, 10.0], [75.0, 25.0], [0.5, 0.5], [0.75, 0.25]),
    ([0.0, 0.0], [50.0, 50.0], [0.5, 0.5], [0.0, 0.0]),
    ([], [100.0], [1.0], [1.0]),
])
def test_allocation_cases(spark, quantities, alloc, even, qty):
    rows = _alloc(spark, quantities)
    assert [r["alloc_planned_cost"] for r in rows] == pytest.approx(alloc)
    assert [r["even_weight"] for r in rows] == pytest.approx(even)
    assert [r["qty_weight"] for r in rows] == pytest.approx(qty)


def test_invoiced_shipment_has_no_per_component_fallback(spark):
    rows = _alloc(spark, [10.0], invoice_total=50)
    assert rows[0]["cost_fuel"] is None
    rows = _alloc(spark, [10.0], invoice_total=None)
    assert rows[0]["cost_fuel"] == pytest.approx(8.0)


def _fact(spark, patches):
    base = table(spark, "order_lines", [{"fulfilment_line_id": 1, "line_key": "k1", "carrier_name": "a",
                                         "request_ts": dt.datetime(2025, 1, 1), "ordered_qty": 3.0},
                                        {"fulfilment_line_id": 2, "line_key": "k2", "carrier_name": "z"}])
    return overlay_patches(base, table(spark, "line_patches", patches))


def _patch(no, key="k1", **values):
    return {"line_key": key, "patch_no": no, "patched_ts": dt.datetime(2025, 1, 2), **values}


@pytest.mark.parametrize("p4,p2,expected", [("c", "b", "c"), (None, "b", "b"), (None, None, "a")])
def test_patch_precedence(spark, p4, p2, expected):
    fact = _fact(spark, [_patch(4, carrier_name=p4), _patch(2, carrier_name=p2)])
    assert fact.filter("line_key = 'k1'").first()["carrier_name"] == expected


def test_patches_multiply_and_unknown_keys_add_nothing(spark):
    fact = _fact(spark, [_patch(3, destination_region="W"), _patch(3, destination_region="E"),
                         _patch(8, key="zz", line_status="CLOSED")])
    assert fact.filter("line_key = 'k1'").count() == 2
    assert fact.count() == 3
    assert sorted(r["destination_region"] for r in fact.filter("line_key = 'k1'").collect()) == ["E", "W"]


def test_no_patches_leaves_the_base(spark):
    fact = _fact(spark, [])
    r = fact.filter("line_key = 'k1'").first()
    assert r["carrier_name"] == "a" and r["original_ordered_qty"] == 3.0
    assert r["original_request_ts"] == dt.datetime(2025, 1, 1) and r["destination_site"] is None
