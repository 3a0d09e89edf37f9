"""The written freight fact: made-up shipment of two lines with known shares and costs."""

from decimal import Decimal

import pytest

from cargostat.plans.freight import build_freight_allocation
from tests.rows import table, ts


def test_a_shipment_is_shared_by_quantity_and_keeps_its_own_facts(spark, tmp_path):
    folder = str(tmp_path / "tables")
    rows = {
        "shipments": [{"shipment_id": 1, "delivery_id": 5, "shipment_number": "N1", "order_number": "A", "created_ts": ts(1),
                       "ship_from_plant": "P1", "ship_to_site": "S1", "carrier_name": "Carrier", "ship_ts": ts(2),
                       "distance": 100.0, "invoice_total": Decimal(80), "invoiced_total_spend": Decimal(80),
                       "estimated_total_spend": Decimal(60)}],
        "shipment_lines": [{"shipment_line_id": i, "shipment_id": 1, "delivery_id": 5, "line_key": f"k{i}", "stop_number": 1,
                            "package_qty": q} for i, q in ((1, 3.0), (2, 1.0))],
        "customer_sites": [{"site_code": "S1", "site_sk": 1, "use_code": "SHIP", "customer_name": "C", "country": "US"}],
    }
    for name, made_up in rows.items():
        table(spark, name, made_up).write.parquet(f"{folder}/{name}.parquet")
    fact = {r.shipment_line_id: r for r in build_freight_allocation(spark, folder, str(tmp_path / "fact"), run_id=9).collect()}
    assert {i: r.share for i, r in fact.items()} == {1: 0.75, 2: 0.25}
    assert float(fact[1].cost_total_spend) == pytest.approx(60) and float(fact[2].cost_total_spend) == pytest.approx(20)
    assert {(r.ship_from_plant, r.ship_to_site, r.carrier_name, r.ship_ts, r.invoice_total, r.run_id) for r in fact.values()} == {
        ("P1", "S1", "Carrier", ts(2), Decimal(80), 9)}
