"""Receipts, documents, returns and customers of order lines, on small made-up tables."""

import random

import pytest

from cargostat.operators import links
from tests.rows import table, ts


def test_receipt_of_the_referenced_transfer_counts_before_the_own(spark):
    fulfilments = table(spark, "source_fulfilments", [
        {"fulfilment_line_id": 1, "line_id": 10},                             # own transfer 7
        {"fulfilment_line_id": 2, "line_id": 20, "reference_line_id": 1},      # own 9, referenced 7
        {"fulfilment_line_id": 3, "line_id": 20, "reference_line_id": 99},     # reference missing: own 9
        {"fulfilment_line_id": 4, "line_id": 30, "reference_line_id": 5},      # referenced 8 has no receipt
        {"fulfilment_line_id": 5, "line_id": 40},
        {"fulfilment_line_id": 6, "line_id": 50, "reference_line_id": 2},      # one step only: 9, not 7
        {"fulfilment_line_id": 7, "line_id": 98}, {"fulfilment_line_id": 8, "line_id": 50}])
    lines = table(spark, "source_lines", [{"line_id": i, "transfer_line_id": t} for i, t in ((10, 7), (20, 9), (30, 7), (40, 8), (50, None))])
    records = table(spark, "order_records", [
        {"record_id": 1, "record_type": "DELIVER", "transfer_line_id": 7, "text_1": "R1b", "received_ts": ts(3)},
        {"record_id": 2, "record_type": "DELIVER", "transfer_line_id": 7, "text_1": "R1", "received_ts": ts(2)},
        {"record_id": 3, "record_type": "DELIVER", "transfer_line_id": 9, "text_1": "R2", "received_ts": ts(1)},
        {"record_id": 4, "record_type": "RECEIVE", "transfer_line_id": 8, "text_1": "R3", "received_ts": ts(1)}])
    got = {r.fulfilment_line_id: (r.transfer_line_id, r.receipt_number) for r in links.with_transfer_receipt(fulfilments, lines, records).collect()}
    assert got == {1: (7, "R1"), 2: (7, "R1"), 3: (9, "R2"), 4: (8, None), 5: (8, None), 6: (9, "R2"), 7: (None, None), 8: (None, None)}


@pytest.fixture(scope="module")
def shipped(spark):
    loaded = [(1, 1, 100), (2, 1, 100), (3, 1, 101), (4, 2, 102), (5, None, 102), (6, 3, 999)]
    return (table(spark, "shipment_lines", [{"shipment_line_id": i, "fulfilment_line_id": f, "shipment_id": s} for i, f, s in loaded]),
            table(spark, "shipments", [{"shipment_id": i, "shipment_number": n} for i, n in ((100, "S9"), (101, "S10"), (102, "S2"))]))


def test_returns_travel_under_the_original_lines_document(spark, shipped):
    lines = table(spark, "order_lines", [{"fulfilment_line_id": i, "reference_line_id": r} for i, r in ((1, None), (2, 1), (3, None), (4, 3), (2000, 77), (5, 2))])
    got = {tuple(r) for r in links.with_bill_of_lading(lines, *shipped).collect()}
    assert got == {(1, 1, "S9"), (2, 1, "S9"), (3, 3, None), (4, 3, None), (2000, 2000, None), (5, 2, "S2")}


def test_documents_are_collected_without_repeating_lines(spark, shipped):
    lines = table(spark, "order_lines", [{"fulfilment_line_id": i, "ship_to_site": s} for i, s in ((1, "A"), (2, "B"), (3, None), (4, "A"))])
    sites = table(spark, "customer_sites", [{"site_code": "A", "use_code": "SHIP_TO"}, {"site_code": "B", "use_code": "BILL_TO"}])
    receipts = spark.createDataFrame([(1, "R1"), (2, None), (4, "R2")], "fulfilment_line_id long, receipt_number string")
    got = links.with_documents(lines, sites, links.shipment_numbers(*shipped), receipts).collect()
    assert {r.fulfilment_line_id: r.documents for r in got} == {
        1: {"SHIPMENT": ["S10", "S9"], "RECEIPT": ["R1"], "SHIP_TO_SITE": ["A"]}, 2: {"SHIPMENT": ["S2"]}, 3: {},
        4: {"RECEIPT": ["R2"], "SHIP_TO_SITE": ["A"]}}
    assert len(got) == 4


def test_lines_that_a_return_refers_to_are_flagged_once(spark):
    lines = table(spark, "order_lines", [{"fulfilment_line_id": i, "line_category": c, "reference_line_id": r} for i, c, r in (
        (1, "ORDER", None), (2, "ORDER", 3), (3, "ORDER", None), (4, "RETURN", 1), (5, "RETURN", 1), (6, "RETURN", 4), (7, "RETURN", None), (8, "RETURN", 99))])
    got = links.with_returned_flag(lines).collect()
    assert sorted(tuple(r) for r in got) == [(i, "Y" if i in (1, 4) else "N") for i in range(1, 9)]


def test_one_region_for_each_location(spark):
    sites = table(spark, "customer_sites", [{"site_code": s, "location_id": p, "region": r} for s, p, r in (
        ("A", "L1", "WEST"), ("B", "L1", "EAST"), ("C", "L2", None), ("D", None, "NORTH"), ("E", "L1", None))])
    lines = table(spark, "order_lines", [{"fulfilment_line_id": i, "ship_to_site": s} for i, s in enumerate(("A", "B", "C", "D", "E", "X", None))])
    assert sorted(tuple(r) for r in links.with_location_region(lines, sites).collect()) == [
        (0, "L1", "EAST"), (1, "L1", "EAST"), (2, "L2", None), (3, None, None), (4, "L1", "EAST"), (5, None, None), (6, None, None)]


def test_names_meet_whatever_their_case_padding_and_accents(spark):
    names = {"S5": " SEÑAL CLUB #7 ", "S2": "Senal Club #7", "S3": "señal club #7", "S1": "Senal Club #8", "S4": "Senal  Club #7", "S6": "Søn", "S7": "son"}
    sites = table(spark, "customer_sites", [{"site_code": s, "customer_name": n} for s, n in names.items()])
    got = {r.site_code: (r.main_site, r.main_customer_name, r.customer_sites) for r in links.with_main_site(sites).collect()}
    same = ("S2", names["S2"], 3)
    assert got == {"S2": same, "S3": same, "S5": same} | {s: (s, names[s], 1) for s in ("S1", "S4", "S6", "S7")}


def test_history_of_known_orders_keeps_copies_and_is_filtered_before_its_shuffle(spark, tmp_path):
    rows = [{"history_id": i, "order_number": n} for i, n in ((1, "A"), (1, "A"), (2, "B"), (3, "a"), (4, "C"))]
    table(spark, "order_history", rows).write.parquet(str(tmp_path / "h"))
    table(spark, "order_headers", [{"header_id": i, "order_number": n, "open_flag": f} for i, n, f in (
        (1, "A", "Y"), (2, "A", "Y"), (3, "B", "N"), (4, "D", "Y"))]).write.parquet(str(tmp_path / "o"))
    history, orders = spark.read.parquet(str(tmp_path / "h")), spark.read.parquet(str(tmp_path / "o"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        kept = links.keep_known_orders(history, orders.where("open_flag = 'Y'"))
        plan = kept._jdf.queryExecution().optimizedPlan().toString()
        assert "might_contain" in plan
        assert kept.columns == history.columns and [r.history_id for r in kept.collect()] == [1, 1]
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert links.keep_known_orders(history, orders.limit(0)).count() == 0
    assert links.keep_known_orders(history, history).count() == len(rows)


@pytest.mark.parametrize("size, error", [(700, 0), (120_000, 0.02)])
def test_shared_orders_are_estimated_within_two_percent(spark, size, error):
    rng = random.Random(size)
    held = {name: {rng.randrange(2 * size) for _ in range(size // 2 * k)} for k, name in enumerate(("b", "a", "none", "c"), 1) if name != "none"}
    sources = {name: spark.createDataFrame([(str(i),) for i in ids] + [("0",), ("0",)], "order_number string") for name, ids in held.items()}
    sources["none"] = sources["a"].limit(0)
    held = {name: ids | {0} for name, ids in held.items()} | {"none": set()}
    got = links.shared_orders(links.stacked_order_numbers(sources), list(sources)).collect()
    assert [(r.source_a, r.source_b) for r in sorted(got)] == [("a", "b"), ("a", "c"), ("a", "none"), ("b", "c"), ("b", "none"), ("c", "none")]
    for r in got:
        a, b = held[r.source_a], held[r.source_b]
        for found, true in ((r.orders_a, a), (r.orders_b, b), (r.shared_orders, a & b)):
            assert abs(found - len(true)) <= (error * len(a | b) if len(a | b) >= 1000 else 0)
