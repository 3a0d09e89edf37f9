"""Change-log windows on a hand-built line: neighbours, from/to dates, latest flags, originals."""

import datetime as dt

import pytest

from cargostat.operators import history as H
from tests.rows import table, ts


def _log(spark, source_id, history_rows, line_extra=None):
    line = {"fulfilment_line_id": 1, "line_key": "120~A-1.1" if source_id == 120 else "310~1", "header_id": 1,
            "order_number": "A", "line_number": "1.1", "source_id": source_id, "line_category": "ORDER",
            "created_ts": ts(1), "request_ts": ts(20), "promise_ts": ts(20), "ordered_qty": 5.0}
    line.update(line_extra or {})
    lines = table(spark, "order_lines", [line])
    hist = table(spark, "order_history", history_rows)
    log = H.with_change_from_to(H.with_line_windows(H.build_change_log(lines, hist)))
    return {(r["history_id"]): r for r in log.collect()}


def _hist(source_id, hid, day, request_day, qty=5.0, reason="CUST_REQUEST"):
    return {"history_id": hid, "source_id": source_id, "order_number": "A",
            "line_key": "120~A-1.1" if source_id == 120 else None,
            "fulfilment_line_id": None if source_id == 120 else 1, "event_ts": ts(day),
            "request_ts": ts(request_day), "promise_ts": ts(request_day), "ordered_qty": qty,
            "reason_code": reason, "loaded_ts": ts(day)}


@pytest.mark.parametrize("source_id,expect", [
    # (neighbour, from, to) for CREATE, UPDATE 1, UPDATE 2 with requests 20 (CREATE), 10, 15.
    (120, [(20, 10, 10, 10), (10, 15, 10, 15), (15, 15, 15, 20)]),
    (310, [(20, 20, 20, 20), (10, 10, 10, 10), (15, 10, 10, 20)]),
])
def test_worked_history_example(spark, source_id, expect):
    rows = _log(spark, source_id, [_hist(source_id, 11, 2, 10), _hist(source_id, 12, 3, 15)])
    for hid, (own, neighbour, frm, to) in zip([None, 11, 12], expect):
        r = rows[hid]
        assert r["request_ts"].day == own
        assert r["neighbour_request_ts"].day == neighbour
        assert (r["request_from_ts"].day, r["request_to_ts"].day) == (frm, to)
    assert [rows[h]["latest_flag"] for h in (None, 11, 12)] == ["N", "N", "Y"]
    assert {r["original_request_ts"].day for r in rows.values()} == {10}


def test_repeated_history_rows_count_once_and_early_events_sort_first(spark):
    early = _hist(310, 9, 1, 8)
    early["event_ts"] = dt.datetime(2025, 6, 1, 6)  # before the line's creation at noon
    rows = _log(spark, 310, [early, early, _hist(310, 11, 2, 10)])
    assert len(rows) == 3
    assert rows[9]["event_seq"] == 1 and rows[None]["event_seq"] == 2 and rows[11]["event_seq"] == 3


def test_previous_quantity_keeps_a_null_predecessor(spark):
    rows = _log(spark, 310, [_hist(310, 11, 2, 10, qty=None), _hist(310, 12, 3, 15, qty=7.0)])
    assert rows[None]["original_qty"] == 5.0
    assert rows[11]["original_qty"] == 5.0
    assert rows[12]["original_qty"] is None


def test_legacy_lines_match_by_key_and_current_lines_by_id(spark):
    # The line's own source decides the key; the history row's source does not.
    by_key = _hist(310, 11, 2, 10) | {"line_key": "120~A-1.1", "fulfilment_line_id": None}
    by_id_only = _hist(120, 12, 3, 12) | {"line_key": None, "fulfilment_line_id": 1}
    assert sorted(h for h in _log(spark, 120, [by_key, by_id_only]) if h) == [11]
    assert sorted(h for h in _log(spark, 310, [by_key, by_id_only]) if h) == [12]


def test_line_state_as_of(spark):
    lines = table(spark, "order_lines", [{"fulfilment_line_id": 1, "line_key": "310~1", "header_id": 1,
                                          "order_number": "A", "line_number": "1", "source_id": 310,
                                          "line_category": "ORDER", "created_ts": ts(1), "request_ts": ts(20),
                                          "promise_ts": ts(20), "ordered_qty": 5.0}])
    hist = table(spark, "order_history", [_hist(310, 11, 5, 10, qty=6.0)])
    log = H.build_change_log(lines, hist)
    before = H.line_state_as_of(log, dt.datetime(2025, 5, 1)).collect()
    middle = H.line_state_as_of(log, dt.datetime(2025, 6, 3)).collect()
    after = H.line_state_as_of(log, dt.datetime(2025, 7, 1)).collect()
    assert before == []
    assert middle[0]["ordered_qty"] == 5.0
    assert after[0]["ordered_qty"] == 6.0 and after[0]["request_ts"].day == 10
