"""Service rules on hand-built lines: on-time cases, site parameters, business days, fills, lead time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cargostat.config import DEFAULT_RULES as R
from cargostat.functions.columns import next_business_day
from cargostat.operators import service as S
from tests.rows import table


def _status(spark, appt, window_end, arrival, promise=dt.datetime(2025, 6, 10, 12)):
    line = {"fulfilment_line_id": 1, "line_key": "310~1", "header_id": 1, "order_number": "A", "line_number": "1",
            "source_id": 310, "line_category": "ORDER", "created_ts": dt.datetime(2025, 6, 1),
            "request_ts": promise, "delivery_appt_ts": appt, "load_type": "LIVE", "carrier_name": "Granite Haul",
            "early_delivery_ts": dt.datetime(2025, 6, 10, 8) if window_end else None, "late_delivery_ts": window_end}
    df = table(spark, "order_lines", [line]).withColumns({
        "site_buffer_minutes": F.lit(60), "site_customer_name": F.lit("Harborline Foods"),
        "final_promise_ts": F.lit(promise), "arrival_ts": F.lit(arrival).cast("timestamp_ntz"),
        "pickup_local_ts": F.lit(None).cast("timestamp_ntz")})
    df = df.withColumns(S.delivery_window_columns()).withColumn("deadline_ts", S.deadline_ts(R))
    return df.select(S.on_time_status(R)).first()[0]


@pytest.mark.parametrize("appt,window_end,arrival,expected", [
    (dt.datetime(2025, 6, 10, 9), None, dt.datetime(2025, 6, 10, 9, 59), "1. On-Time"),
    (dt.datetime(2025, 6, 10, 9), None, dt.datetime(2025, 6, 10, 10), "2. Late"),
    (dt.datetime(2025, 6, 10, 9), dt.datetime(2025, 6, 10, 12), dt.datetime(2025, 6, 10, 11), "1. On-Time"),
    (dt.datetime(2025, 6, 10, 9), None, None, "3. EDI 214 is missing"),
    (dt.datetime(2025, 6, 11, 9), None, dt.datetime(2025, 6, 11, 8), "2. Late"),
    (None, None, None, "2. Late"),
    (None, None, dt.datetime(2025, 6, 10, 8), "2. Late"),
])
def test_on_time_cases(spark, appt, window_end, arrival, expected):
    assert _status(spark, appt, window_end, arrival) == expected


def test_site_service_parameters(spark):
    # Made-up sites covering the sentinel, NULL, padded and non-numeric texts.
    sites = table(spark, "customer_sites", [
        {"site_code": "S1", "buffer_minutes_text": "-", "lead_days_text": "-"},
        {"site_code": "S2", "buffer_minutes_text": None, "lead_days_text": None},
        {"site_code": "S3", "buffer_minutes_text": " 45 ", "lead_days_text": "5"},
        {"site_code": "S4", "buffer_minutes_text": "", "lead_days_text": "Unspecified"},
        {"site_code": "S5", "buffer_minutes_text": "1.5", "lead_days_text": "x"},
    ])
    got = {r["site_code"]: (r["buffer_minutes"], r["contract_lead_days"])
           for r in S.site_service_parameters(sites).collect()}
    assert got == {"S1": (60, 7), "S2": (60, 60), "S3": (45, 5), "S4": (None, 7), "S5": (None, None)}


@pytest.mark.parametrize("day,expected", [(12, 13), (13, 16), (14, 16), (15, 16)])
def test_next_business_day(spark, day, expected):
    # 2025-06-12 is a Thursday.
    got = spark.range(1).select(next_business_day(F.lit(dt.datetime(2025, 6, day, 15)))).first()[0]
    assert got == dt.datetime(2025, 6, expected)


def test_fill_quantities_example(spark):
    lines = table(spark, "order_lines", [{"fulfilment_line_id": 1, "ordered_qty": 10.0, "shipped_qty": None,
                                          "feed_shipped_qty": 12.0}])
    r = lines.withColumns({"item_to_pack24": F.lit(2.0), "item_to_bottle": F.lit(24.0),
                           "item_to_pallet": F.lit(0.01)}).select(
        *[e.alias(n) for n, e in S.fill_quantity_columns().items()]).first()
    assert r["short_cases"] is None and r["short_pack24"] == 20.0 and r["in_full_flag"] == "N"
    assert r["feed_shipped_capped"] == 10.0


@pytest.mark.parametrize("lead,contract,rush", [(2, 3, "1. Rush"), (3, 3, "2. Not Rush"), (3, 7, "1. Rush"),
                                                 (4, 7, "2. Not Rush"), (0, None, "2. Not Rush")])
def test_rush_status(spark, lead, contract, rush):
    df = spark.createDataFrame([(lead, contract, "MTS")], "lead_time_days int, contract_lead_days int, "
                                                          "make_to_order_code string")
    assert df.select(S.lead_time_compliance_columns(R)["rush_status"]).first()[0] == rush


def test_make_to_order_standard_lead(spark):
    df = spark.createDataFrame([(10, 7, " mto ")], "lead_time_days int, contract_lead_days int, "
                                                   "make_to_order_code string")
    cols = S.lead_time_compliance_columns(R)
    r = df.select(cols["standard_lead_days"].alias("s"), cols["adherence"].alias("a")).first()
    assert (r["s"], r["a"]) == (14, "1. Not Adhere")


def test_pickup_needs_trimmed_upper_names(spark):
    df = spark.createDataFrame([(" redtail express ", "LIVE", "X"), ("Lakeside Carriers", "LIVE", " alder depot"),
                                ("Lakeside Carriers", "LIVE", "Birch"), (None, "customer pickup ", None)],
                               "carrier_name string, load_type string, site_customer_name string")
    got = [r[0] for r in df.select(S.is_pickup(R)).collect()]
    simple = [r[0] for r in df.select(S.is_pickup(R, with_pairs=False)).collect()]
    assert got == [True, True, False, True]
    assert simple == [True, False, False, True]


def test_wall_clocks_do_not_depend_on_the_session_zone(spark):
    from cargostat.functions.columns import home_day, utc_to_zone, wall_clock, zone_to_utc
    df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 9, 30),)], "ts timestamp_ntz")

    def shifted():
        return df.select(wall_clock(dt.datetime(2025, 12, 31)).alias("w"),
                         utc_to_zone("ts", "America/Los_Angeles").alias("la"),
                         zone_to_utc("ts", "America/Los_Angeles").alias("utc"),
                         home_day("ts").alias("d")).first()

    utc = shifted()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = shifted()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
    assert utc["w"] == dt.datetime(2025, 12, 31) and utc["la"] == dt.datetime(2025, 3, 9, 1, 30)
    assert utc["utc"] == dt.datetime(2025, 3, 9, 16, 30) and utc["d"] == dt.date(2025, 3, 9)
