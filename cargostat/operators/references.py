"""Reference values of the order system: exchange rates, fiscal calendar days and road distances.

Each function adds columns to its rows and never repeats or drops one: the
reference side is reduced to one row per key before it is joined.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargostat.config import DEFAULT_RULES, Rules
from cargostat.operators.lookups import MISSING_KEY, UNMATCHED_KEY, lookup


def of_type(values: DataFrame, value_type: str) -> DataFrame:
    return values.where(F.col("value_type") == value_type)


def with_exchange_rates(orders: DataFrame, values: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add usd_rate (at the order's time) and reporting_rate (of its day) to rows with currency, rate and ordered_ts.

    A rate's validity is spread over its days, so that orders meet it by an
    equi-join on currency and day instead of a range join.
    """
    rates = of_type(values, "FX_RATE").where(
        (F.col("code_3") == rules.rate_type) & (F.col("code_2") == rules.report_currency) & F.col("amount").isNotNull())
    spans = (rates.where("valid_from_ts < valid_to_ts")
             .withColumn("day", F.explode(F.sequence(F.to_date("valid_from_ts"), F.to_date("valid_to_ts"))))
             .groupBy("code_1", "day")
             .agg(F.collect_list(F.struct("value_id", "amount", "valid_from_ts", "valid_to_ts")).alias("__spans")))
    daily = rates.groupBy("code_1", F.col("value_date").alias("day")).agg(F.max_by("amount", "value_id").alias("__daily"))
    days = spans.join(daily, ["code_1", "day"], "full").withColumnsRenamed({"code_1": "__from", "day": "__day"})

    currency, at = F.trim("currency"), F.col("ordered_ts")
    in_force = F.array_max(F.filter("__spans", lambda s: (s["valid_from_ts"] <= at) & (at < s["valid_to_ts"])))
    same = F.when(currency == rules.report_currency, 1.0)
    return orders.join(days, (currency == days["__from"]) & (F.to_date(at) == days["__day"]), "left").withColumns({
        "usd_rate": F.coalesce("rate", same, in_force["amount"]),
        "reporting_rate": F.coalesce(same, "__daily"),
    }).drop("__from", "__day", "__spans", "__daily")


def fiscal_days(values: DataFrame) -> DataFrame:
    """One row per day of the fiscal calendar, adjusting entries left out: value_date, value_id, week_id."""
    days = of_type(values, "CALENDAR_DAY").where("code_1 = 'FISCAL' and code_2 = 'N'")
    return days.groupBy("value_date").agg(F.min(F.struct("value_id", "week_id")).alias("d")).select("value_date", "d.*")


def with_calendar_keys(df: DataFrame, values: DataFrame, weeks: DataFrame, dates: Mapping[str, str]) -> DataFrame:
    """Add <name>_day_key and <name>_week_key for each {name: timestamp column}; -2 without a time, -1 without a match."""
    known = weeks.select(F.col("week_id").alias("__week")).distinct()
    days = fiscal_days(values)
    days = days.join(known, days["week_id"] == known["__week"], "left")

    def key(ts: str, found: str) -> Column:
        return F.when(F.col(ts).isNull(), F.lit(MISSING_KEY)).otherwise(F.coalesce(found, F.lit(UNMATCHED_KEY))).cast("bigint")

    for name, ts in dates.items():
        df = lookup(df.withColumn("__date", F.to_date(ts)), days, "__date", "value_date",
                    {"value_id": "__found_day", "__week": "__found_week"})
        df = df.withColumns({f"{name}_day_key": key(ts, "__found_day"), f"{name}_week_key": key(ts, "__found_week")}) \
            .drop("__date", "__found_day", "__found_week")
    return df


def with_lane_miles(df: DataFrame, values: DataFrame) -> DataFrame:
    """Add lane_miles, the shortest known road from plant_code to ship_to_postcode; 0 if unknown."""
    lanes = of_type(values, "LANE_MILES").groupBy(F.col("code_1").alias("__lane_from"), F.col("code_2").alias("__lane_to")) \
        .agg(F.min("amount").alias("__lane_miles"))
    df = df.join(lanes, (df["plant_code"] == lanes["__lane_from"]) & (df["ship_to_postcode"] == lanes["__lane_to"]), "left")
    return df.withColumn("lane_miles", F.coalesce("__lane_miles", F.lit(0.0))).drop("__lane_from", "__lane_to", "__lane_miles")
