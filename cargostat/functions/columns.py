"""Column -> Column helpers shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from functools import lru_cache
from zoneinfo import available_timezones

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cargostat.config import DEFAULT_RULES, Rules


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Trim and upper-case a code so spelling and padding do not matter."""
    return F.upper(F.trim(col(c)))


def is_cancelled(status: str | Column, rules: Rules = DEFAULT_RULES) -> Column:
    """True for either spelling of a cancelled status, any case or padding; NULL for NULL."""
    return norm(status).isin(*rules.cancelled_statuses)


def yn(cond: Column) -> Column:
    """'Y' when the condition is true, 'N' when false or unknown."""
    return F.when(cond, F.lit("Y")).otherwise(F.lit("N"))


def starts_with_norm(c: str | Column, prefix: str) -> Column:
    return norm(c).startswith(prefix)


# --- time ---------------------------------------------------------------

def _session_zone_is_utc() -> bool:
    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.session.timeZone") in ("UTC", "Etc/UTC", "Z", "+00:00")


def utc_to_zone(ts: str | Column, zone: str | Column) -> Column:
    """A UTC wall clock rewritten as the wall clock of `zone` (zone-free in, zone-free out).

    Under a UTC session zone, a zone-free value cast to a timestamp is that
    same instant, so the cheaper from_utc_timestamp gives the same result as
    convert_timezone (which resolves zone rules per row); other session zones
    use convert_timezone.
    """
    z = zone if isinstance(zone, Column) else F.lit(zone)
    if _session_zone_is_utc():
        return F.from_utc_timestamp(col(ts).cast("timestamp"), z).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), z, col(ts))


def zone_to_utc(ts: str | Column, zone: str | Column) -> Column:
    """A wall clock of `zone` rewritten as the UTC wall clock."""
    z = zone if isinstance(zone, Column) else F.lit(zone)
    if _session_zone_is_utc():
        return F.to_utc_timestamp(col(ts).cast("timestamp"), z).cast("timestamp_ntz")
    return F.convert_timezone(z, F.lit("UTC"), col(ts))


def zone_to_zone(ts: str | Column, source: Column, target: Column) -> Column:
    """A wall clock of zone `source` rewritten as the wall clock of zone `target`."""
    if _session_zone_is_utc():
        return utc_to_zone(zone_to_utc(ts, source), target)
    return F.convert_timezone(source, target, col(ts))


def wall_clock(value) -> Column:
    """A zone-free timestamp literal from a datetime or text, independent of any process or session zone."""
    text = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def home_day(ts: str | Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Calendar day of a UTC wall clock as seen in the home zone."""
    return F.to_date(utc_to_zone(ts, rules.home_zone))


def promise_to_utc(ts: str | Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Promises are entered as home-zone wall clocks; the log keeps them in UTC."""
    return zone_to_utc(ts, rules.home_zone)


@lru_cache(maxsize=1)
def known_zones() -> list[str]:
    return sorted(z for z in available_timezones() if z[0].isupper())


def usable_zone(zone: str | Column, rules: Rules = DEFAULT_RULES, min_len: int = 0) -> Column:
    """True when a zone column holds the name of a known zone rather than NULL, sentinel text or anything else."""
    z = col(zone)
    cond = z.isNotNull() & ~z.isin(*rules.zone_sentinels) & ~F.upper(z).isin(
        *[s.upper() for s in rules.zone_sentinels]) & z.isin(*known_zones())
    if min_len:
        cond = cond & (F.length(z) > min_len)
    return cond


def shift_to_row_zone(ts: str | Column, zone: str | Column, rules: Rules = DEFAULT_RULES,
                      min_len: int = 1) -> Column:
    """UTC wall clock to each row's zone; unchanged when that zone is missing or sentinel."""
    return F.when(usable_zone(zone, rules, min_len), utc_to_zone(ts, col(zone))).otherwise(col(ts))


def next_business_day(ts: str | Column) -> Column:
    """Midnight of the next business day: Friday +3, Saturday +2, other days +1."""
    d = F.to_date(col(ts))
    dow = F.dayofweek(d)  # Sunday = 1 ... Saturday = 7
    step = F.when(dow == 6, 3).when(dow == 7, 2).otherwise(1)
    return F.to_timestamp_ntz(F.date_add(d, step))


def days_between(later: str | Column, earlier: str | Column, zone: str | None = None) -> Column:
    """Signed number of calendar days between the date parts, optionally after moving both into `zone`."""
    a, b = col(later), col(earlier)
    if zone is not None:
        a, b = utc_to_zone(a, zone), utc_to_zone(b, zone)
    return F.datediff(F.to_date(a), F.to_date(b))


def date_key(ts: str | Column, null_as: int | None = -2) -> Column:
    """yyyyMMdd of a wall clock as a bigint; `null_as` for NULL."""
    k = F.date_format(col(ts), "yyyyMMdd").cast("bigint")
    return k if null_as is None else F.coalesce(k, F.lit(null_as).cast("bigint"))


def time_key(ts: str | Column, null_as: int | None = -2) -> Column:
    """HHmmss of a wall clock as an int; `null_as` for NULL."""
    k = F.date_format(col(ts), "HHmmss").cast("int")
    return k if null_as is None else F.coalesce(k, F.lit(null_as))


def month_start(ts: str | Column) -> Column:
    return F.trunc(F.to_date(col(ts)), "month")


# --- text ---------------------------------------------------------------

def parse_whole_number(text: str | Column, dtype: str = "int") -> Column:
    """Trimmed text as a whole number, NULL when it is not one."""
    t = F.trim(col(text))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast(dtype))


def parse_numeric_attribute(text: str | Column, on_sentinel, on_null, dtype: str = "int",
                            sentinels: Iterable[str] = DEFAULT_RULES.text_sentinels) -> Column:
    """Text attribute to a number with separate defaults for NULL and for sentinel text."""
    t = col(text)
    return (F.when(t.isNull(), F.lit(on_null).cast(dtype))
            .when(t.isin(*sentinels), F.lit(on_sentinel).cast(dtype))
            .otherwise(parse_whole_number(t, dtype)))


def parse_decimal_attribute(text: str | Column, on_sentinel, on_null,
                            sentinels: Iterable[str] = DEFAULT_RULES.text_sentinels) -> Column:
    """Like parse_numeric_attribute, for numbers that may carry a fraction (as double)."""
    t = col(text)
    num = F.trim(t)
    parsed = F.when(num.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), num.try_cast("double"))
    return (F.when(t.isNull(), F.lit(on_null).cast("double"))
            .when(t.isin(*sentinels), F.lit(on_sentinel).cast("double"))
            .otherwise(parsed))


def join_key(parts: list[Column], sep: str = "~") -> Column:
    """Composite key that is NULL as soon as any part is NULL."""
    out = parts[0]
    for p in parts[1:]:
        out = F.concat(out, F.lit(sep), p)
    return out


def crc32_key(c: str | Column) -> Column:
    """Standard CRC-32 of the UTF-8 text, as a non-negative bigint."""
    return F.crc32(col(c).cast("binary"))


def hours_between(start: str, end: str) -> Column:
    """Hours from one wall clock to another; the session's zone and its daylight saving play no part."""
    return (F.col(end) - F.col(start)).cast("interval second").cast("decimal(18,6)").cast("double") / 3600
