"""Dimension lookups: surrogate keys, fallbacks, lookups by a computed key, range joins.

Growing dimensions (sites, headers) are joined with plain equi-joins so that
adaptive execution broadcasts them only when their runtime size is under the
threshold and sort-merges them otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MISSING_KEY = -2   # the source value is NULL
UNMATCHED_KEY = -1  # the source value has no dimension row


def lookup(df: DataFrame, dim: DataFrame, left_key: str, right_key: str,
           columns: dict[str, str], how: str = "left") -> DataFrame:
    """Left join `dim` on one key, bringing `columns` (dimension name -> output name)."""
    right = dim.select(F.col(right_key).alias("__k"), *[F.col(c).alias(a) for c, a in columns.items()])
    return df.join(right, df[left_key] == right["__k"], how).drop("__k")


def spread_lookup(df: DataFrame, dim: DataFrame, keys: dict[str, str], columns: dict[str, str],
                  null_safe: bool = False, by: str = "fulfilment_line_id", parts: int = 8) -> DataFrame:
    """A left join for keys (left name -> dimension name) that a large share of the rows have in common or lack.

    Each row of `df` meets one of `parts` copies of its dimension row, chosen by a hash of column `by`, so
    rows of one key, or without a key, are dealt to many tasks. The dimension should be narrow and
    have one row for each key. With `null_safe`, NULL keys match each other.
    """
    right = dim.select(*[F.col(r).alias(f"__k{i}") for i, r in enumerate(keys.values())],
                       *[F.col(c).alias(a) for c, a in columns.items()],
                       F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("__copy"))
    condition = F.col("__part") == F.col("__copy")
    for i, name in enumerate(keys):
        one, other = F.col(name), F.col(f"__k{i}")
        condition = condition & (one.eqNullSafe(other) if null_safe else one == other)
    dealt = df.withColumn("__part", F.pmod(F.xxhash64(by), F.lit(parts)).cast("int"))
    return dealt.join(right, condition, "left").drop("__part", "__copy", *[f"__k{i}" for i in range(len(keys))])


def surrogate(code: str, found: str) -> Column:
    """-2 when the code is NULL, -1 when its lookup found nothing, else the surrogate found."""
    return F.when(F.col(code).isNull(), F.lit(MISSING_KEY)).otherwise(F.coalesce(found, F.lit(UNMATCHED_KEY))).cast("bigint")


def resolve_surrogate_key(df: DataFrame, dim: DataFrame, code_col: str, dim_code: str,
                          dim_sk: str, out: str) -> DataFrame:
    """Replace a dimension's code by its surrogate key, as `surrogate` has it."""
    tmp = f"__{out}_sk"
    return lookup(df, dim, code_col, dim_code, {dim_sk: tmp}).withColumn(out, surrogate(code_col, tmp)).drop(tmp)


def resolve_surrogate_keys(lines: DataFrame, sites: DataFrame, products: DataFrame,
                           plants: DataFrame) -> DataFrame:
    out = lines.select("fulfilment_line_id", "ship_to_site", "item_code", "plant_code")
    out = resolve_surrogate_key(out, sites, "ship_to_site", "site_code", "site_sk", "site_sk")
    out = resolve_surrogate_key(out, products, "item_code", "item_code", "item_sk", "item_sk")
    out = resolve_surrogate_key(out, plants, "plant_code", "plant_code", "plant_sk", "plant_sk")
    return out.select("fulfilment_line_id", "site_sk", "item_sk", "plant_sk")


def resolve_destination_key(lines: DataFrame, headers: DataFrame, sites: DataFrame) -> DataFrame:
    """Ship-to site's key, else the order's bill-to site's key; -2 if both codes are NULL."""
    out = lookup(lines.select("fulfilment_line_id", "header_id", "ship_to_site"), headers,
                 "header_id", "header_id", {"bill_to_site": "bill_to_site"})
    out = lookup(out, sites, "ship_to_site", "site_code", {"site_sk": "ship_sk"})
    out = lookup(out, sites, "bill_to_site", "site_code", {"site_sk": "bill_sk"})
    return out.select("fulfilment_line_id", *[e.alias(n) for n, e in destination_columns().items()])


def destination_columns(ship: str = "ship_sk", bill: str = "bill_sk") -> dict[str, Column]:
    """Destination key and where it came from, over a row with both site codes and the keys found for them."""
    both_null = F.col("ship_to_site").isNull() & F.col("bill_to_site").isNull()
    return {
        "destination_sk": F.when(both_null, F.lit(MISSING_KEY).cast("bigint"))
        .otherwise(F.coalesce(ship, bill, F.lit(UNMATCHED_KEY).cast("bigint"))),
        "destination_source": F.when(both_null, F.lit(None).cast("string"))
        .when(F.col(ship).isNotNull(), F.lit("SHIP_TO")).when(F.col(bill).isNotNull(), F.lit("BILL_TO")),
    }


def week_days(weeks: DataFrame) -> DataFrame:
    """One row per calendar day of each planning week (start and end inclusive).

    Turns the range join "start_date <= d <= end_date" into an equi-join on
    the day, which Spark can hash instead of running a nested loop.
    """
    return weeks.select(
        F.explode(F.sequence("start_date", "end_date")).alias("day"),
        "planning_year", "planning_week", "week_label", "week_id",
    )


def assign_week(df: DataFrame, days: DataFrame, date_col, prefix: str,
                columns=("planning_year", "planning_week")) -> DataFrame:
    """Attach the planning week containing `date_col` as `<prefix>_year`, `<prefix>_week`, ..."""
    names = {"planning_year": f"{prefix}_year", "planning_week": f"{prefix}_week",
             "week_label": f"{prefix}_week_label", "week_id": f"{prefix}_week_id"}
    right = days.select(F.col("day").alias(f"__{prefix}_day"), *[F.col(c).alias(names[c]) for c in columns])
    keyed = df.withColumn(f"__{prefix}_d", F.to_date(date_col))
    return keyed.join(right, keyed[f"__{prefix}_d"] == right[f"__{prefix}_day"], "left") \
        .drop(f"__{prefix}_d", f"__{prefix}_day")


def validate_order_lines(lines: DataFrame, sites: DataFrame, products: DataFrame,
                         plants: DataFrame) -> DataFrame:
    """One row per (line, failed rule) for missing or unknown site, item and plant codes."""
    out = lines.select("fulfilment_line_id", "ship_to_site", "item_code", "plant_code")
    out = lookup(out, sites, "ship_to_site", "site_code", {"site_code": "__site"})
    out = lookup(out, products, "item_code", "item_code", {"item_code": "__item"})
    out = lookup(out, plants, "plant_code", "plant_code", {"plant_code": "__plant"})
    checks = []
    for name, code, found in (("site", "ship_to_site", "__site"), ("item", "item_code", "__item"),
                              ("plant", "plant_code", "__plant")):
        checks.append(F.when(F.col(code).isNull(), F.struct(
            F.lit(f"{name}_missing").alias("rule"), F.lit(None).cast("string").alias("bad_value"))))
        checks.append(F.when(F.col(code).isNotNull() & F.col(found).isNull(), F.struct(
            F.lit(f"{name}_unknown").alias("rule"), F.col(code).alias("bad_value"))))
    failed = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return out.select("fulfilment_line_id", F.inline(failed))


def join_order_hierarchy(headers: DataFrame, lines: DataFrame, submitted_flag: str = "Y") -> DataFrame:
    """Order lines of submitted orders with their header's columns (prefixed `header_`)."""
    h = headers.filter(F.col("submitted_flag") == submitted_flag)
    h = h.select(*[F.col(c).alias(f"header_{c}") for c in h.columns])
    return lines.join(h, lines["header_id"] == h["header_header_id"], "inner").drop("header_header_id")
