"""What an order line is linked to: transfers and their receipts, shipment documents, returns, its customer.

Most lines have no reference and no transfer. Links are found among the rows that have one and then joined
to all lines on the line's own id, so that lines without a link never meet in one task.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cargostat.operators.lookups import lookup
from cargostat.operators.records import first_transfer_receipt

KEY = "fulfilment_line_id"


def with_transfer_receipt(fulfilments: DataFrame, lines: DataFrame, records: DataFrame) -> DataFrame:
    """First receipt of the transfer behind each fulfilment line: the referenced line's transfer, else its own."""
    own = fulfilments.join(lines.where("transfer_line_id is not null").select("line_id", "transfer_line_id"), "line_id").select(
        KEY, "transfer_line_id")
    referenced = fulfilments.where("reference_line_id is not null").select(KEY, "reference_line_id").join(
        own.withColumnRenamed(KEY, "reference_line_id"), "reference_line_id").select(KEY, "transfer_line_id")
    known = own.withColumn("choice", F.lit(2)).union(referenced.withColumn("choice", F.lit(1))).groupBy(KEY).agg(
        F.min(F.struct("choice", "transfer_line_id")).alias("t")).select(KEY, "t.transfer_line_id")
    received = known.join(first_transfer_receipt(records), "transfer_line_id", "left")
    return fulfilments.select(KEY).join(received, KEY, "left")


def shipment_numbers(shipment_lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Number of every shipment that carried a line."""
    return shipment_lines.where(F.col(KEY).isNotNull()).select(KEY, "shipment_id").join(
        shipments.select("shipment_id", "shipment_number"), "shipment_id").select(KEY, "shipment_number")


def with_bill_of_lading(lines: DataFrame, shipment_lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """The greatest number among the shipments that carried each line or, for a return, its original line.

    The shipment number stands for the bill of lading. The reference counts only if it names an order line.
    """
    originals = lines.where("reference_line_id is not null").select(KEY, F.col("reference_line_id").alias("carried_line_id")).join(
        lines.select(F.col(KEY).alias("carried_line_id")), "carried_line_id", "left_semi")
    carried = lines.select(KEY).join(originals, KEY, "left").withColumn("carried_line_id", F.coalesce("carried_line_id", KEY))
    numbers = shipment_numbers(shipment_lines, shipments).withColumnRenamed(KEY, "shipped_line_id")
    bill = numbers.where(F.col("shipped_line_id") == F.col("carried_line_id").outer()).select(F.max("shipment_number")).scalar()
    return carried.select(KEY, "carried_line_id", bill.alias("bill_number"))


def with_documents(lines: DataFrame, sites: DataFrame, shipped: DataFrame, receipts: DataFrame) -> DataFrame:
    """A map from each kind of document to its distinct numbers in order; kinds without any are left out.

    `shipped`: shipment numbers by line; `receipts`: receipt numbers by line.
    """
    numbers = shipped.select(KEY, F.lit("SHIPMENT").alias("kind"), F.col("shipment_number").alias("number")).union(
        receipts.select(KEY, F.lit("RECEIPT"), "receipt_number")).union(
        lines.join(sites.where("use_code = 'SHIP_TO'").select(F.col("site_code").alias("ship_to_site")), "ship_to_site", "left_semi")
        .select(KEY, F.lit("SHIP_TO_SITE"), "ship_to_site")).where("number is not null")
    by_kind = numbers.groupBy(KEY, "kind").agg(F.sort_array(F.collect_set("number")).alias("numbers"))
    by_line = by_kind.groupBy(KEY).agg(F.map_from_entries(F.collect_list(F.struct("kind", "numbers"))).alias("documents"))
    none = F.create_map().cast("map<string, array<string>>")
    return lines.select(KEY).join(by_line, KEY, "left").select(KEY, F.coalesce("documents", none).alias("documents"))


def keep_known_orders(history: DataFrame, orders: DataFrame) -> DataFrame:
    """History of the given orders. Where history is large, Spark builds a Bloom filter of the orders and
    applies it to the scan, so that rows of other orders are dropped before history is shuffled."""
    return history.join(orders.select("order_number"), "order_number", "left_semi").select(*history.columns)


def with_returned_flag(lines: DataFrame) -> DataFrame:
    """Y for each line that a return refers to, else N."""
    returns = lines.where("line_category = 'RETURN' and reference_line_id is not null").select(
        F.col("reference_line_id").alias("returned_line_id"))
    # The outer column needs a name that the inner table lacks, or it would be taken from there.
    returned = returns.where(F.col("returned_line_id") == F.col("this_line").outer()).exists()
    return lines.select(KEY, F.col(KEY).alias("this_line")).select(KEY, F.when(returned, "Y").otherwise("N").alias("returned_flag"))


def with_location_region(lines: DataFrame, sites: DataFrame) -> DataFrame:
    """The delivery location of each line and one region for it: the first by name among the location's sites."""
    at_location = sites.select(F.col("location_id").alias("place"), "region").where(
        F.col("place") == F.col("this_place").outer()).select(F.min("region").alias("customer_region"))
    placed = sites.select("site_code", "location_id", F.col("location_id").alias("this_place")).lateralJoin(at_location)
    return lookup(lines.select(KEY, "ship_to_site"), placed, "ship_to_site", "site_code", {
        "location_id": "location_id", "customer_region": "customer_region"}).drop("ship_to_site")


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """A name without outer spaces, letter case and accents (the combining marks of its decomposed letters).

    Spark's collations that ignore accents also equate different letters, such as 'o' and 'ø'.
    """
    def plain(name: str | None) -> str | None:
        return name if name is None else "".join(
            c for c in unicodedata.normalize("NFD", name.strip(" ").casefold()) if not unicodedata.combining(c))
    return names.map(plain)


def with_main_site(sites: DataFrame) -> DataFrame:
    """The first site, by code, of each site's customer; names that differ in case, padding or accents are one customer's."""
    named = sites.select("site_code", "customer_name").withColumn("plain", plain_name("customer_name"))
    customers = named.groupBy("plain").agg(F.min(F.struct("site_code", "customer_name")).alias("main"), F.count("*").alias("customer_sites"))
    return named.join(customers, "plain").select(
        "site_code", F.col("main.site_code").alias("main_site"), F.col("main.customer_name").alias("main_customer_name"), "customer_sites")


def stacked_order_numbers(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Order numbers of all sources with their source's name and the load date; repeats stay."""
    parts = [df.select("order_number", F.lit(name).alias("source"), F.current_date().alias("load_date")) for name, df in sources.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def shared_orders(stacked: DataFrame, names: list[str], accuracy: int = 16) -> DataFrame:
    """Estimated orders of each pair of sources and of both at once, from one Theta sketch a source.

    A sketch keeps 2^accuracy hashes at most (512 KB at 16) and is exact below that; beyond, the
    standard error is 0.4 % of the orders in either source.
    """
    sketches = stacked.groupBy("source").agg(F.theta_sketch_agg("order_number", F.lit(accuracy)).alias("sketch"))
    pairs = [(a, b) for a in sorted(names) for b in sorted(names) if a < b]
    df = stacked.sparkSession.createDataFrame(pairs, "source_a string, source_b string")
    for side in ("a", "b"):
        df = lookup(df, sketches, f"source_{side}", "source", {"sketch": side})

    def size(sketch) -> F.Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")

    return df.select("source_a", "source_b", size("a").alias("orders_a"), size("b").alias("orders_b"),
                     size(F.theta_intersection("a", "b")).alias("shared_orders"))
