"""Reading the input tables.

Each table is one Parquet dataset under a folder. Reads are lazy: Catalyst
prunes columns and pushes filters into the scan, so a job that needs three
columns of a wide table reads only those three.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, folder: str, name: str, alias: str | None = None) -> DataFrame:
    """Read a named table from a folder chosen at run time; optionally expose it to SQL."""
    df = spark.read.parquet(table_path(folder, name))
    if alias:
        df.createOrReplaceTempView(alias)
    return df


class Tables:
    """Lazy access to the order, shipment and dimension tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.folder, name)

    @cached_property
    def order_headers(self) -> DataFrame:
        return self.read("order_headers")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.read("order_lines")

    @cached_property
    def order_history(self) -> DataFrame:
        return self.read("order_history")

    @cached_property
    def line_patches(self) -> DataFrame:
        return self.read("line_patches")

    @cached_property
    def arrival_fixes(self) -> DataFrame:
        return self.read("arrival_fixes")

    @cached_property
    def order_holds(self) -> DataFrame:
        return self.read("order_holds")

    @cached_property
    def shipments(self) -> DataFrame:
        return self.read("shipments")

    @cached_property
    def shipment_lines(self) -> DataFrame:
        return self.read("shipment_lines")

    @cached_property
    def customer_sites(self) -> DataFrame:
        return self.read("customer_sites")

    @cached_property
    def plants(self) -> DataFrame:
        return self.read("plants")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("products")

    @cached_property
    def planning_weeks(self) -> DataFrame:
        return self.read("planning_weeks")

    @cached_property
    def source_lines(self) -> DataFrame:
        return self.read("source_lines")

    @cached_property
    def source_fulfilments(self) -> DataFrame:
        return self.read("source_fulfilments")

    @cached_property
    def order_records(self) -> DataFrame:
        return self.read("order_records")

    @cached_property
    def reference_values(self) -> DataFrame:
        return self.read("reference_values")
