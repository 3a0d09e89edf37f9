"""Small hand-built tables with the same schema as the input tables (unlisted columns NULL)."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession

_SCHEMAS: dict = {}


def schema_of(spark: SparkSession, table: str):
    if table not in _SCHEMAS:
        folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
        _SCHEMAS[table] = spark.read.parquet(f"{folder}/{table}.parquet").schema
    return _SCHEMAS[table]


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = schema_of(spark, name)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def ts(day: int, hour: int = 12, minute: int = 0, month: int = 6, year: int = 2025) -> _dt.datetime:
    return _dt.datetime(year, month, day, hour, minute)
