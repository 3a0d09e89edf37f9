"""A SparkSession configured for the jobs of this package."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "cargostat",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Session with adaptive execution (runtime re-planning, skew-join splitting) switched on.

    Timestamps in the data are zone-free wall clocks; the session zone is
    pinned to UTC so that no conversion depends on the machine's zone.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()
