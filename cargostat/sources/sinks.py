"""Writing facts, appending rows and publishing views.

Written tables live under the folder that the session's `spark.checkpoint.dir`
names, which every executor of a cluster must see. Only a local session, whose
executors share its disk, may do without and use the SQL warehouse folder.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargostat.functions.columns import wall_clock


def shared_root(spark: SparkSession) -> str:
    """Folder for written tables and streaming progress, shared by the cluster."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/DataFrame checkpoints at the shared root unless the cluster already set a folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/cargostat/checkpoints")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, never-used folder under the shared root for one run's outputs."""
    return f"{shared_root(spark)}/cargostat/{name}/run-{uuid.uuid4().hex}"


def overwrite_table(df: DataFrame, target: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None) -> None:
    """Full refresh: a rerun replaces every row of the target."""
    w = df.write.format(fmt).mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(target)


def append_rows(df: DataFrame, target: str, columns: list[str], fmt: str = "parquet") -> None:
    """Bulk insert into an explicit column list; no de-duplication."""
    df.select(*columns).write.format(fmt).mode("append").save(target)


def read_state(spark: SparkSession, table: str) -> dict | None:
    """The latest committed state of a versioned table, None before its first version."""
    try:
        latest = spark.read.text(f"{table}/_state").agg(
            F.max_by("value", F.get_json_object("value", "$.version").cast("bigint"))).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return json.loads(latest) if latest else None


def write_state(spark: SparkSession, table: str, state: dict) -> None:
    """Commit a state by appending one small file; earlier states stay as history."""
    spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1) \
        .write.mode("append").text(f"{table}/_state")


def publish_view(df: DataFrame, name: str, columns: dict[str, str]) -> DataFrame:
    """Publish `df` as a temp view with declared column names and types (casting on drift)."""
    out = df.select(*[F.col(c).cast(t).alias(c) for c, t in columns.items()])
    out.createOrReplaceTempView(name)
    return out.sparkSession.table(name)


def publish_table(spark: SparkSession, name: str, folder: str, columns: list[tuple[str, str, str]]) -> None:
    """Register a catalog view over a written Parquet folder with declared columns (name, source column, type)."""
    selected = ", ".join(f"CAST(`{source}` AS {kind}) AS `{out}`" for out, source, kind in columns)
    path = folder.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {name} WITH SCHEMA COMPENSATION AS SELECT {selected} FROM parquet.`{path}`")


def add_audit_columns(df: DataFrame, run_ts=None, source_id: int | None = None,
                      run_id: int | None = None) -> DataFrame:
    """Run id (run time as a yyyyMMddHHmmss bigint unless given), deleted flag and load times."""
    ts = wall_clock(run_ts) if run_ts is not None else F.localtimestamp()
    rid = F.lit(run_id).cast("bigint") if run_id is not None else F.date_format(ts, "yyyyMMddHHmmss").cast("bigint")
    out = df.withColumns({"run_id": rid, "deleted_flag": F.lit("N"), "loaded_ts": ts})
    if source_id is not None:
        out = out.withColumn("source_id", F.lit(source_id).cast("int"))
    return out
