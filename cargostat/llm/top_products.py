"""Exact top-k inner products: vectors in order of length, partial sums after a rotation, Cauchy-Schwarz bounds on the rest."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargostat.llm.frames import keep_result, read

BLOCK = 4096
LENGTH_CLASSES = 32
CHUNK = 1024
#: Rows the rotation is fitted on; it decides only how early a pair is given up, never the result.
FIT_ROWS = 10_000


def whole_numbers(embedding: str = "embedding", scale: int = 256) -> Column:
    """floor(scale * x) of each component; null for a vector that is null or holds null or non-finite components."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = v
    return out


def _searcher(rotation: np.ndarray, k: int):
    width = len(rotation)
    head = max(1, width // 4)

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """Best k of one block of rows for one block of queries."""
        q, own = _matrix(queries["q"], width), queries["query_id"].to_numpy()
        floor = queries["floor"].fillna(-np.inf).to_numpy(float) if "floor" in queries else np.full(len(q), -np.inf)
        rows = rows.sort_values("norm", ascending=False)
        best, ids = np.full((len(q), k), -np.inf), np.full((len(q), k), np.iinfo(np.int64).max)
        turned = q @ rotation
        rest = np.linalg.norm(turned[:, head:], axis=1)
        reach = np.linalg.norm(q, axis=1)
        for at in range(0, len(rows), CHUNK):
            part = rows.iloc[at:at + CHUNK].sort_values("vec_id")
            floor = np.maximum(floor, best[:, -1])
            longest = part["norm"].max()
            open_q = np.flatnonzero(reach * longest * (1 + 1e-9) + 1e-6 >= floor)
            if not len(open_q):
                break
            v, v_ids = _matrix(part["x"], width), part["vec_id"].to_numpy()
            t = v @ rotation
            bound = turned[open_q, :head] @ t[:, :head].T + np.outer(rest[open_q], np.linalg.norm(t[:, head:], axis=1))
            hope = bound + 1e-6 + 1e-9 * np.outer(reach[open_q], part["norm"]) >= floor[open_q, None]
            hope &= own[open_q, None] != v_ids
            some_q, some_v = hope.any(axis=1), hope.any(axis=0)
            if not some_v.any():
                continue
            open_q, v, v_ids = open_q[some_q], v[some_v], v_ids[some_v]
            exact = q[open_q] @ v.T if reach.max() * longest < 2**52 else (q[open_q].astype(np.int64) @ v.T.astype(np.int64)).astype(float)
            exact[~hope[some_q][:, some_v]] = -np.inf
            top = np.argsort(-exact, axis=1, kind="stable")[:, :k]
            scores = np.hstack([best[open_q], np.take_along_axis(exact, top, 1)])
            names = np.hstack([ids[open_q], v_ids[top]])
            order = np.lexsort((names, -scores), axis=1)[:, :k]
            best[open_q], ids[open_q] = np.take_along_axis(scores, order, 1), np.take_along_axis(names, order, 1)
        i, j = np.nonzero(best > -np.inf)
        return pd.DataFrame({"query_id": own[i], "vec_id": ids[i, j], "score": best[i, j].astype(np.int64)})
    return search


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k rows of `vectors` with the highest inner product for each query, ties to the smaller vec_id.

    Both hold vec_id and x (array of whole numbers; a null one takes no part, a shorter one counts as
    filled up with zeros). A row is never a partner of the query with its own vec_id. Rows are cut into
    blocks of similar length and queries into blocks; every pair of blocks is one small task. The
    longest rows are searched first, and their k-th score is the floor that lets others give up early.
    Returns query_id, rank, vec_id and score.
    """
    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda a, x: a + x.cast("double") * x)).alias("norm")
    vectors = keep_result(vectors.where("x is not null and vec_id is not null").select("vec_id", "x", norm))
    queries = queries.where("x is not null and vec_id is not null").select(
        F.col("vec_id").alias("query_id"), F.col("x").alias("q")).dropDuplicates(["query_id"])
    rows, width = vectors.agg(F.count("*"), F.max(F.size("x"))).first()
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(FIT_ROWS).select("x").toPandas()["x"]
    width = max(width or 0, 1)
    fitted = _matrix(sample, width)
    rotation = np.linalg.eigh(fitted.T @ fitted)[1][:, ::-1].copy()

    edges = vectors.approxQuantile("norm", [i / LENGTH_CLASSES for i in range(1, LENGTH_CLASSES)], 0.005) if rows else []
    shorter = sum((F.when(F.col("norm") < e, 1).otherwise(0) for e in sorted(set(edges))), F.lit(0))
    vectors = vectors.withColumn("length_class", shorter)
    first, parts, blocks = {}, {}, 0
    for length_class, size in sorted(vectors.groupBy("length_class").count().collect()):
        first[length_class], parts[length_class] = blocks, size // BLOCK + 1
        blocks += parts[length_class]

    def of_class(values: dict[int, int]) -> Column:
        return F.create_map(*[F.lit(x) for pair in (values or {0: 1}).items() for x in pair])[F.col("length_class")]

    query_blocks = queries.count() // BLOCK + 1
    block = (of_class(first) + F.pmod(F.xxhash64("vec_id"), of_class(parts))).cast("int")
    rows_of = vectors.select("vec_id", "x", "norm", block.alias("block"))
    asked = queries.withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int"))

    def searched(asked: DataFrame, rows_of: DataFrame, last: int) -> DataFrame:
        """Every block of queries against the blocks of rows from 0 to `last`."""
        left = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last))))
        right = rows_of.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
        return left.groupBy("block", "query_block").cogroup(right.groupBy("block", "query_block")).applyInPandas(
            _searcher(rotation, k), "query_id long, vec_id long, score long")

    start = searched(asked, rows_of.where("block = 0"), 0).groupBy("query_id").agg(
        F.min("score").alias("floor"), F.count("*").alias("n")).where(F.col("n") == k)
    asked = asked.join(start.select("query_id", "floor"), "query_id", "left")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return searched(asked, rows_of, max(blocks - 1, 0)).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_products_of_every_fiftieth(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth embedding among all embeddings."""
    vectors = read(spark, folder, "embeddings", F.col("vec_id").cast("long"), whole_numbers().alias("x"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
