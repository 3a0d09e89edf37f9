"""Mix sources to temperature weights and lay the mixture out in blocks that all hold the same shares."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargostat.llm.frames import keep_result, read

#: Times the most repeated source may be read while the least repeated one is read once.
MOST_PASSES = 2.0
BLOCK_TOKENS = 8_000_000
SEED = 29
#: Parts of a source's last pass, of which whole ones are taken up to the budget.
SLICES = 4096


def temperature_weights(sizes: dict[str, float], most_passes: float = MOST_PASSES, least_entropy: float | None = None) -> dict[str, float]:
    """Weights proportional to size ** a, with the exponent found by bisection.

    The smallest a (the flattest mixture) under which no source is repeated more than `most_passes`
    times as often as another; or, with `least_entropy` (in bits), the largest a that still reaches it.
    """
    whole = sum(sizes.values())
    shares = {s: n / whole for s, n in sizes.items() if n > 0}

    def weights(a: float) -> dict[str, float]:
        raw = {s: p ** a for s, p in shares.items()}
        return {s: w / sum(raw.values()) for s, w in raw.items()}

    def flat_enough(a: float) -> bool:
        return -sum(w * math.log2(w) for w in weights(a).values()) >= least_entropy

    def rare_enough(a: float) -> bool:
        passes = [w / shares[s] for s, w in weights(a).items()]
        return max(passes) <= most_passes * min(passes) * (1 + 1e-12)

    low, high = 0.0, 1.0
    if not shares:
        return {}
    for _ in range(60):
        a = (low + high) / 2
        if least_entropy is not None:
            low, high = (a, high) if flat_enough(a) else (low, a)
        else:
            low, high = (low, a) if rare_enough(a) else (a, high)
    return weights(low if least_entropy is not None else high)


def passes_of(sizes: dict[str, float], weights: dict[str, float], budget: float | None = None) -> dict[str, float]:
    """How often each source is read; without a budget the least repeated source is read just once, so nothing is lost."""
    per = {s: w / sizes[s] for s, w in weights.items()}
    if budget is None and per:
        budget = 1 / min(per.values())
    return {s: round(p * budget, 9) for s, p in per.items()}


def words_of(text: str = "text") -> Column:
    """Tokens as counted for the shares: words between white space, about."""
    return F.coalesce(F.length(text) - F.length(F.translate(text, " \n\t\r", "")) + 1, F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, tokens: Column, most_passes: float = MOST_PASSES, least_entropy: float | None = None,
                budget: float | None = None, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Repeat documents so that each source's tokens reach its temperature weight, and order them in blocks.

    Adds pass (from 0), block and place (order in the block) to every column of docs, of which only
    doc_id and source are read. A source is read in whole passes, each a permutation of its own, and a
    last one cut at the budget to within a 4,096th of the source; since a source's passes are spread
    evenly over the blocks, every block holds the mixture. Without `budget` (tokens of the whole
    mixture) every row comes at least once. A null source is a source; rows without tokens come once.
    Sources are
    few: three numbers for each pass through the driver and are broadcast, so a large source is not dealt to one task.
    """
    docs = docs.drop("pass", "block", "place")
    key = F.coalesce("source", F.lit(""))
    slice_of = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(SLICES))
    slices = docs.select(key.alias("mixed"), slice_of.alias("slice"), tokens.alias("tokens")).groupBy("mixed", "slice").agg(
        F.sum("tokens").alias("tokens")).groupBy("mixed").agg(
        F.sum("tokens").alias("size"), F.sort_array(F.collect_list(F.struct("slice", "tokens"))).alias("slices"))
    slices = keep_result(slices)
    sizes = {r[0]: float(r[1]) for r in slices.select("mixed", "size").collect()}
    passes = passes_of(sizes, temperature_weights(sizes, most_passes, least_entropy), budget)
    blocks = int(sum(sizes[s] * p for s, p in passes.items()) // block_tokens) + 1
    rates = docs.sparkSession.createDataFrame([(s, float(passes.get(s, 1.0))) for s in sizes], "mixed string, passes double")

    reached = F.aggregate("slices", F.struct(F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("cut")), lambda a, x: F.when(
        a["sum"] + x["tokens"] / 2 <= F.col("size") * (F.col("passes") % 1), F.struct(
            (a["sum"] + x["tokens"]).alias("sum"), (x["slice"] + 1).cast("long").alias("cut"))).otherwise(
        F.struct(F.lit(math.inf).alias("sum"), a["cut"].alias("cut"))))
    plan = [tuple(r) for r in slices.join(rates, "mixed").select("mixed", "passes", reached["cut"]).collect()]
    plan = F.broadcast(docs.sparkSession.createDataFrame(plan, "mixed string, passes double, cut long"))
    whole = F.floor("passes")
    repeated = docs.withColumn("mixed", key).join(plan, "mixed").withColumn("pass", F.explode(
        F.filter(F.sequence(F.lit(0).cast("long"), whole), lambda i: (i < whole) | (slice_of < F.col("cut")))))
    chance = F.pmod(F.xxhash64("doc_id", "pass", F.lit(SEED + 1)), F.lit(1 << 40)) / (1 << 40)
    at = (F.col("pass") + chance * F.least(F.col("passes") - F.col("pass"), F.lit(1.0))) / F.greatest("passes", F.lit(1e-9))
    return repeated.withColumns({"block": F.least(F.floor(at * blocks), F.lit(blocks - 1)).cast("int"),
                                 "place": F.xxhash64("doc_id", "pass", F.lit(SEED + 2))}).drop("mixed", "passes", "cut")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Where and how often each document stands in the mixture of all sources."""
    docs = read(spark, folder, "documents", "doc_id", "source", words_of().alias("tokens"))
    return mix_sources(docs, F.col("tokens"))
