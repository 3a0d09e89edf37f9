"""Following line-to-line links (return references, split roots) to the end of the chain.

All chains are followed at once, and each round doubles the steps taken: a
line takes over what the line it has reached found out before. A chain of a
thousand links needs about ten rounds. Each round is checkpointed to the shared
folder, so the plan does not grow and lost executors redo only the last round.
Chains that run into a cycle never end; they alone are walked step by step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargostat.sources.sinks import ensure_checkpoint_dir

KEY = "fulfilment_line_id"


def follow_links(links: DataFrame) -> DataFrame:
    """Follow links (id, to) as far as they go: id, last line reached, steps taken, and whether a cycle stopped it.

    Rows whose chain still goes on after a round have all taken equally many
    steps. A longer chain contains all shorter ones, so a round in which none
    ends leaves only chains that run into a cycle.
    """
    ensure_checkpoint_dir(links.sparkSession)
    further = links.select(F.col("id").alias("n"))
    rows = links.join(further, links["to"] == further["n"], "left").select(
        "id", "to", F.lit(1).cast("bigint").alias("steps"), F.col("n").isNull().alias("ended")).checkpoint()
    before, going = None, rows.where("not ended").count()
    while going and going != before:
        ahead = rows.select(F.col("id").alias("n"), F.col("to").alias("n_to"), F.col("steps").alias("n_steps"),
                            F.col("ended").alias("n_ended"))
        moved = rows.where("not ended").join(ahead, F.col("to") == F.col("n")).select(
            "id", F.col("n_to").alias("to"), (F.col("steps") + F.col("n_steps")).alias("steps"), F.col("n_ended").alias("ended"))
        rows = rows.where("ended").unionByName(moved).checkpoint()
        before, going = going, rows.where("not ended").count()
    ended = rows.where("ended").select("id", F.col("to").alias("last"), "steps", F.lit(False).alias("cycle"))
    if not going:
        return ended
    return ended.unionByName(_until_repeat(links.join(rows.where("not ended").select("id"), "id", "left_semi")))


def _until_repeat(links: DataFrame) -> DataFrame:
    """Walk links that all lead into cycles up to the last line before a repeated one."""
    ahead = links.select(F.col("id").alias("n"), F.col("to").alias("n_to")).checkpoint()
    repeats = F.array_contains("path", F.col("next"))
    state = links.select("id", F.col("to").alias("next"), F.array("id").alias("path")).checkpoint()
    while not state.where(~repeats).isEmpty():
        moved = state.where(~repeats).join(ahead, F.col("next") == F.col("n")).select(
            "id", F.col("n_to").alias("next"), F.array_append("path", F.col("next")).alias("path"))
        state = state.where(repeats).unionByName(moved).checkpoint()
    return state.select("id", F.element_at("path", -1).alias("last"), (F.size("path") - 1).cast("bigint").alias("steps"),
                        F.lit(True).alias("cycle"))


def _known_links(lines: DataFrame, link: str) -> DataFrame:
    """Links (id, to) to lines that exist."""
    links = lines.where(F.col(link).isNotNull()).select(F.col(KEY).alias("id"), F.col(link).alias("to"))
    return links.join(lines.select(F.col(KEY).alias("to")), "to", "left_semi").select("id", "to")


def return_chain_root(lines: DataFrame) -> DataFrame:
    """For each RETURN line: the first non-return line reached by following references, and the steps to it.

    A chain that ends at a return has no origin; a cycle counts the step to the repeated line.
    """
    returns = lines.where(F.col("line_category") == "RETURN")
    known = _known_links(lines, "reference_line_id").join(returns.select(F.col(KEY).alias("id")), "id", "left_semi")
    chains = follow_links(known)
    stuck = returns.select(F.col(KEY).alias("stuck"))
    chains = chains.join(stuck, chains["last"] == stuck["stuck"], "left").select(
        F.col("id").alias(KEY), F.when(F.col("stuck").isNull(), F.col("last")).alias("origin_line_id"),
        (F.col("steps") + F.col("cycle").cast("int")).alias("depth"))
    return returns.select(KEY).join(chains, KEY, "left").select(
        KEY, "origin_line_id", F.coalesce("depth", F.lit(0)).cast("int").alias("depth"))


def split_line_root(lines: DataFrame) -> DataFrame:
    """For each line: the top line of its split family, the steps to it, and whether a gap or cycle stopped there."""
    chains = follow_links(_known_links(lines, "root_line_id"))
    own = lines.select(KEY, F.col("root_line_id").isNotNull().alias("linked"))
    reached = own.join(chains, own[KEY] == chains["id"], "left").select(
        KEY, F.coalesce("last", KEY).alias("top_line_id"), F.coalesce("steps", F.lit(0)).cast("int").alias("hops"))
    # Where a chain stops at a line that has a link, that link leads nowhere or back.
    top = own.where("linked").select(F.col(KEY).alias("open_end"))
    return reached.join(top, reached["top_line_id"] == top["open_end"], "left").select(
        KEY, "top_line_id", "hops", F.when(F.col("open_end").isNull(), "N").otherwise("Y").alias("broken_flag"))
