"""Chat formatting: choose the best branches of reply trees and write each as one training conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargostat.llm.frames import keep_result

START, END = "<|im_start|>", "<|im_end|>\n"
#: What texts may not hold as it stands, since markers of this and other templates begin with it.
ESCAPES = {"\\": "\\0", "<": "\\1", "[": "\\2"}
ROLE_ESCAPES = ESCAPES | {"\n": "\\3"}


def escape(text: Column, codes: dict[str, str] = ESCAPES) -> Column:
    for plain, code in codes.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column, codes: dict[str, str] = ROLE_ESCAPES) -> Column:
    """Every backslash of an escaped text begins a code, so codes can be undone one by one, the backslash's own last."""
    for plain, code in reversed(codes.items()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _climb(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Self-joins that double their reach: each message's 1st, 2nd, 4th ... ancestor, then its depth and score sum from the root."""
    ids = messages.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    state = keep_result(messages.join(ids, ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("above"),
        F.coalesce("score", F.lit(0.0)).cast("double").alias("total"), F.lit(1).cast("long").alias("depth")))
    levels = []
    most = messages.count()
    while 2 ** len(levels) <= most and state.where("above is not null").limit(1).count():
        levels.append(state.where("above is not null").select("tree_id", "message_id", "above"))
        up = state.select("tree_id", F.col("message_id").alias("above"), F.col("above").alias("next"),
                          F.col("total").alias("more"), F.col("depth").alias("further"))
        climbing = state.where("above is not null").join(up, ["tree_id", "above"]).select(
            "tree_id", "message_id", F.col("next").alias("above"), F.col("total") + F.col("more"), F.col("depth") + F.col("further"))
        state = keep_result(state.where("above is null").union(climbing))
    return levels, state.where("above is null")


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Messages of the `branches` root-to-leaf paths of each tree with the highest mean score.

    Takes tree_id, message_id (unique in its tree), parent_id (null or unknown: a root) and score
    (null: 0). Returns tree_id, branch (from 1), position (from 1) and message_id. Ties go to the
    longer path, then to the smaller leaf. Messages whose parents form a circle are on no path.
    """
    levels, rooted = _climb(messages)
    parents = messages.select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    rank = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "message_id")
    chosen = rooted.join(parents, ["tree_id", "message_id"], "left_anti").withColumn(
        "branch", F.row_number().over(rank)).where(F.col("branch") <= branches).select("tree_id", "branch", "message_id")
    for level in reversed(levels):
        chosen = chosen.union(chosen.join(level, ["tree_id", "message_id"]).select("tree_id", "branch", "above"))
        chosen = keep_result(chosen)
    return chosen.join(rooted.select("tree_id", "message_id", F.col("depth").alias("position")), ["tree_id", "message_id"])


def format_branches(messages: DataFrame, branches: int = 1, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One formatted conversation for each chosen branch, with the spans the loss covers.

    Takes the columns of `best_branches` plus role and text (null: empty); others are ignored, as are
    rows without tree_id. Returns tree_id, branch, formatted, and loss_spans: start (from 1) and
    length, in code points, of each text by a role in `learn`. Control characters inside texts are
    escaped; `unescape` restores them.
    """
    messages = messages.where("tree_id is not null")
    path = best_branches(messages.select("tree_id", "message_id", "parent_id", "score"), branches)
    turn = path.join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"]).select(
        "tree_id", "branch", "position", F.col("role").isin(*learn).alias("learn"),
        F.concat(F.lit(START), escape(F.coalesce("role", F.lit("")), ROLE_ESCAPES), F.lit("\n")).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"))
    order = Window.partitionBy("tree_id", "branch").orderBy("position")
    whole = F.length("head") + F.length("body") + len(END)
    turn = turn.withColumn("start", F.sum(whole).over(order) - whole + F.length("head") + 1)
    span = F.when(F.col("learn"), F.struct("start", F.length("body").cast("long").alias("length")))
    pieces = F.sort_array(F.collect_list(F.struct("position", F.concat("head", "body", F.lit(END)).alias("piece"))))
    return turn.groupBy("tree_id", "branch").agg(
        F.array_join(pieces.getField("piece"), "").alias("formatted"), F.sort_array(F.collect_list(span)).alias("loss_spans"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation (conv_id, turn, role, text) and digest what reads back from the result.

    Each turn replies to the one before it; equal turn numbers follow by role and text. Returns
    conv_id, n_turns, turns_sha256 (role and text of every turn), loss_chars and loss_sha256 (the
    texts the loss covers, in order) and formatted_chars.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = conversations.select(F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("message_id"), "role", "text")
    messages = messages.withColumns({"parent_id": F.when(F.col("message_id") > 1, F.col("message_id") - 1), "score": F.lit(0.0)})
    formatted = format_branches(messages)

    pieces = F.split("formatted", END.replace("|", r"\|"), -1)
    turns = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda x: F.concat(
        unescape(F.substring(F.substring_index(x, "\n", 1), len(START) + 1, F.length(x))), F.lit("\n"),
        unescape(F.substring(x, F.instr(x, "\n") + 1, F.length(x))), F.lit("\n")))
    learnt = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring("formatted", s["start"].cast("int"), s["length"].cast("int")))), "")
    return formatted.select(F.col("tree_id").alias("conv_id"), turns.alias("turns"), learnt.alias("learnt"), F.length("formatted").alias("chars")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"))
