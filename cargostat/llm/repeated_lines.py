"""Line dedup: runs of lines that stand earlier in the corpus are found by their hashes, and the later runs go."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargostat.llm.frames import keep_result, read

#: A repeated run goes when it has so many lines or so many words.
RUN, WORDS = 3, 10
#: A repeated line that stands in so many documents goes however short it is.
DOCUMENTS = 10

#: Scripts written without blanks, each of whose letters counts as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = rf"[{UNSPACED}]|[^\s{UNSPACED}]+"


def word_count(line: Column) -> Column:
    """Words of a trimmed line. Single blanks are counted where nothing else parts its words, as that is far cheaper."""
    odd = F.contains(line, F.lit("  "))
    for blank in "\t\x0b\f\r":
        odd = odd | F.contains(line, F.lit(blank))
    spaced = (F.octet_length(line) == F.length(line)) | ~line.rlike(f"[{UNSPACED}]")
    blanks = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
    return F.when(~odd & spaced, blanks + 1).otherwise(F.regexp_count(line, F.lit(WORD)))


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines that stand more than once, in order, for each document; `at` counts its lines without the blank ones."""
    lines = F.filter(F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("line"), F.trim(line).alias("text"))), lambda x: x["text"] != "")
    lines = docs.select("doc_id", "copy", lines.alias("lines")).select("doc_id", "copy", F.size("lines").alias("size"), F.posexplode("lines").alias("at", "x")).select(
        "doc_id", "copy", "size", "at", "x.line", F.xxhash64("x.text").alias("hash"), word_count(F.col("x.text")).alias("words"))
    # Kept first: a join on the key of an aggregation in the same plan can't split a very common line among tasks.
    repeated = keep_result(lines.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"))
    return lines.join(repeated, "hash").groupBy("doc_id", "copy", "size").agg(
        F.sort_array(F.collect_set(F.struct("at", "line", "hash", "words"))).alias("lines"))


def _runs(lines: DataFrame, run: int, words: int) -> DataFrame:
    """Every run of up to `run` neighbouring lines, and whether it is long enough to go if it repeats."""
    def long_enough(x: Column) -> Column:
        return (F.size(x) == run) | (F.size(x) == F.col("size")) | (F.aggregate(x["words"], F.lit(0), lambda a, b: a + b) >= words)

    def of_length(n: int) -> Column:
        return F.filter(F.transform("lines", lambda _, i: F.slice("lines", i + 1, n)),
                        lambda x: (F.size(x) == n) & (F.element_at(x, -1)["at"] - x[0]["at"] == n - 1))

    runs = F.flatten(F.array(*[of_length(n) for n in range(1, run + 1)]))
    return lines.select("doc_id", "copy", F.inline(F.transform(runs, lambda x: F.struct(
        F.xxhash64(x["hash"]).alias("run"), x["line"].alias("covers"), long_enough(x).alias("long")))))


def repeated_runs(docs: DataFrame, run: int = RUN, words: int = WORDS, documents: int = DOCUMENTS) -> DataFrame:
    """Lines of each document that belong to a run standing earlier in the corpus: doc_id, copy, lines (from 0).

    Earlier means a smaller doc_id, then a smaller place in the text. A longer run repeats exactly when
    all runs of `run` lines in it do, so these and the shorter ones cover it from its first line to its last.
    """
    place = F.struct("doc_id", "copy", F.element_at("covers", 1).alias("line"))
    runs = keep_result(_runs(_repeated_lines(docs), run, words).select("run", place.alias("place"), "covers", "long"))
    first = keep_result(runs.groupBy("run").agg(
        F.min("place").alias("first"), F.count("*").alias("n"), F.count_distinct(F.struct("place.doc_id", "place.copy")).alias("documents"),
    ).where("n > 1").select("run", "first", "documents"))
    common = (F.size("covers") == 1) & (F.col("documents") >= documents)
    return runs.join(first, "run").where((F.col("place") > F.col("first")) & (F.col("long") | common)).groupBy("place.doc_id", "place.copy").agg(
        F.array_distinct(F.flatten(F.collect_list("covers"))).alias("lines"))


def drop_repeated_lines(docs: DataFrame, run: int = RUN, words: int = WORDS, documents: int = DOCUMENTS) -> DataFrame:
    """Delete every run of lines that repeats an earlier one and has `run` lines or `words` words or is the whole text.

    A single line also goes, however short, when it stands in `documents` documents. The first of all equal
    lines always stays.

    Takes doc_id and text and ignores other columns. Returns doc_id, text without the repeated lines,
    n_lines and removed (numbers of the deleted lines, from 0). Lines are compared without outer
    blanks; blank lines neither match nor interrupt a run. A null text stays null, with no lines.
    Rows that repeat a doc_id and text are one document, whose copies get the same result.
    """
    docs = docs.select("doc_id", F.col("text").cast("string")).withColumn("copy", F.xxhash64("text"))
    found = repeated_runs(docs, run, words, documents).select(F.col("doc_id").alias("of"), F.col("copy").alias("same"), "lines")
    lines = F.split("text", "\n")
    removed = F.sort_array(F.coalesce("lines", F.array().cast("array<int>")))
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("copy") == F.col("same")), "left").withColumn(
        "removed", removed).select("doc_id", F.when(F.size("removed") == 0, F.col("text")).otherwise(F.array_join(
            F.filter(lines, lambda line, i: ~F.array_contains("removed", i)), "\n")).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), "removed")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the runs of lines that an earlier document or passage holds."""
    return drop_repeated_lines(read(spark, folder, "documents", "doc_id", "text"))
