"""Collocations: phrases of up to five words that stand together far more often than their parts would by chance.

Every phrase is counted by a Rabin-Karp fingerprint, which differences of one prefix polynomial give for
all places at once. A phrase is no more frequent than any shorter one in it, so a first pass counts words,
a second pairs of frequent words, and so on; the last locates only phrases made of these. Text appears
only when frequent phrases are read at the place that their fingerprint points to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargostat.llm.frames import keep_result, read
from cargostat.llm.words import WordHasher, mix

LONGEST = 5
#: Lengths that have a pass of their own.
COUNTED = 4
LEAST = 100
TOP = 2000
#: Fingerprints are looked up in a bit map of this many bits (16 MB). Where it errs, it lets a rare phrase be counted.
MAP_BITS = 27
#: These passes ship only the upper bits of fingerprints; phrases that share them are counted together, never missed.
COARSE = np.uint64(24)
#: Places whose fingerprints one task holds before it adds them up, and texts that it takes up at once.
HELD = 1 << 20
TEXTS = 500

#: Punctuation and line ends part a text into pieces; each becomes a word of its own that no phrase holds.
_PIECES = bytes(ord(".") if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))
_BASES = np.array([0x2545F4914F6CDD1D, 0x9E6C63D0876A9A47], np.uint64)
_INVERSES = np.array([pow(int(b), -1, 1 << 64) for b in _BASES], np.uint64)


def spread(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace").translate(_PIECES).replace(b".", b" . ") + b" ."


class Phrases:
    """Fingerprints of all phrases in a chunk of texts; `codes` tells their languages apart."""

    hasher = WordHasher()
    end = next(hasher(["."]))[1][0]

    def __init__(self, words: np.ndarray, starts: np.ndarray, codes: np.ndarray):
        n = len(words)
        sizes = np.diff(starts)
        self.text = np.repeat(np.arange(len(sizes)), sizes)
        self.first = starts[:-1]
        self.code = mix(codes.view(np.uint64))[self.text]
        ends = np.flatnonzero(words == self.end)
        #: Words from each place to the end of its piece.
        self.room = ends[np.searchsorted(ends, np.arange(n))] - np.arange(n)
        self.down, self.sums = [], []
        for base, inverse in zip(_BASES, _INVERSES, strict=True):
            up = np.full(n, base, np.uint64)
            down = np.full(n, inverse, np.uint64)
            up[:1] = down[:1] = 1
            self.down.append(np.cumprod(down))
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(up))]))

    def prints(self, at: np.ndarray, length: int, which: int = 0) -> np.ndarray:
        """Fingerprints of the phrases of `length` words at some places; `which`: the one to count by, or the one to check by."""
        sums = self.sums[which]
        return mix((sums[at + length] - sums[at]) * self.down[which][at] + self.code[at] + np.uint64(length))

    def of_length(self, length: int, among: np.ndarray | None = None) -> np.ndarray:
        """Places of all phrases of a length; with `among`: of those made of shorter ones that begin at these places."""
        if among is None:
            return np.flatnonzero(self.room >= length)
        follows = np.zeros(len(self.room) + 1, bool)
        follows[among] = True
        return among[follows[among + 1] & (self.room[among] >= length)]


def _chunks(batch: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, Phrases]]:
    for begin in range(0, len(batch), TEXTS):
        part = batch.iloc[begin:begin + TEXTS]
        for first, words, starts in Phrases.hasher([spread(text).decode() for text in part["text"]]):
            rows = part.iloc[first:first + len(starts) - 1]
            yield rows, Phrases(words, starts, rows["code"].to_numpy())


class BitMap:
    """Which fingerprints are in a set; others may seem to be."""

    def __init__(self, prints: DataFrame):
        place = F.col("print").bitwiseAND((1 << MAP_BITS) - 1) + 1
        parts = prints.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit")).groupBy(
            "part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
        held = np.zeros((1 << MAP_BITS) // 8, np.uint8)
        for r in parts:
            bits = np.frombuffer(r.bits, np.uint8)
            held[(r.part - 1) * len(bits):r.part * len(bits)] = bits
        self.held = prints.sparkSession.sparkContext.broadcast(held)

    def __call__(self, prints: np.ndarray) -> np.ndarray:
        place = (prints & np.uint64((1 << MAP_BITS) - 1)).astype(np.int64)
        return (self.held.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _slices(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The same rows in parts that take little memory on their way out of a task."""
    for begin in range(0, len(rows), HELD // 8):
        yield rows.iloc[begin:begin + HELD // 8]


def _candidates(phrases: Phrases, known: list[BitMap], longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Places of the phrases of each length in which all shorter ones are known as frequent, as far as these were counted."""
    at = None
    for length in range(1, longest + 1):
        at = phrases.of_length(length, at)
        if length <= len(known):
            at = at[known[length - 1](phrases.prints(at, length) >> COARSE)]
        yield length, at


def _counter(known: list[BitMap]):
    """Counts of the phrases one word longer than those already known."""
    length = len(known) + 1

    def add_up(prints: list[np.ndarray], codes: list[np.ndarray]) -> pd.DataFrame:
        found, at, counts = np.unique(np.concatenate(prints), return_index=True, return_counts=True)
        return pd.DataFrame({"print": (found >> COARSE).view(np.int64), "code": np.concatenate(codes)[at], "n": counts})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prints, codes, held = [], [], 0
        for batch in batches:
            for rows, phrases in _chunks(batch):
                *_, (_, at) = _candidates(phrases, known, length)
                prints.append(phrases.prints(at, length))
                codes.append(rows["code"].to_numpy()[phrases.text[at]])
                held += len(at)
                if held >= HELD:
                    yield from _slices(add_up(prints, codes))
                    prints, codes, held = [], [], 0
        if held:
            yield from _slices(add_up(prints, codes))
    return run


LOCATED = "print long, length int, n long, low long, high long, doc long, at int"


def _locator(known: list[BitMap], longest: int, bits: int):
    """Counts of phrases with one place of each, and the range of their second fingerprints."""
    def add_up(parts: list[tuple]) -> tuple:
        prints, length, n, low, high, doc, at = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(prints, kind="stable")
        prints = prints[order]
        first = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
        one = order[first]
        return (prints[first], length[one], np.add.reduceat(n[order], first), np.minimum.reduceat(low[order], first),
                np.maximum.reduceat(high[order], first), doc[one], at[one])

    def rows_of(parts: list[tuple]) -> pd.DataFrame:
        prints, *others = add_up(parts)
        return pd.DataFrame(dict(zip(("print", "length", "n", "low", "high", "doc", "at"), (prints.view(np.int64), *others), strict=True)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, new = [], 0
        for batch in batches:
            for rows, phrases in _chunks(batch):
                docs = rows["doc"].to_numpy()
                for length, at in _candidates(phrases, known, longest):
                    text = phrases.text[at]
                    check = phrases.prints(at, length, 1).view(np.int64)
                    parts.append((phrases.prints(at, length) >> np.uint64(64 - bits), np.full(len(at), length, np.int32), np.ones(len(at), np.int32),
                                  check, check, docs[text], (at - phrases.first[text]).astype(np.int32)))
                    new += len(at)
                # A place takes six times the memory that it takes while phrases are only counted.
                if new >= HELD // 4:
                    parts, new = [add_up(parts)], 0
                    if len(parts[0][0]) >= HELD // 2:
                        yield from _slices(rows_of(parts))
                        parts = []
        if any(len(prints) for prints, *_ in parts):
            yield from _slices(rows_of(parts))
    return run


def _chosen(docs: BitMap):
    """Only the texts in a set."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[docs(batch["doc"].to_numpy().view(np.uint64))]
    return run


SPELT = "lang string, code long, phrase string, length int, n long"


def _spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words of the phrases that begin at given places of a text."""
    for batch in batches:
        out = []
        for lang, code, text, wanted in zip(batch["lang"], batch["code"], batch["text"], batch["wanted"], strict=True):
            words = spread(text).lower().split()
            out += [(lang, code, b" ".join(words[w["at"]:w["at"] + w["length"]]).decode(), w["length"], w["n"]) for w in wanted]
        yield pd.DataFrame(out, columns=["lang", "code", "phrase", "length", "n"])


def _recounter(mixed: BitMap, known: list[BitMap], longest: int, bits: int):
    """Text of every phrase whose fingerprint may be a shared one."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, phrases in _chunks(batch):
                spelt = [spread(text).lower().split() for text in rows["text"]]
                out = []
                for length, at in _candidates(phrases, known, longest):
                    prints = phrases.prints(at, length) >> np.uint64(64 - bits)
                    shared = mixed(prints)
                    for i, found in zip(at[shared].tolist(), prints[shared].view(np.int64).tolist(), strict=True):
                        text = phrases.text[i]
                        begin = i - phrases.first[text]
                        out.append((found, rows["lang"].iat[text], rows["code"].iat[text], b" ".join(spelt[text][begin:begin + length]).decode(), length))
                yield pd.DataFrame(out, columns=["print", "lang", "code", "phrase", "length"])
    return run


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """Phrases with at least `least` occurrences (lang, code, phrase, length, n), and the words of each language (code, n).

    Different phrases that share a fingerprint differ in a second one; such phrases, if there are any,
    are counted again by their text. `bits` shortens the fingerprints.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    docs = docs.select(F.xxhash64("doc_id", "text", "lang").alias("doc"), F.xxhash64(lang).alias("code"), lang.alias("lang"), F.col("text").cast("string"))
    texts = docs.select("code", "text")
    counted = "print long, code long, n long"
    known: list[BitMap] = []
    for length in range(1, min(COUNTED, longest) + 1):
        counts = texts.mapInPandas(_counter(list(known)), counted).groupBy("print", *(["code"] if length == 1 else [])).agg(F.sum("n").alias("n"))
        if length == 1:
            counts = keep_result(counts)
            totals = counts.groupBy("code").agg(F.sum("n").alias("n"))
        known.append(BitMap(counts.where(F.col("n") >= least)))
    # Every task reports each frequent phrase that it holds, so one task per core reports far fewer rows than one per part of a file.
    cores = docs.sparkSession.sparkContext.defaultParallelism
    found = docs.select("doc", "code", "text").coalesce(cores).mapInPandas(_locator(known, longest, bits), LOCATED).groupBy("print").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.min(F.struct("doc", "at", "length")).alias("r"))
    found = keep_result(found.where(F.col("n") >= least))
    places = found.where("low = high").groupBy("r.doc").agg(F.collect_list(F.struct("r.at", "r.length", "n")).alias("wanted"))
    # Each phrase is read in the first text that holds it by the order of their hashes, so few texts are needed and shuffled.
    read_in = docs.mapInPandas(_chosen(BitMap(places.select(F.col("doc").alias("print")))), docs.schema)
    spelt = read_in.join(places, "doc").select("lang", "code", "text", "wanted").mapInPandas(_spell, SPELT).distinct()
    shared = found.where("low <> high").select("print")
    if not shared.isEmpty():
        again = docs.select("lang", "code", "text").mapInPandas(
            _recounter(BitMap(shared), known, longest, bits), "print long, lang string, code long, phrase string, length int")
        spelt = spelt.union(again.join(shared, "print", "left_semi").groupBy("lang", "code", "phrase", "length").agg(
            F.count("*").alias("n")).where(F.col("n") >= least).select("lang", "code", "phrase", "length", "n"))
    return keep_result(spelt), totals


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP, bits: int = 64) -> DataFrame:
    """The `top` phrases of each language whose parts stand together most often against chance.

    Takes doc_id, text and lang and ignores other columns; a null text is empty, a null lang is `und`. A-Z
    count as a-z. A phrase of a occurrences, cut into parts of l and r, scores floor(1000 a n / (l r)), n
    being the language's words; the cut with the lowest score counts (then the first). Left out is a
    phrase that never stands outside one longer frequent phrase. Returns lang, rank, phrase, a, l, r, n and
    score, ties by more occurrences, then by phrase. Repeated rows count as often as they occur.
    """
    found, totals = frequent_phrases(docs, least, longest, bits)
    words = F.split("phrase", " ")

    def part(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    candidates = found.where("length > 1").withColumn("words", words).withColumnRenamed("n", "a")
    cuts = candidates.select("code", "lang", "phrase", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")).select(
        "code", "lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("length") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("code", F.col("phrase").alias(side), F.col("n").alias(count)), ["code", side])
    exact = {c: f"cast({c} as decimal(19, 0))" for c in ("a", "n", "l", "r")}
    score = F.expr(f"(cast(1000 * {exact['a']} as decimal(22, 0)) * {exact['n']}) div ({exact['l']} * {exact['r']})")
    scored = cuts.join(totals, "code").groupBy("code", "lang", "phrase", "a", "n").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("s"))
    # Whatever longer phrase covers all occurrences, one with a single word more does so too.
    covered = candidates.where("length > 2").select("code", "a", F.explode(F.array(
        part(1, F.col("length") - 1), part(2, F.col("length") - 1))).alias("phrase")).groupBy("code", "phrase").agg(F.max("a").alias("most"))
    free = scored.join(covered, ["code", "phrase"], "left").where("most is null or most < a")
    order = Window.partitionBy("lang").orderBy(F.desc("s.score"), F.desc("a"), "phrase")
    return free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "s.l", "s.r", "n", "s.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of all documents, by language."""
    return collocations(read(spark, folder, "documents", "doc_id", "text", "lang"))
