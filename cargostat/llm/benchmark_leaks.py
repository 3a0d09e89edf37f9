"""Benchmark decontamination: every passage of every document queries a BM25 index of the test items."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargostat.llm.frames import keep_result, read
from cargostat.llm.words import PUNCTUATION, WordHasher, shingles

K1, B = 1.2, 0.75
#: Share of the score an item gives itself that a passage must reach to be looked at.
LEAST_SCORE = 0.5
#: Share of question and of answer that must stand in the passage: of five-word shingles, or of words in their order.
LEAST_OVERLAP = 0.75
SHINGLE = 5
ITEMS_A_BLOCK = 8
#: Items one index holds; more items take several passes over the documents.
ITEMS_AN_INDEX = 20_000


def question_and_answer(text: str) -> tuple[str, str]:
    """The last sentence or line answers what stands before it; a single sentence is cut at three quarters."""
    parts = re.split(r"(?<=[.!?\n])\s*(?=\S)", text.strip())
    if len(parts) > 1:
        return " ".join(parts[:-1]), parts[-1]
    words = text.split()
    cut = -(-len(words) * 3 // 4)
    return " ".join(words[:cut]), " ".join(words[cut:])


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions of all postings of several lists, one list after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _words_in_order(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of the part left after the fewest changed, missing or added words that turn it into a stretch of the passage."""
    at = np.arange(len(passage) + 1)
    edits = np.zeros(len(passage) + 1, np.int64)
    for word in part:
        changed = np.append(edits[0] + 1, np.minimum(edits[:-1] + (passage != word), edits[1:] + 1))
        edits = np.minimum.accumulate(changed - at) + at
    return 1 - edits.min() / len(part)


def _overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """One changed word breaks five shingles, most of a short part, so words in order count where shingles fail."""
    n = min(SHINGLE, len(part))
    share = float(np.isin(shingles(part, n), shingles(passage, n)).mean()) if n else 1.0
    if share < LEAST_OVERLAP <= np.isin(part, passage).mean():
        share = max(share, float(_words_in_order(part, passage)))
    return share


class Statistics(NamedTuple):
    """Of all items with words, also those of other indexes: number, mean and greatest length, and how many hold each term."""

    items: int
    usual: float
    longest: int
    terms: np.ndarray
    holding: np.ndarray


class ItemIndex:
    """Scores are shares of the item's score with itself, so one threshold serves all items.

    An item's commonest words, as long as they add up to less than half the threshold, are not
    indexed: no passage can reach the threshold by them alone. The others lie in lists with the highest
    share of each block of items, which bounds a passage's score for a block before any item is scored.
    """

    def __init__(self, items: Sequence[tuple[int, str]], known: Statistics):
        self.hasher = WordHasher(PUNCTUATION)
        texts = [t or "" for _, t in items]
        words = self._words(texts)
        self.ids = [i for (i, _), w in zip(items, words, strict=True) if len(w)]
        parts = [question_and_answer(t) for t, w in zip(texts, words, strict=True) if len(w)]
        self.questions, self.answers = self._words([q for q, _ in parts]), self._words([a for _, a in parts])
        words = [w for w in words if len(w)]
        self.longest = known.longest
        counted = [np.unique(w, return_counts=True) for w in words]
        terms, idf = known.terms, np.log1p((known.items - known.holding + 0.5) / (known.holding + 0.5))
        self.terms, self.shares, self.rest, rows = [], [], np.zeros(len(words)), []
        for i, ((t, tf), w) in enumerate(zip(counted, words, strict=True)):
            score = idf[np.searchsorted(terms, t)] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(w) / known.usual))
            share = score / score.sum()
            self.terms.append(t)
            self.shares.append(share)
            order = np.argsort(idf[np.searchsorted(terms, t)], kind="stable")
            common = order[np.cumsum(share[order]) < LEAST_SCORE / 2]
            self.rest[i] = share[common].sum()
            kept = np.delete(np.arange(len(t)), common)
            rows.append(pd.DataFrame({"term": t[kept], "block": i // ITEMS_A_BLOCK, "share": share[kept]}))
        lists = pd.concat(rows or [pd.DataFrame({"term": np.zeros(0, np.uint64), "block": 0, "share": 0.0})]).groupby(
            ["term", "block"], as_index=False)["share"].max()
        self.vocabulary, self.first, self.size = np.unique(lists["term"].to_numpy(np.uint64), return_index=True, return_counts=True)
        self.block, self.most = lists["block"].to_numpy(np.int64), lists["share"].to_numpy()
        self.blocks = len(words) // ITEMS_A_BLOCK + 1
        self.block_rest = np.array([self.rest[b * ITEMS_A_BLOCK:(b + 1) * ITEMS_A_BLOCK].max(initial=0) for b in range(self.blocks)])

    def _words(self, texts: list[str]) -> list[np.ndarray]:
        return [w[a:b] for _, w, s in self.hasher(texts) for a, b in zip(s[:-1], s[1:], strict=True)]

    def _candidates(self, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(document, first word, block) of every passage that may reach the threshold for an item of the block.

        A passage is twice as long as the longest item and begins that length after the last one, so
        every run as long as an item lies whole in some passage.
        """
        if not len(self.vocabulary):
            return
        term = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        at = np.flatnonzero(self.vocabulary[term] == words)
        doc = np.searchsorted(starts, at, side="right") - 1
        cells = (starts[1:] - starts[:-1]) // self.longest + 1
        base = np.cumsum(cells) - cells
        cell = base[doc] + (at - starts[doc]) // self.longest
        later = cell > base[doc]
        passage, term = np.concatenate([cell, cell[later] - 1]), np.concatenate([term[at], term[at][later]])
        passage, term = np.divmod(np.unique(passage * len(self.vocabulary) + term), len(self.vocabulary))
        lists = _spread(self.first[term], self.size[term])
        pair, which = np.unique(np.repeat(passage, self.size[term]) * self.blocks + self.block[lists], return_inverse=True)
        bound = np.bincount(which, self.most[lists], len(pair)) + self.block_rest[pair % self.blocks]
        for p in pair[bound >= LEAST_SCORE - 1e-9]:
            d = np.searchsorted(base, p // self.blocks, side="right") - 1
            yield int(d), int(starts[d] + (p // self.blocks - base[d]) * self.longest), int(p % self.blocks)

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, float, float, float]]:
        """Position of the text, item id, score share, question and answer overlap of each leak found."""
        for first, words, starts in self.hasher(texts):
            for doc, at, block in self._candidates(words, starts):
                passage = words[at:min(at + 2 * self.longest, starts[doc + 1])]
                for i in range(block * ITEMS_A_BLOCK, min((block + 1) * ITEMS_A_BLOCK, len(self.ids))):
                    score = self.shares[i][np.isin(self.terms[i], passage)].sum()
                    if score < LEAST_SCORE:
                        continue
                    overlap = [_overlap(part[i], passage) for part in (self.questions, self.answers)]
                    if min(overlap) >= LEAST_OVERLAP:
                        yield first + doc, self.ids[i], float(score), *overlap

def _item_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = WordHasher(PUNCTUATION)
    for batch in batches:
        words = [w[a:b] for _, w, s in hasher(batch["text"].tolist()) for a, b in zip(s[:-1], s[1:], strict=True)]
        yield pd.DataFrame({"part": batch["part"], "length": [len(w) for w in words], "terms": [np.unique(w).view(np.int64) for w in words]})


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Test items (item_id, text) whose question and answer both stand in a document (doc_id, text).

    Returns doc_id, item_id, score, question_overlap and answer_overlap, one row for each pair, with
    its best passage. Letter case and punctuation don't count. Items and documents without words match
    nothing; other columns are ignored; a null doc_id is reported as such.
    """
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    passes = items.count() // ITEMS_AN_INDEX + 1
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)))
    words = keep_result(items.select("part", "text").mapInPandas(_item_terms, "part long, length long, terms array<long>"))
    count, usual, longest = words.where("length > 0").agg(F.count("*"), F.avg("length"), F.max("length")).first()
    terms = words.select("part", F.explode("terms").alias("term"))
    holding = keep_result(terms.groupBy("term").agg(F.count("*").alias("holding"), F.collect_set("part").alias("parts")))
    found = []
    for i in range(passes):
        held = items.where(F.col("part") == i).orderBy("item_id", "text").select("item_id", "text").collect()
        own = holding.where(F.array_contains("parts", F.lit(i).cast("long"))).select("term", "holding").toPandas()
        own = own.assign(term=own["term"].to_numpy(np.int64).view(np.uint64)).sort_values("term")
        index = ItemIndex([tuple(r) for r in held], Statistics(
            count, usual or 1.0, longest or 1, own["term"].to_numpy(np.uint64), own["holding"].to_numpy(np.int64)))

        def search(batches: Iterator[pd.DataFrame], index: ItemIndex = index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                hits = list(index.search(batch["text"].tolist()))
                yield pd.DataFrame([(batch["doc_id"].iloc[d], *rest) for d, *rest in hits],
                                   columns=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        found.append(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
            search, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"))
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(
        *[F.max(c).alias(c) for c in ("score", "question_overlap", "answer_overlap")])


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Leaks of the benchmark table in all documents."""
    return benchmark_leaks(read(spark, folder, "documents", "doc_id", "text"), read(spark, folder, "benchmark", "item_id", "text"))
