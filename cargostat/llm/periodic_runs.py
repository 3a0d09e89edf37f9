"""Periodic runs: stretches of words that repeat with one period at least four times, as stuck generators and copied menus do.

Two suffix trees, of a document's words and of their reversal, tell in constant time how far two places
agree to the right and to the left. Each run holds a Lyndon word of its period, so the longest Lyndon words
of all places, under an order of words and under its reverse, are the only candidates to extend.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has so many repetitions of its period, and so many words.
REPEATS, WORDS = 4, 6

RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def suffix_tree(letters: list[int]) -> tuple[list[dict | None], list[int], list[int]]:
    """Ukkonen's tree of whole numbers whose last one is unique: children by letter (None: a leaf), edge starts and ends."""
    n = len(letters)
    kids, starts, ends, links = [{}], [0], [0], [0]
    node = edge = length = pending = 0
    for i, letter in enumerate(letters):
        pending += 1
        unlinked = 0
        while pending:
            if not length:
                edge = i
            child = kids[node].get(letters[edge])
            if child is None:
                kids[node][letters[edge]] = len(kids)
                if unlinked:
                    links[unlinked] = node
                    unlinked = 0
            else:
                start = starts[child]
                span = ends[child] - start
                if length >= span:
                    node, edge, length = child, edge + span, length - span
                    continue
                if letters[start + length] == letter:
                    length += 1
                    if unlinked:
                        links[unlinked] = node
                    break
                inner = len(kids)
                kids[node][letters[edge]] = inner
                kids.append({letters[start + length]: child, letter: inner + 1})
                starts.append(start)
                ends.append(start + length)
                links.append(0)
                starts[child] = start + length
                if unlinked:
                    links[unlinked] = inner
                unlinked = inner
            kids.append(None)
            starts.append(i)
            ends.append(n)
            links.append(0)
            pending -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = i - pending + 1
    return kids, starts, ends


class CommonPrefixes:
    """Length of the longest common prefix of any two suffixes: the depth of their leaves' lowest common ancestor.

    The tour of the tree is kept at its leaves: between two neighbours it turns at their common
    ancestor, and the least depth between any two leaves is looked up in a table of powers of two.
    """

    def __init__(self, letters: np.ndarray):
        n = len(letters) + 1
        kids, starts, ends = suffix_tree([*letters.tolist(), -1])
        leaves, turns, turn = [], [], 0
        stack = [(0, 0)]
        while stack:
            node, depth = stack.pop()
            turn = min(turn, depth)
            below = kids[node]
            if below is None:
                leaves.append(starts[node] - depth)
                turns.append(turn)
                turn = n
            else:
                depth += ends[node] - starts[node]
                stack.extend([(below[letter], depth) for letter in sorted(below, reverse=True)])
        self.rank = np.empty(n, np.int64)
        self.rank[leaves] = np.arange(n)
        self.least = [np.array(turns, np.int32)]
        while 2 << len(self.least) - 1 <= n:
            held, step = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(held[:-step], held[step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For two arrays of different places."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return out


def lyndon_lengths(rank: list[int]) -> list[int]:
    """Length of the longest Lyndon word at each place: the way to the next smaller suffix."""
    n = len(rank)
    out, later = [0] * n, []
    for i in range(n - 1, -1, -1):
        mine = rank[i]
        while later and rank[later[-1]] > mine:
            later.pop()
        out[i] = (later[-1] if later else n) - i
        later.append(i)
    return out


def runs_of(letters: np.ndarray, repeats: int = REPEATS, words: int = WORDS) -> np.ndarray:
    """start, length and period of every run, by start and then period."""
    n = len(letters)
    forward, backward = CommonPrefixes(letters), CommonPrefixes(letters[::-1])
    found = []
    for rank in (forward.rank, -forward.rank):
        period = np.array(lyndon_lengths(rank.tolist()))[:n]
        start = np.flatnonzero((period * repeats <= n) & (period + np.arange(n) <= n))
        period = period[start]
        right = forward(start, start + period)
        #: The place before `start` is number n - start of the reversal.
        left = backward(n - start, n - start - period)
        length = left + period + right
        long = length >= np.maximum(words, repeats * period)
        found.append(np.stack([start - left, length, period], axis=1)[long])
    found = np.unique(np.concatenate(found), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def repetitive_places(ids: np.ndarray, repeats: int = REPEATS, words: int = WORDS) -> np.ndarray:
    """Places that a run can reach. Each word of a run stands in it `repeats` times, so rarer words part a text
    into stretches, in which again only words with as many occurrences count, until nothing changes."""
    at = np.flatnonzero(np.bincount(ids)[ids] >= repeats)
    while len(at):
        stretch = np.cumsum(np.diff(at, prepend=at[0]) > 1)
        _, word, count = np.unique(stretch * (ids.max() + 1) + ids[at], return_inverse=True, return_counts=True)
        stays = (count[word] >= repeats) & (np.bincount(stretch)[stretch] >= words)
        if stays.all():
            break
        at = at[stays]
    return at


def document_runs(words: list[bytes], repeats: int = REPEATS, least: int = WORDS) -> np.ndarray:
    """Runs of a text's words; only stretches that can hold any are put into the trees, parted by unique letters."""
    if len(words) < least:
        return np.zeros((0, 3), np.int64)
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    at = repetitive_places(ids, repeats, least)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    gaps = np.flatnonzero(np.diff(at) > 1) + 1
    letters = np.insert(ids[at], gaps, len(numbers) + np.arange(len(gaps)))
    places = np.insert(at, gaps, -1)
    runs = runs_of(letters, repeats, least)
    runs[:, 0] = places[runs[:, 0]]
    return runs


def _find(repeats: int, least: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts, found, texts = [], [], []
            for text in batch["text"]:
                words = (text or "").encode("utf-8", "replace").split()
                runs = document_runs(words, repeats, least)
                counts.append(len(words))
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()])
                if len(runs):
                    stays = np.ones(len(words), bool)
                    for start, length, period in runs:
                        stays[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(stays)]
                texts.append(b" ".join(words).decode())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": counts, "runs": found, "collapsed": texts})
    return find


def periodic_runs(docs: DataFrame, repeats: int = REPEATS, words: int = WORDS) -> DataFrame:
    """All periodic runs of each text, and the text with only the first period of each.

    Takes doc_id and text and ignores other columns. Words stand between ASCII white space and match
    exactly. A run has a smallest period, is as long as it can be with it, repeats it at least `repeats`
    times and has at least `words` words. Returns doc_id, n_words, runs (start counted in words from 0,
    length and period; by start, then period) and collapsed (the words left, joined by blanks). A null
    text counts as empty: no runs, nothing left. Rows are independent, so repeated ones give equal results.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(_find(repeats, words), RUNS)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one repeated most often, and checksums of all runs and of the text left.

    Of equally often repeated runs the first counts, then the one with the smaller period.
    """
    best = F.aggregate("runs", F.col("runs")[0], lambda held, x: F.when(
        x["length"] * held["period"] > held["length"] * x["period"], x).otherwise(held))
    listed = F.array_join(F.transform("runs", lambda x: F.concat_ws(",", x["start"], x["length"], x["period"])), "\n")
    return periodic_runs(docs).withColumn("best", F.when(F.size("runs") > 0, best)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
