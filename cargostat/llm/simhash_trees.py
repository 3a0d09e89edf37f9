"""SimHash near duplicates: fingerprints of few differing bits, found with vantage-point trees.

Of five blocks of a fingerprint, two that differ in three bits have two in common. Measured on these two
alone, both lie at the same distances from any vantage points, so a tree that branches by exact distance
deals them into one shard without any overlap, once for each pair of blocks. Within a shard, trees over
whole fingerprints split by a radius, and look up those just beyond it on either side.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargostat.llm.frames import components, keep_result, read

WORDS = 3
SEED = 42
BITS = 3
#: Vantage points that deal fingerprints into shards; each adds about three bits to a shard's number.
POINTS = np.random.default_rng(13).integers(0, 1 << 63, 8, np.uint64) * np.uint64(2) + np.uint64(1)
#: Fingerprints that one task compares at a time; a shard with more is compared in parts.
GROUP = 1 << 17
#: Below this size, all fingerprints of a branch are compared at once.
LEAF = 256

_rng = np.random.default_rng(11)


def fingerprint(text: str | None, words: int = WORDS) -> bytes:
    """Eight bytes whose bits are set where more than half of the shingles' hashes have them set."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return bytes(8)
    runs = zip(*[found[k:] for k in range(min(words, len(found)))])
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(run, SEED) for run in map(b" ".join, runs)]), np.uint8).reshape(-1, 8)
    held = np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * held > len(hashes)).tobytes()


def _fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = np.frombuffer(b"".join([fingerprint(text) for text in batch["text"]]), ">i8").astype(np.int64)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "print": prints})


def distances(prints: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ point)


def split(prints: np.ndarray, point: np.uint64, radius: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Members of the inner branch, with the outer ones that may have a partner there, and of the outer branch."""
    away = distances(prints, point)
    return np.flatnonzero(away <= radius + bits), np.flatnonzero(away > radius)


def linked_pairs(prints: np.ndarray, bits: int = BITS) -> list[tuple[int, np.ndarray]]:
    """Links (place, places) that join all fingerprints of at most `bits` differing bits, directly or through others.

    No fingerprint is reached twice within a branch, so thousands of neighbours give as many links, not all their pairs.
    """
    links, branches = [], [np.arange(len(prints))]
    while branches:
        at = branches.pop()
        held = prints[at]
        if len(at) <= LEAF:
            if (np.bitwise_count(held[:, None] ^ held) <= bits).sum() == len(at):
                continue
        else:
            point = held[_rng.integers(len(at))]
            inner, outer = split(held, point, int(np.median(distances(held, point))), bits)
            if len(inner) < 0.9 * len(at):
                branches += [at[inner], at[outer]]
                continue
        reached: list[int] = []
        while len(at):
            if reached:
                here = reached.pop()
            else:
                here, at = at[0], at[1:]
            near = distances(prints[at], prints[here]) <= bits
            if near.any():
                links.append((here, at[near]))
                reached.extend(at[near].tolist())
                at = at[~near]
    return links


def shards(prints: np.ndarray, bits: int = BITS) -> np.ndarray:
    """One row for each pair of blocks: numbers that are equal wherever two fingerprints agree on both blocks."""
    edges = np.linspace(0, 64, bits + 3).astype(int)
    blocks = [sum(1 << b for b in range(low, high)) for low, high in zip(edges[:-1], edges[1:], strict=True)]
    out = []
    for number, (one, other) in enumerate(combinations(blocks, 2)):
        shard = np.full(len(prints), number, np.uint64)
        for point in POINTS:
            shard = (shard << np.uint64(6)) + np.bitwise_count((prints ^ point) & np.uint64(one | other))
        out.append(shard)
    return np.array(out)


def _dealer(bits: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = shards(batch["print"].to_numpy().view(np.uint64), bits)
            yield pd.DataFrame({"shard": found.ravel().view(np.int64), "print": np.tile(batch["print"].to_numpy(), len(found))})
    return run


def _linker(bits: int):
    def run(members: pd.DataFrame) -> pd.DataFrame:
        """Links within each shard of a group: small shards side by side, larger ones by trees of their own."""
        members = members.sort_values("shard")
        shard, prints = members["shard"].to_numpy(), members["print"].to_numpy().view(np.uint64)
        first = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]]))
        sizes = np.diff(np.append(first, len(shard)))
        a, b = [prints[:0]], [prints[:0]]
        for start, size in zip(first[sizes > 32], sizes[sizes > 32], strict=True):
            held = prints[start:start + size]
            for i, near in linked_pairs(held, bits):
                a.append(np.full(len(near), held[i]))
                b.append(held[near])
        small = np.repeat(sizes <= 32, sizes)
        shard, prints = shard[small], prints[small]
        for step in range(1, 32):
            near = (shard[step:] == shard[:-step]) & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= bits)
            a.append(prints[:-step][near])
            b.append(prints[step:][near])
        return pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})
    return run


def linked_prints(prints: DataFrame, bits: int = BITS, group: int = GROUP) -> DataFrame:
    """Links (a, b) between distinct fingerprints (print), enough to join all that are linked."""
    dealt = keep_result(prints.select("print").mapInPandas(_dealer(bits), "shard long, print long"))
    groups = 1 + 2 * dealt.count() // group
    # Each part of a crowded shard meets each other part in a group of its own.
    crowded = dealt.groupBy("shard").agg(F.count("*").alias("n")).where(F.col("n") > group).select(
        "shard", F.ceil(2 * F.col("n") / group).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("print"), "parts").cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least(part, other).alias("one"), F.greatest(part, other).alias("other")))
    split_up = dealt.join(crowded, "shard").select("shard", "print", F.inline(meetings)).groupBy("shard", "one", "other")
    whole = dealt.join(crowded, "shard", "left_anti").groupBy(F.pmod(F.xxhash64("shard"), F.lit(groups)))
    links = "a long, b long"
    return whole.applyInPandas(_linker(bits), links).union(split_up.applyInPandas(_linker(bits), links))


def simhash_classes(docs: DataFrame, bits: int = BITS, group: int = GROUP) -> DataFrame:
    """Group documents whose 64-bit SimHash fingerprints differ in at most `bits` bits, directly or through others.

    Takes doc_id and text and ignores other columns. Shingles are runs of three words between ASCII white
    space, repeats included, A-Z as a-z; a shorter text is one shingle, and a text without words (or null)
    has fingerprint zero, linked like any other. Returns doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id of the group. Rows without doc_id get a fingerprint but join no
    group; rows that repeat a doc_id are documents of one name, each in its own fingerprint's group.
    """
    rows = keep_result(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        _fingerprints, "doc_id long, print long"))
    prints = keep_result(rows.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("id")))
    # One document may hold several texts, so a vertex is a fingerprint; it is named by its place, as its doc_id may repeat.
    links = linked_prints(prints, bits, group)
    groups = components(links).withColumnsRenamed({"id": "print", "component": "group"})
    named = prints.join(groups, "print", "left").withColumn("group", F.coalesce("group", "print"))
    smallest = named.groupBy("group").agg(F.min("id").alias("component_id"))
    classes = keep_result(named.join(smallest, "group").select("print", "component_id"))
    return rows.join(classes, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_classes(read(spark, folder, "documents", "doc_id", "text"))
