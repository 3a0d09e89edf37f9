"""Near-duplicate documents by one-permutation MinHash, banded buckets and star-shaped candidate links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargostat.llm.frames import components, keep_result, read
from cargostat.llm.words import WordHasher, mix, shingles

WORDS = 5
BINS = 512
BANDS, BAND = 32, 4
#: Sketch bits that may differ, one for each bin: a pair at a similarity of 0.75 differs in 64, with a deviation of 7.5.
MOST_BITS = 105
SKETCH = [f"bits{i}" for i in range(BINS // 64)]
#: Bits of the parity sketch. Each shingle flips one, so two sketches differ in no more bits than their sets in shingles.
PARITY_BITS = 1024

_RANKS = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1).astype(np.uint16)
_FLOORS = np.arange(BINS, dtype=np.uint64) << np.uint64(55)
_SALT = mix(np.arange(1, BINS + 1, dtype=np.uint64))


def signature(hashes: np.ndarray) -> np.ndarray:
    """Smallest hash of each of 512 ranges; an empty range borrows from the first filled one in its own random order."""
    at = np.minimum(np.searchsorted(hashes, _FLOORS), len(hashes) - 1)
    out = hashes[at]
    filled = (out >> np.uint64(55)) == np.arange(BINS, dtype=np.uint64)
    if not filled.all():
        full = np.flatnonzero(filled)
        out[~filled] = out[full[_RANKS[~filled][:, full].argmin(axis=1)]]
    return out


def parities(hashes: np.ndarray) -> np.ndarray:
    """Whether an odd number of the set's shingles falls on each bit, packed into whole numbers."""
    held = np.bincount((mix(hashes ^ _SALT[1]) % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((held & 1).astype(bool)).view(np.int64)


def _sets(texts: pd.Series) -> Iterator[np.ndarray]:
    hasher = _sets.__dict__.setdefault("hasher", WordHasher())
    for _, words, starts in hasher(texts.tolist()):
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            yield np.unique(shingles(words[a:b], WORDS))


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Set size, set hash, both sketches and one key for each band."""
    for batch in batches:
        size, whole, rows, odd = [], [], [], []
        for s in _sets(batch["text"]):
            size.append(len(s))
            odd.append(parities(s))
            whole.append((s.sum(dtype=np.uint64), mix(s ^ _SALT[0]).sum(dtype=np.uint64)))
            rows.append(signature(s) if len(s) else np.zeros(BINS, np.uint64))
        if not rows:
            continue
        sig = np.array(rows)
        bits = np.packbits((mix(sig ^ _SALT) & np.uint64(1)).astype(bool), axis=1).view(np.int64)
        keys = _SALT[:BANDS] + np.zeros((len(sig), 1), np.uint64)
        for k in range(BAND):
            keys = mix(keys + sig[:, k * BANDS:(k + 1) * BANDS])
        whole = np.array(whole, np.uint64).view(np.int64)
        yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "n": np.array(size, np.int64), "set1": whole[:, 0],
                            "set2": whole[:, 1], "keys": list(keys.view(np.int64)), "odd": odd} | dict(zip(SKETCH, bits.T, strict=True)))


def _similar(percent: int):
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Shingles that two texts share, and whether their full sets are similar enough."""
        for batch in batches:
            shared, held = np.zeros(len(batch), np.int64), np.zeros(len(batch), bool)
            last, left = None, None
            for i, (one, other, right) in enumerate(zip(batch["a_text"], batch["b_text"], _sets(batch["b_text"]), strict=True)):
                if one != last:
                    last, left = one, next(_sets(pd.Series([one])))
                both = len(np.intersect1d(left, right, assume_unique=True))
                shared[i], held[i] = both, 100 * both >= percent * (len(left) + len(right) - both)
            yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "shared": shared, "held": held})
    return check


def near_duplicate_classes(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose sets of five-word shingles overlap by `percent` of their union, directly or through others.

    Takes doc_id and text; other columns are ignored. Returns doc_id, n_shingles, component_id (the
    smallest doc_id of the group) and kept (this document stands for its group). Equal sets are one
    vertex. Every bucket first links its members to one centre only, the member that shares buckets
    with most others; pairs apart from the centre are tried only for members that those links left outside
    the centre's group, so a group of n near copies costs about n comparisons. A text without words is linked with nothing; a row without doc_id stays
    alone, with component_id null and kept true. Repeated doc_ids are one document of several texts.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = keep_result(docs.mapInPandas(
        _sketch, "doc_id long, n long, set1 long, set2 long, keys array<long>, odd array<long>, " + ", ".join(f"{b} long" for b in SKETCH)))
    some = rows.where("n > 0 and doc_id is not null")
    sets = some.groupBy("set1", "set2").agg(F.min(F.struct("doc_id", "n", "keys", "odd", *SKETCH)).alias("r")).select(
        "set1", "set2", F.col("r.doc_id").alias("id"), "r.n", "r.keys", "r.odd", *[f"r.{b}" for b in SKETCH])
    sets = keep_result(sets)

    banded = sets.select(F.explode("keys").alias("key"), "id")
    crowded = banded.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    banded = keep_result(banded.join(crowded, "key"))
    company = banded.groupBy("id").agg(F.sum("size").alias("company"))
    members = sets.join(company, "id").select("id", F.struct(F.col("company"), (-F.col("id")).alias("first"), "id", "n", *SKETCH).alias("m"))
    banded = banded.select("key", "id").join(members, "id").select("key", "m")
    shared = keep_result(banded.join(banded.groupBy("key").agg(F.max("m").alias("c")), "key"))

    def plausible(x: str, y: str):
        differ = sum((F.bit_count(F.col(f"{x}.{b}").bitwiseXOR(F.col(f"{y}.{b}"))) for b in SKETCH), F.lit(0))
        return (differ <= MOST_BITS) & (100 * F.least(f"{x}.n", f"{y}.n") >= percent * F.greatest(f"{x}.n", f"{y}.n"))

    texts = keep_result(docs.join(shared.select(F.col("m.id").alias("doc_id")).distinct(), "doc_id")
                        .select(F.col("doc_id").alias("id"), "text"))

    def compared(pairs: DataFrame) -> DataFrame:
        """a: the side many pairs may share."""
        named = pairs.distinct().join(texts.select(F.col("id").alias("b"), F.col("text").alias("b_text")), "b").join(
            texts.select(F.col("id").alias("a"), F.col("text").alias("a_text")), "a")
        return keep_result(named.select("a", "b", "a_text", "b_text").mapInPandas(_similar(percent), "a long, b long, shared long, held boolean"))

    stars = compared(shared.where("m.id <> c.id").where(plausible("m", "c")).select(F.col("c.id").alias("a"), F.col("m.id").alias("b")))
    found = components(stars.where("held"))
    around = shared.select(F.col("c.id").alias("hub"), F.col("m.id").alias("near"), "m").distinct().join(
        stars.select(F.col("a").alias("hub"), F.col("b").alias("near"), F.col("shared").alias("inside")), ["hub", "near"], "left")
    known = sets.select(F.col("id").alias("near"), "odd").join(found.select(F.col("id").alias("near"), "component"), "near", "left")
    around = keep_result(around.join(known, "near").select(
        "hub", F.col("m").withField("inside", F.col("inside")).withField("odd", F.col("odd")).alias("m"), F.coalesce("component", "near").alias("g")))
    own = around.where("m.id = hub").select("hub", F.col("g").alias("own"))
    around = around.join(own, "hub")
    #: Two sets share at most what each shares with the centre, and what each holds beside it.
    most = F.least("x.inside", "y.inside") + F.least(F.col("x.n") - F.col("x.inside"), F.col("y.n") - F.col("y.inside"))
    reachable = F.coalesce(100 * most >= percent * (F.col("x.n") + F.col("y.n") - most), F.lit(True))
    differ = sum((F.bit_count(F.col("x.odd")[i].bitwiseXOR(F.col("y.odd")[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    close = differ * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent)
    outside = around.where("g <> own").select("hub", F.col("m").alias("x"), F.col("g").alias("gx"))
    across = outside.join(around.select("hub", F.col("m").alias("y"), F.col("g").alias("gy"), "own"), "hub").where(
        "gx <> gy and x.id <> y.id and y.id <> hub and (gy = own or gx < gy)").where(plausible("x", "y")).where(reachable & close)
    across = across.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
    links = stars.union(compared(across)).where("held")

    classes = sets.join(components(links), "id", "left").select(
        "set1", "set2", F.coalesce("component", "id").alias("component_id"))
    judged = some.join(keep_result(classes), ["set1", "set2"]).select("doc_id", "n", "component_id").union(
        rows.where("n = 0 or doc_id is null").select("doc_id", "n", "doc_id"))
    return judged.select("doc_id", F.col("n").alias("n_shingles"), "component_id",
                         F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_classes(read(spark, folder, "documents", "doc_id", "text"))
