"""Periodic runs, collocations and SimHash groups against plain computations, on small rows with odd ones among them."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from xxhash import xxh64_intdigest

from cargostat.llm import collocations as C
from cargostat.llm.collocations import collocations
from cargostat.llm.periodic_runs import document_runs, periodic_runs, run_digests
from cargostat.llm.simhash_trees import linked_pairs, simhash_classes

SCHEMA = "doc_id long, text string, lang string, print long, n long, code string, shard int"


def table(spark, texts: list, langs: list | None = None):
    """Documents with columns whose names the operators use for their own values."""
    return spark.createDataFrame([(i, t, langs[i] if langs else None, 7, 7, "x", 7) for i, t in enumerate(texts)], SCHEMA)


def plain_runs(words: list) -> list:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                length = i - start
                if length >= max(6, 4 * period) and (start, length) not in found:
                    found[start, length] = period
                start = i - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up_words(rng: random.Random, most: int) -> list:
    words = []
    while len(words) < most:
        part = [str(rng.randrange(6)) for _ in range(rng.randint(1, 5))]
        words += part * rng.choice((1, 1, 2, 4, 7))
    return words[:most]


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    for _ in range(1500):
        words = [w.encode() for w in made_up_words(rng, rng.randint(0, 70))]
        assert [tuple(r) for r in document_runs(words).tolist()] == plain_runs(words), words


def test_run_digests(spark):
    rng = random.Random(6)
    texts = [None, "", " \n", "a a a a a", "a a a a a a", "A a a a a a a", " ".join(["the same"] * 3000)]
    texts += ["\n ".join(made_up_words(rng, 80)) for _ in range(30)]
    texts.append(texts[-1])
    got = {r.doc_id: r for r in run_digests(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs, stays = plain_runs(words), [True] * len(words)
        for start, length, period in runs:
            stays[start + period:start + length] = [False] * (length - period)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (got[i].n_runs, got[i].start, got[i].length, got[i].period) == (len(runs), *best)
        assert got[i].exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert got[i].runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        left = " ".join(w for w, k in zip(words, stays, strict=True) if k)
        assert got[i].collapsed_sha256 == hashlib.sha256(left.encode()).hexdigest()


def plain_collocations(rows: list, least: int, top: int) -> set:
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    covered = {(lang, p[i:j]) for (lang, p), a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
               if j - i < len(p) and a >= counts[lang, p[i:j]]}
    by_lang = defaultdict(list)
    for (lang, p), a in frequent.items():
        if (lang, p) not in covered:
            score, k = min((1000 * a * totals[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p)))
            by_lang[lang].append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return {(lang, i, p.decode(), -a, left, right, totals[lang], -score) for lang, found in by_lang.items()
            for i, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)}


@pytest.mark.parametrize("bits", [64, 10])
def test_collocations_equal_a_plain_count(spark, bits):
    """Ten bits make many phrases share a fingerprint, so that they are counted again by their text."""
    rng = random.Random(7)
    texts = [None, "", "...", " \t ", "New\tYork" + " New York" * 2000]
    for _ in range(120):
        words = [rng.choice("abcdefghijklmnÉé") + rng.choice(" ,.\n") for _ in range(60)]
        texts.append(" ".join(words) + rng.choice((" Once upon a time", " upon a  hill;", " Once Upon A Time there")))
    texts += texts[-3:]
    langs = [rng.choice(("en", "fr", "und", None)) for _ in texts]
    got = [tuple(r) for r in collocations(table(spark, texts, langs), least=8, top=40, bits=bits).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_collocations(list(zip(texts, langs, strict=True)), 8, 40)


def plain_print(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_classes_equal_an_exhaustive_search(spark):
    rng = random.Random(8)
    texts = [None, "", "one", "One Two", "word " * 3000]
    for _ in range(12):
        words = [rng.choice("abcdefgh") + str(rng.randrange(99)) for _ in range(200)]
        for changes in range(6):
            copy = list(words)
            for at in rng.sample(range(200), changes):
                copy[at] = "new"
            texts.append(" ".join(copy))
    texts.append(texts[-1])
    prints = [plain_print(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) < len(set(prints))
    expected = {(i, f"{prints[i]:016x}", group[i]) for i in range(len(texts))}
    assert {tuple(r) for r in simhash_classes(table(spark, texts)).collect()} == expected
    # Groups so small that crowded shards are compared in parts.
    assert {tuple(r) for r in simhash_classes(table(spark, texts), group=2).collect()} == expected


def test_links_join_dense_and_scattered_fingerprints():
    rng = np.random.default_rng(9)
    centre = rng.integers(0, 1 << 63, 40, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 60, 4)).astype(np.uint64)
    prints = np.unique(np.concatenate([centre, np.bitwise_xor.reduce(flips, axis=2).ravel() ^ np.repeat(centre, 60),
                                       np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 9, (900, 9)).astype(np.uint64), axis=1)]))

    def groups(pairs) -> list:
        group = np.arange(len(prints))
        for a, near in pairs:
            for b in np.atleast_1d(near):
                low, high = sorted((group[a], group[b]))
                group[group == high] = low
        return group.tolist()

    links = linked_pairs(prints)
    assert groups(links) == groups((i, np.flatnonzero(np.bitwise_count(prints ^ p) <= 3)) for i, p in enumerate(prints))


def test_rows_without_doc_id_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a b c d", "en"), (None, "a b c d", "en"), (3, "a b c d", "en"), (3, "x", None), (2, "x", None)],
                                 "doc_id long, text string, lang string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash_classes(rows).collect()) == [(0, 0), (0, 0), (2, 2), (3, 2), (3, 3)]
    assert periodic_runs(rows).count() == 5
    assert {(r.phrase, r.a) for r in collocations(rows, least=3).collect()} == {("a b c d", 3)}
    none = rows.limit(0)
    for result in (simhash_classes(none), run_digests(none), collocations(none)):
        assert result.count() == 0


def test_tasks_hand_out_phrases_in_small_parts(monkeypatch):
    monkeypatch.setattr(C, "HELD", 64)
    texts = [f"a{i % 7} b{i % 5} c{i}" for i in range(300)]
    batch = pd.DataFrame({"doc": range(300), "code": 1, "text": texts})

    def every(prints):
        return np.ones(len(prints), bool)

    for run, words in ((C._counter([]), 1), (C._locator([every] * 4, 3, 64), 3)):
        parts = list(run(iter([batch])))
        assert max(map(len, parts)) <= 8
        # A text of three words has three phrases of one word, two of two and one of three.
        assert sum(int(part["n"].sum()) for part in parts) == 300 * (3 if words == 1 else 6)


def test_only_texts_that_phrases_are_read_in_are_shuffled(spark):
    prints = spark.createDataFrame([(5,), (-7,)], "print long")
    batch = pd.DataFrame({"doc": [5, 6, -7, 8], "text": list("abcd")})
    assert [list(part["text"]) for part in C._chosen(C.BitMap(prints))(iter([batch]))] == [["a", "c"]]


def test_phrases_are_reported_once_per_core_not_per_file(spark, monkeypatch):
    reported = spark.sparkContext.accumulator(0)
    locator = C._locator

    def counting(*args):
        run = locator(*args)

        def counted(batches):
            for part in run(batches):
                reported.add(len(part))
                yield part
        return counted

    monkeypatch.setattr(C, "_locator", counting)
    cores = spark.sparkContext.defaultParallelism
    texts = table(spark, ["a b c"] * 400).repartition(5 * cores)
    assert {(r.phrase, r.a) for r in collocations(texts).collect()} == {("a b c", 400)}
    # Three words, two pairs and the whole text.
    assert 6 <= reported.value <= 6 * cores
