"""Document operators against brute force, on small rows with nulls, empty and long texts, ties and clashing columns."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cargostat.llm.benchmark_leaks import benchmark_leaks
from cargostat.llm.near_duplicates import near_duplicate_classes
from cargostat.llm.repeated_lines import DOCUMENTS, RUN, WORDS, drop_repeated_lines
from cargostat.llm.shuffled_shards import shard_of, shuffle_into_shards, text_bytes, write_shards
from cargostat.llm.source_mixing import mix_sources, temperature_weights, words_of
from corpus_pipeline import drop_benchmark_leaks, drop_near_duplicates, drop_toxic

SCHEMA = "doc_id long, text string, lang string, source string, n long, shard int, component string"


def made_up_rows() -> list[tuple]:
    """Random words; near copies with growing numbers of changed words; odd texts."""
    rng = random.Random(3)
    texts = [None, "", " \n\t", "one two", "One  two", "one two three four", "word " * 3000]
    for _ in range(12):
        words = [rng.choice("abcdefghij") + str(rng.randrange(900)) for _ in range(60)]
        for changes in range(8):
            copy = list(words)
            for at in rng.sample(range(60), changes):
                copy[at] = "new" + str(rng.randrange(900))
            lines = [" ".join(copy[i:i + 12]) for i in range(0, 60, 12)]
            texts.append("\n".join(lines))
    texts.append(texts[-1])
    return [(i, t, None, None if i % 9 == 0 else f"s{min(i % 5, 2)}", i, 7, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates_equal_an_exhaustive_search(docs, rows):
    sets = {r[0]: shingle_set(r[1]) for r in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicate_classes(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_documents_without_id_or_rows(spark, docs):
    alone = near_duplicate_classes(spark.createDataFrame([(None, "a b c"), (1, "a b c")], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in alone} == {(None, None, True), (1, 1, True)}
    empty = docs.limit(0)
    assert near_duplicate_classes(empty).count() == 0
    assert drop_repeated_lines(empty).count() == 0
    assert shuffle_into_shards(empty, text_bytes()).count() == 0
    assert mix_sources(empty, words_of()).count() == 0
    assert benchmark_leaks(empty, empty.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def without_repeats(texts):
    """Compares every run of lines of every text with all runs that begin earlier."""
    lines = [[(k, x.strip(" ")) for k, x in enumerate((t or "").split("\n")) if x.strip(" ")] for t in texts]
    holding = Counter(x for text in lines for x in {x for _, x in text})
    seen, out = set(), []
    for text, own in zip(texts, lines, strict=True):
        gone = set()
        for a in range(len(own)):
            runs = [own[a:b] for b in range(a + 1, len(own) + 1)]
            for run in runs:
                long = len(run) >= RUN or len(run) == len(own) or sum(len(x.split()) for _, x in run) >= WORDS
                if tuple(x for _, x in run) in seen and (long or len(run) == 1 and holding[run[0][1]] >= DOCUMENTS):
                    gone |= {k for k, _ in run}
            seen |= {tuple(x for _, x in run) for run in runs}
        out.append(None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone))
    return out


def test_repeated_lines_equal_a_scan_in_order(docs, rows):
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert got == dict(enumerate(without_repeats([r[1] for r in rows])))
    assert sum(got[i] != t for i, t, *_ in rows) > 10


def test_repeats_among_other_lines_go(spark):
    paragraph = " ".join(f"w{i}" for i in range(60))
    texts = [f"own {i}\n{paragraph}\nother {i}\nall rights reserved\nlast {i}" for i in range(DOCUMENTS)]
    texts += ["new\nseen twice\nrare words here\nend", "fresh\nseen twice\nunlike it", "seen twice", "漢字" * WORDS + "\na", "b\n" + "漢字" * WORDS]
    rng = random.Random(5)
    texts += ["\n".join(rng.choice(["a", "b c", "d e f g", "", " h i j k l m "]) for _ in range(rng.randrange(9))) for _ in range(60)]
    got = [r.text for r in drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert got[0] == texts[0]
    assert got[1:DOCUMENTS] == [f"own {i}\nother {i}\nlast {i}" for i in range(1, DOCUMENTS)]
    assert got[DOCUMENTS:DOCUMENTS + 5] == [*texts[DOCUMENTS:DOCUMENTS + 2], "", texts[DOCUMENTS + 3], "b"]
    assert got[DOCUMENTS + 5:] == without_repeats(texts)[DOCUMENTS + 5:]


def test_leaks_are_the_documents_that_hold_an_item(spark, rows):
    items = [(0, rows[10][1].replace("\n", ". ").upper()), (1, rows[30][1]), (2, None), (3, ""), (4, "unheard of words. In no text!")]
    held = spark.createDataFrame([(r[0], f"before, {r[1]}; after " * (1 + r[0] % 2)) for r in rows] + [(None, items[1][1])], "doc_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks(held, spark.createDataFrame(items, "item_id long, text string")).collect()}

    def plain(text):
        return " " + " ".join(re.findall(r"[a-z0-9]+", (text or "").lower())) + " "

    exact = {(r.doc_id, i) for r in held.collect() for i, t in items if plain(t).strip() and plain(t) in plain(r.text)}
    assert exact <= got and len(exact) >= 3
    assert all(i in (0, 1) for _, i in got) and all(d is None or abs(d - (10 if i == 0 else 30)) < 8 for d, i in got)


def test_leaks_with_one_changed_word(spark):
    question, answer = [f"q{i}" for i in range(20)], [f"a{i}" for i in range(7)]
    copies = [[*question[:i], "new", *question[i + 1:], *answer] for i in range(20)] + [[*question, *answer[:i], "new", *answer[i + 1:]] for i in range(7)]
    others = [[*question, *answer[::-1]], [*question, *answer[:4]], [*question[:9], *answer]]
    held = spark.createDataFrame([(i, " ".join(["before", *x, "after"])) for i, x in enumerate(copies + others)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(question) + "? " + " ".join(answer)), (2, "something else. Not held")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(held, items).collect()} == {(i, 1) for i in range(len(copies))}


def test_leaks_do_not_depend_on_the_number_of_indexes(spark, rows, monkeypatch):
    texts = [r[1] for r in rows if r[1] and len(r[1]) > 100][1::8]
    items = spark.createDataFrame([(i, t[:60 + 40 * i]) for i, t in enumerate(texts)] + [(99, ""), (98, None)], "item_id long, text string")
    held = spark.createDataFrame([(r[0], r[1]) for r in rows], "doc_id long, text string")

    def found():
        return {(r.doc_id, r.item_id): pytest.approx(tuple(r)[2:]) for r in benchmark_leaks(held, items).collect()}

    whole = found()
    monkeypatch.setattr("cargostat.llm.benchmark_leaks.ITEMS_AN_INDEX", 4)
    assert len(whole) > 10 and {k: v.expected for k, v in found().items()} == whole


def test_shards_are_whole_gapless_and_grow_into_the_new_one(docs, rows, tmp_path):
    out = shuffle_into_shards(docs, text_bytes(), shards=5, bucket_bytes=4_000)
    assert out.columns == [c for c in docs.columns if c != "shard"] + ["shard", "slot"]
    write_shards(out, str(tmp_path / "shards"))
    got = docs.sparkSession.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted((r.doc_id, r.text or "") for r in got) == sorted((r[0], r[1] or "") for r in rows)
    for shard in {r.shard for r in got}:
        slots = sorted((r.slot, r.doc_id) for r in got if r.shard == shard)
        assert [s for s, _ in slots] == list(range(len(slots)))
        assert [i for _, i in slots] != sorted(i for _, i in slots) or len(slots) < 4
    moved = docs.select(shard_of(F.col("doc_id"), 5).alias("a"), shard_of(F.col("doc_id"), 6).alias("b")).where("a <> b").collect()
    assert moved and {r.b for r in moved} == {5}


def test_mixture_keeps_every_document_and_meets_its_weights(docs):
    sizes = {"": 10.0, "s0": 100.0, "s1": 50.0, "s2": 800.0}
    weights = temperature_weights(sizes, most_passes=2)
    passes = [weights[s] / sizes[s] for s in sizes]
    assert max(passes) / min(passes) == pytest.approx(2)
    flat = temperature_weights(sizes, least_entropy=2.0)
    assert max(flat.values()) == pytest.approx(0.25, abs=1e-3)
    assert temperature_weights({"a": 0.0}) == {}

    many = docs.where("text is not null").crossJoin(docs.sparkSession.range(200)).withColumn("doc_id", F.col("doc_id") * 1000 + F.col("id"))
    mixed = mix_sources(many.select("doc_id", "text", "source"), words_of(), block_tokens=200_000).withColumn("tokens", words_of())
    assert mixed.select("doc_id").distinct().count() == many.count()
    sizes = {r[0] or "": float(r[1]) for r in many.groupBy("source").agg(F.sum(words_of())).collect()}
    got = {r[0] or "": r[1] for r in mixed.groupBy("source").agg(F.sum("tokens")).collect()}
    for source, weight in temperature_weights(sizes).items():
        assert got[source] / sum(got.values()) == pytest.approx(weight, rel=0.03)
    blocks = {r[0]: r[1] for r in mixed.groupBy("block").agg(F.sum("tokens")).collect()}
    assert len(blocks) > 3 and max(blocks.values()) < 1.5 * min(blocks.values())


def test_stages_remove_rows_not_ids(spark, tmp_path):
    """The insult and the test item are made up."""
    a, b, item = (" ".join(f"{x}{i}" for i in range(30)) for x in "abq")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def left(stage, rows):
        return sorted(map(tuple, stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()), key=str)

    assert left(drop_near_duplicates, [(5, a), (5, b), (1, b), (9, a), (None, a), (7, item), (7, item), (None, None)]) == [
        (1, b), (5, a), (7, item), (None, None)]
    assert left(drop_toxic, [(None, "you are an idiot"), (5, "you are an idiot"), (5, a), (None, b)]) == [(5, a), (None, b)]
    assert left(drop_benchmark_leaks, [(None, item), (5, item), (5, a), (None, b)]) == [(5, a), (None, b)]
