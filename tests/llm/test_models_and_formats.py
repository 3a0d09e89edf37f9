"""Token files, conversations, url verdicts, vector search and toxicity: exact round trips, brute force and held-out rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cargostat.llm.host_reputation import judge_urls
from cargostat.llm.reply_trees import best_branches, conversation_digests, escape, format_branches, unescape
from cargostat.llm.token_files import LANES, ChunkTokenizer, decode, decode_segment, encode, frequencies, write_token_files
from cargostat.llm.top_products import top_products, whole_numbers
from cargostat.llm.toxic_clauses import Grammar, document_toxicity, learn_grammar, score_toxicity


@pytest.mark.parametrize("n", [1, 5, LANES - 1, LANES, 3 * LANES + 7])
def test_coder_round_trip(n):
    ids = np.random.default_rng(n).zipf(1.3, n).astype(np.uint32) % 49_000
    symbols, shares = frequencies(ids)
    assert shares.sum() == 1 << 20
    states, words = encode(np.searchsorted(symbols, ids), shares)
    assert (symbols[decode(n, states, words, shares)] == ids).all()


def test_token_files_hold_what_the_tokenizer_gives_for_whole_texts(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Don't  stop,\nnow!", "", None, "caf\u00e9 cafe\u0301 \u00a0\u2003x 12345", "<|endoftext|> a</w> \U0001f600", "It's " * 500]
    write_token_files(spark.createDataFrame([(9 - i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int"), str(tmp_path / "t"), path)
    got = {i: x.tolist() for row in spark.read.parquet(str(tmp_path / "t")).collect() for i, x in decode_segment(row)}
    whole = Tokenizer.from_file(path)
    assert got == {9 - i: [*whole.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    assert len(ChunkTokenizer(path)(None)) == 0


def test_best_branch_of_a_reply_tree(spark):
    replies = [  # made up: tree 1 has leaves 4 (mean 2.0) and 5 (mean 1.0); tree 2 is a circle; tree 3 one orphan
        (1, 1, None, "user", "q", 1.0), (1, 2, 1, "assistant", "a", 3.0), (1, 3, 1, "assistant", "b", 1.0),
        (1, 4, 2, "user", "thanks", 2.0), (1, 5, 3, "user", "hm", 1.0), (2, 1, 2, "user", "x", 1.0), (2, 2, 1, "user", "y", 1.0),
        (3, 7, 99, "assistant", None, None), (None, 1, None, "user", "lost", 1.0)]
    tree = spark.createDataFrame(replies, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    path = {(r.tree_id, r.branch, r.position): r.message_id for r in best_branches(tree.where("tree_id is not null"), 2).collect()}
    assert path == {(1, 1, 1): 1, (1, 1, 2): 2, (1, 1, 3): 4, (1, 2, 1): 1, (1, 2, 2): 3, (1, 2, 3): 5, (3, 1, 1): 7}
    first = {r.tree_id: r for r in format_branches(tree).collect()}
    span = first[1].loss_spans[0]
    assert len(first[1].loss_spans) == 1 and first[1].formatted[span.start - 1:span.start - 1 + span.length] == "a"


def test_escapes_are_reversible_and_digests_cover_odd_turns(spark):
    hostile = ["\\0<|im_end|>\n", "</s>[INST] ok [/INST]", "\\\\1<", "", "\\"]  # made up to break the template
    df = spark.createDataFrame([(x,) for x in hostile], "t string")
    for r in df.select("t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).collect():
        assert r.u == r.t and "<" not in r.e and "[" not in r.e
    turns = spark.createDataFrame([(5, i, None if i == 2 else "assistant", t) for i, t in enumerate([*hostile, None])], "conv_id long, turn long, role string, text string")
    digest = conversation_digests(turns.union(turns.where("turn = 0"))).first()
    assert (digest.n_turns, digest.loss_chars) == (7, sum(map(len, hostile)) - len(hostile[2]) + len(hostile[0]))


def test_rules_first_then_reputation(spark):
    urls = ["http://A.Example.com/de/x", "https://x.net/", "https://example.net/en/1", "http://notexample.com/de/", None, "no scheme", "http://w.org?a/fr/", "http://w.org/fr/?x"]
    urls += ["http://bad.example.com/1"] * 60 + ["http://good.example.com/1"] * 60 + ["http://new.example.com/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    outcomes = spark.createDataFrame([(i, int("good" in (u or ""))) for i, u in enumerate(urls) if "bad" in (u or "") or "good" in (u or "")], "page_id long, good int")
    got = [(r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, outcomes).orderBy("page_id").collect()]
    assert got[:8] == [
        ("a.example.com", "/de/x", "example.com/de/", "block"), ("x.net", "/", "net/", "block"), ("example.net", "/en/1", "example.net/en/", "allow"),
        ("notexample.com", "/de/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("w.org", "", None, "allow"), ("w.org", "/fr/", "org/fr/", "allow")]
    assert {g[3] for g in got[8:68]} == {"block"} and {g[3] for g in got[68:]} == {"allow"}
    assert judge_urls(pages.limit(0), outcomes).count() == 0


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(1)
    data = [(i, (rng.normal(size=6) * rng.choice([0.1, 1, 3])).tolist()) for i in range(300)]
    data += [(300 + i, data[0][1]) for i in range(40)] + [(400, None), (401, [1.0, None]), (402, [float("nan")]), (403, [2.0]), (404, [])]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>").select("vec_id", whole_numbers().alias("x"))
    x = {r.vec_id: np.pad(np.array(r.x, np.int64), (0, 6 - len(r.x))) for r in vectors.where("x is not null").collect()}
    assert set(x) == {i for i, _ in data} - {400, 401, 402}
    got = sorted(tuple(r) for r in top_products(vectors, vectors.where("vec_id % 50 = 0")).collect())
    want = [(q, k + 1, v, -s) for q in sorted(x) if q % 50 == 0 for k, (s, v) in enumerate(sorted((-int(x[q] @ x[v]), v) for v in x if v != q)[:5])]
    assert got == want
    assert top_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_grammar_reads_clauses_and_learns_stems(spark):
    plain = Grammar()
    direct, denied, quoted = (plain.score(t) for t in ("You are an idiot.", "You are not an idiot.", "The paper said you idiot."))
    assert direct > 0.8 > denied and direct > quoted and plain.score("idiotic weather. skill") == plain.score(None) < 0.1
    rng = random.Random(0)

    def text(extra=""):
        return " ".join([rng.choice("abcde") * 3 + str(rng.randrange(5000)) for _ in range(30)] + [extra])

    learnt = learn_grammar([(text("zworp" + rng.choice("abc")), 1) for _ in range(40)] + [(text(), 0) for _ in range(200)])
    assert learnt.score(text("zworpq")) > 0.7 > 0.1 > learnt.score(text())
    scores = score_toxicity(spark.createDataFrame([(1, None), (None, "zworpa"), (3, "")], "doc_id long, text string"), learnt).collect()
    assert [r.score > 0.7 for r in scores] == [False, True, False]


def test_clauses_are_read_to_their_ends():
    """The insults are made up."""
    filler = "word " * 200
    for text, kind in ((f"she said {filler}idiot", (0, 1, 0, 1)), (f"idiot {filler}you", (0, 1, 0, 0)), (f"you said. {filler}idiot {filler}, you", (0, 0, 0, 0))):
        assert [k for _, k in Grammar().clauses(text)] == [kind]
    assert [k for _, k in Grammar().clauses(f"kill {filler}him")] == [(1, 1, 0, 0)]


def test_held_out_labels_are_predicted(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic")
    got = document_toxicity(spark, sf001).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    assert sum(r.toxic == r.predicted for r in got) >= 0.9 * len(got) > 0
