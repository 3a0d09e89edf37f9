"""Page quality learnt from documents, and host shares against a plain computation."""

import random

import pytest
from pyspark.sql import functions as F

from cargostat.llm.host_reputation import host_shares, page_verdicts
from cargostat.llm.page_quality import fit_quality, is_good, visible_text


def prose(rng, loud=False):
    """Made-up text; loud text is what no reader wants."""
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(40)]
    return " ".join(w.upper() + "!!" for w in words) if loud else " ".join(words).capitalize() + "."


def test_hosts_are_judged_by_the_text_of_their_pages(spark, tmp_path):
    rng = random.Random(4)
    documents = [(i, prose(rng, i % 4 == 0), 1) for i in range(200)] + [(200, None, 1), (201, "", 1)]
    spark.createDataFrame(documents, "doc_id long, text string, good int").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(201)] + [(201, None), (999, 0)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    hosts = ["loud.example.com", "calm.example.com"] * 60
    pages = [(i, f"http://{h}/{i}", f"<style>P{{}}!!</style><SCRIPT>IF(A&&B)!!</SCRIPT><p>{prose(rng, h.startswith('loud'))}</p><!-- AD!! -->") for i, h in enumerate(hosts)]
    pages += [(500, "http://calm.example.com/", None), (501, None, "<p>"), (502, "http://example.net/en/", prose(rng, True))]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {(r.host, r.verdict) for r in page_verdicts(spark, str(tmp_path)).collect()}
    assert got == {("loud.example.com", "block"), ("calm.example.com", "allow"), ("", "allow"), ("example.net", "allow")}


def test_only_what_a_reader_sees_counts(spark):
    rows = [("<p>a&amp;b</p>", "a b"), ("a<script>x</script>b<!-- c -->d", "a b d"), ("a<STYLE>never ends", "a"), ("plain", "plain"), ("", ""), (None, None)]
    got = spark.createDataFrame(rows, "html string, want string").select(visible_text(F.col("html")).alias("text"), "want").collect()
    assert [r.text and " ".join(r.text.split()) for r in got] == [r.want for r in got]


def test_texts_of_one_outcome_or_none(spark):
    rows = spark.createDataFrame([(1, "a", 0), (2, None, 0), (3, "b", None)], "doc_id long, text string, good int")
    assert [rows.select(is_good(F.col("text"), fit_quality(rows, part)).alias("g")).first().g for part in (rows, rows.limit(0))] == [0, 1]


def test_quality_of_documents_held_out(spark, sf001):
    labelled = spark.read.parquet(f"{sf001}/documents.parquet").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").select(
        "doc_id", "text", F.col("quality").alias("good"))
    weights = fit_quality(labelled, labelled.where("doc_id % 2 = 0"))
    right, bad_found, bad = labelled.where("doc_id % 2 = 1").withColumn("says", is_good(F.col("text"), weights)).agg(
        F.avg(F.expr("int(says = good)")), F.sum(F.expr("int(says + good = 0)")), F.sum(F.expr("int(good = 0)"))).first()
    assert right >= 0.9 and bad_found >= 0.5 * bad, (right, bad_found, bad)


def test_shares_equal_a_plain_computation(spark):
    rng = random.Random(7)
    chances = {"a.x.com": 0.9, "b.x.com": 0.2, "a.y.com": 0.7, "c.z.co.uk": 0.5, "org": 0.6, "d.z.co.uk:80": 0.1}
    rows = [(h, int(rng.random() < p)) for h, p in chances.items() for _ in range(rng.randint(5, 40))] + [("new.x.com", None)]
    parents = {"a.x.com": ("com", "x.com"), "b.x.com": ("com", "x.com"), "new.x.com": ("com", "x.com"), "a.y.com": ("com", "y.com"),
               "c.z.co.uk": ("co.uk", "z.co.uk"), "d.z.co.uk:80": ("co.uk", "z.co.uk"), "org": ("org", "org")}

    def level(key, prior):
        groups = {key(h): [0, 0] for h, _ in rows}
        for h, good in rows:
            if good is not None:
                groups[key(h)][0] += good
                groups[key(h)][1] += 1
        p = {g: min(max(prior(g), 0.001), 0.999) for g in groups}
        stray = sum((k - n * p[g]) ** 2 / (p[g] * (1 - p[g])) for g, (k, n) in groups.items() if n)
        alike = (stray - sum(n for _, n in groups.values())) / sum(n * (n - 1) for _, n in groups.values())
        weight = 1 / min(max(alike, 0.001), 0.5) - 1
        return {g: (k + weight * prior(g)) / (n + weight) for g, (k, n) in groups.items()}

    known = [good for _, good in rows if good is not None]
    suffixes = level(lambda h: parents[h][0], lambda _: sum(known) / len(known))
    domains = level(lambda h: parents[h], lambda g: suffixes[g[0]])
    want = level(lambda h: h, lambda h: domains[parents[h]])
    got = {r.host: r.share for r in host_shares(spark.createDataFrame(rows, "host string, good int")).collect()}
    assert got == pytest.approx(want)
