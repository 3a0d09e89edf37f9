"""URL filter: listed rules first, else the reputation of the page's host by empirical Bayes."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargostat.llm.frames import keep_result, read
from cargostat.llm.page_quality import fit_quality, is_good, visible_text

#: (verdict, host and start of path); a rule also holds for subdomains.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Second-level names under which owners register a third.
SHARED_SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
LEAST_GOOD_SHARE = 0.5
#: Standard deviations between a host's expected share and the bound it is judged by: one-sided 97.5 %.
BOUND = 1.96


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both empty when the url is null or has no ://."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; both null when none does."""
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, says).otherwise(verdict)
    return found, verdict


def _concentration(groups: DataFrame) -> float:
    """Pages a parent's share is worth to its groups, from how far good counts stray beyond chance (method of moments)."""
    p = F.least(F.greatest("prior", F.lit(0.001)), F.lit(0.999))
    stray, pages, pairs = groups.where("n > 0").agg(
        F.sum((F.col("good") - F.col("n") * p) ** 2 / (p * (1 - p))), F.sum("n"), F.sum(F.col("n") * (F.col("n") - 1))).first()
    alike = (stray - pages) / pairs if pairs else 0.5
    return 1 / min(max(alike, 0.001), 0.5) - 1


def _shrunk(groups: DataFrame) -> DataFrame:
    weight = _concentration(groups)
    return groups.withColumns({"share": (F.col("good") + weight * F.col("prior")) / (F.col("n") + weight),
                               "evidence": F.col("n") + F.lit(weight)})


def host_shares(pages: DataFrame) -> DataFrame:
    """Expected good share of each host and its upper bound, from pages with `host` and `good` (1, 0 or null: unlabelled).

    Beta-binomial shrinkage from host to registered domain to suffix to all pages: a level's own
    outcomes count in full and its parent's share counts as many pages as the data support, so a
    host without labelled pages takes its domain's share. Without any label the share is 1.
    """
    parts = F.split(F.regexp_replace("host", ":[0-9]*$", ""), "[.]")
    two = F.size(parts) >= 3
    suffix_parts = F.when(two & F.element_at(parts, F.when(two, -2).otherwise(-1)).isin(*SHARED_SECOND_LEVEL), 2).otherwise(1)
    hosts = pages.groupBy("host").agg(F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.count("good").alias("n")).withColumns({
        "suffix": F.array_join(F.slice(parts, -F.least(suffix_parts, F.size(parts)), suffix_parts), "."),
        "domain": F.array_join(F.slice(parts, -F.least(suffix_parts + 1, F.size(parts)), suffix_parts + 1), ".")})
    hosts = keep_result(hosts)
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    suffixes = domains.groupBy("suffix").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    good, n = suffixes.agg(F.sum("good"), F.sum("n")).first()
    suffixes = _shrunk(suffixes.withColumn("prior", F.lit(good / n if n else 1.0)))
    domains = _shrunk(domains.join(suffixes.select("suffix", F.col("share").alias("prior")), "suffix"))
    hosts = _shrunk(hosts.join(domains.select("suffix", "domain", F.col("share").alias("prior")), ["suffix", "domain"]))
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("evidence") + 1))
    return hosts.select("host", "share", F.least(F.col("share") + BOUND * spread, F.lit(1.0)).alias("share_bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               least_good_share: float = LEAST_GOOD_SHARE) -> DataFrame:
    """Allow or block each page (page_id, url): by the longest listed rule, else by its host's reputation.

    A host is blocked only when even the upper bound of its good share lies below
    `least_good_share`. `outcomes` holds page_id and good (1 or 0) of labelled pages; a page labelled
    more than once counts with its worst label. Every page row comes back once, repeated ones too.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    outcomes = outcomes.groupBy("page_id").agg(F.min("good").alias("good"))
    shares = keep_result(host_shares(pages.join(outcomes, "page_id", "left")))
    rule, verdict = listed_rule(rules, F.col("host"), F.col("path"))
    earned = F.when(F.col("share_bound") < least_good_share, "block").otherwise("allow")
    return pages.join(shares, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, earned).alias("verdict"), "share", "share_bound")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's url; a page's outcome is the quality of its own text, as labelled documents teach it."""
    labels = read(spark, folder, "labels", "doc_id", F.col("quality").alias("good"))
    weights = fit_quality(read(spark, folder, "documents", "doc_id", "text"), labels)
    pages = read(spark, folder, "pages", "page_id", "url", "html")
    return judge_urls(pages, pages.select("page_id", is_good(visible_text(F.col("html")), weights).alias("good")))
