"""Toxicity by a weighted finite-state grammar: insults and threats count by the clause they stand in.

One automaton finds insult stems and threats, whose weights are learnt from labelled documents. Word
lists then tell whether their clause has a target, a negation and reported speech; the weight of each
such class of clauses is also learnt.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargostat.llm.frames import read

#: Labelled rows that a grammar is fitted on, at most, of either label.
FIT_ROWS = 3_000
THRESHOLD = 0.7

#: Known before any label is seen.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "worthless", "pathetic", "disgusting", "imbecile", "bastard")
THREATS = ("kill", "hurt", "destroy", "strangle", "stab", "shoot", "töten", "umbringen", "tuer", "matar")
TARGETS = frozenset("you your yourself he she they them her him du dich ihr euch tu te toi vous usted ustedes ti".split())
NEGATIONS = frozenset("not never isn't aren't don't wasn't nicht kein keine nie pas jamais nunca tampoco".split())
REPORTS = frozenset("said says called calls wrote claimed quoted sagte nannte dit appelé dijo llamó".split())

WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
CLAUSE_ENDS = re.compile(r"[.!?;:,\n]")
STEM_LENGTHS = (4, 5, 6)
#: Toxic documents that must share a stem before it is learnt, and clean ones allowed for each of them.
LEAST_SUPPORT, CLEAN_SHARE = 5, 0.05
#: Chance that a clause is toxic before labels are seen, by (threat, target, negated, reported), and the clauses this is worth.
PRIOR = {(threat, target, negated, reported): max(0.05, (0.5 if threat else 0.9) + 0.08 * target - 0.45 * negated - 0.35 * reported)
         for threat in (0, 1) for target in (0, 1) for negated in (0, 1) for reported in (0, 1)}
PRIOR_WORTH = 4


class Clause:
    """Words of text[start:end], read once for all insults and threats in it."""

    def __init__(self, text: str, start: int, end: int):
        found = list(WORD.finditer(text, start, end))
        self.starts, self.words = [m.start() for m in found], [m.group() for m in found]
        self.target = int(any(w in TARGETS for w in self.words))
        self.report = next((i for i, w in enumerate(self.words) if w in REPORTS), len(self.words))

    def kind(self, start: int, threat: int) -> tuple[int, int, int, int]:
        """Class for an insult or threat that begins at `start`: a negation reaches three words ahead, a report to the clause's end."""
        at = bisect_left(self.starts, start)
        return threat, self.target, int(any(w in NEGATIONS for w in self.words[max(0, at - 3):at])), int(self.report < at)


@dataclass
class Grammar:
    """stems: (text, whole word) -> chance that its clause is meant; classes: chance of each clause class."""

    stems: dict[tuple[str, bool], float] = field(default_factory=lambda: {(w, True): 0.9 for w in INSULTS})
    classes: dict[tuple[int, int, int, int], float] = field(default_factory=lambda: dict(PRIOR))
    floor: float = 0.02

    def __post_init__(self):
        self.automaton = None

    def _compile(self):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        held = defaultdict(list)
        for (stem, whole), weight in self.stems.items():
            held[stem].append((whole, weight, 0))
        for word in THREATS:
            held[word].append((True, 1.0, 1))
        for stem, outputs in held.items():
            self.automaton.add_word(stem, (stem, outputs))
        self.automaton.make_automaton()

    def clauses(self, text: str | None) -> list[tuple[float, tuple[int, int, int, int]]]:
        """Weight and class of each clause with an insult or a threat."""
        if self.automaton is None:
            self._compile()
        text, found = (text or "").lower(), {}
        for end, (stem, outputs) in self.automaton.iter(text):
            start = end + 1 - len(stem)
            if start and text[start - 1].isalnum():
                continue
            for whole, weight, threat in outputs:
                if whole and text[end + 1:end + 2].isalnum():
                    continue
                if weight > found.get((start, threat), 0):
                    found[start, threat] = weight
        out, read = [], {}
        ends = [m.start() for m in CLAUSE_ENDS.finditer(text)] if found else []
        for (start, threat), weight in found.items():
            n = bisect_left(ends, start)
            if n not in read:
                read[n] = Clause(text, ends[n - 1] + 1 if n else 0, ends[n] if n < len(ends) else len(text))
            kind = read[n].kind(start, threat)
            if not threat or kind[1]:
                out.append((weight, kind))
        return out

    def score(self, text: str | None) -> float:
        """Chance that any clause is toxic; a text without matched clauses gets the floor."""
        clean = 1 - self.floor
        for weight, kind in self.clauses(text):
            clean *= 1 - weight * self.classes[kind]
        return 1 - clean


def _features(text: str) -> set[tuple[str, bool]]:
    words = {w for w in WORD.findall((text or "").lower()) if len(w) >= STEM_LENGTHS[0]}
    return {(w, True) for w in words} | {(w[:n], False) for w in words for n in STEM_LENGTHS if len(w) >= n}


def learn_grammar(rows: Sequence[tuple[str, int]]) -> Grammar:
    """Stems that cover the toxic texts and hardly occur in clean ones, the one that covers most first; then the clause classes."""
    toxic = list(dict.fromkeys(t for t, y in rows if y))
    shared = Counter(hash(f) for t in toxic for f in _features(t))
    shared = {f for f, n in shared.items() if n >= LEAST_SUPPORT}
    support: dict[tuple[str, bool], set[int]] = defaultdict(set)
    for i, text in enumerate(toxic):
        for f in _features(text):
            if hash(f) in shared:
                support[f].add(i)
    clean = Counter(f for t, y in rows if not y for f in _features(t) if f in support)
    support = {f: docs for f, docs in support.items() if clean[f] <= CLEAN_SHARE * len(docs)}
    grammar, all_of = Grammar(), {f: len(docs) for f, docs in support.items()}
    while support:
        best = max(support, key=lambda f: (len(support[f]) - 20 * clean[f], f[1], len(f[0]), f[0]))
        covered = set(support[best])
        if len(covered) < LEAST_SUPPORT:
            break
        grammar.stems[best] = (all_of[best] + 1) / (all_of[best] + clean[best] + 1.2)
        support = {f: left for f, docs in support.items() if len(left := docs - covered) >= LEAST_SUPPORT}
    grammar.automaton = None

    seen, bad, silent = Counter(), Counter(), [0, 0]
    for text, label in rows:
        kinds = {kind for _, kind in grammar.clauses(text)}
        if len(kinds) == 1:
            seen[next(iter(kinds))] += 1
            bad[next(iter(kinds))] += label
        elif not kinds:
            silent = [silent[0] + label, silent[1] + 1]
    grammar.classes = {k: (bad[k] + PRIOR_WORTH * p) / (seen[k] + PRIOR_WORTH) for k, p in PRIOR.items()}
    grammar.floor = min(0.3, (silent[0] + 0.5) / (silent[1] + 25))
    grammar.automaton = None
    return grammar


def is_held_out(doc_id: str | Column = "doc_id") -> Column:
    """A third of all documents, by checksum of their number, whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def fit_grammar(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Grammar:
    """Learn from at most `fit_rows` documents of either label (doc_id, toxic), drawn by a hash of doc_id.

    Held-out documents and null labels are left out; without labels the grammar is the one known beforehand.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(~is_held_out()).distinct()
    drawn = [labels.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows) for y in (0, 1)]
    drawn = F.broadcast(drawn[0].union(drawn[1]))
    rows = docs.select("doc_id", "text").join(drawn, "doc_id").where("text is not null").select("text", "toxic").collect()
    return learn_grammar(sorted((r.text, r.toxic) for r in rows))


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """Score (0 to 1) of every row's whole text: doc_id and score. Null and empty texts get the grammar's floor."""
    grammar.automaton = None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": np.array([grammar.score(t) for t in batch["text"]], float)})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the grammar learnt from the labelled ones that are not held out."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    grammar = fit_grammar(docs, read(spark, folder, "labels", "doc_id", "toxic"))
    return score_toxicity(docs, grammar).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
