"""Toxicity of documents by a weighted finite-state grammar.

A lexicon turns words into symbols: insults, threats, people addressed,
negations and verbs of reported speech.  Weighted transducers, composed into
one, read the symbols of a clause: each rewrites insults and threats within
reach of its opening word and adds a weight.  An insult aimed at somebody thus
weighs more than a bare one, and a negated or quoted one less.  The weights of
all matched clauses together give a document's score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.labelled import fit_logistic, held_out, sigmoid, training_sample
from branchlens.session import cut_lineage

WORD = re.compile(r"[^\W\d_]+")
CLAUSE = re.compile(r"[.!?;:\n]+")

#: Words of the grammar in English, German, French and Spanish.
PEOPLE = frozenset("you your they them he she him her du dich dir ihr euch sie tu toi vous ils elles tú usted ellos vosotros".split())
NEGATIONS = frozenset("not never no isn aren nicht nie kein keine pas jamais nunca jamás".split())
REPORTS = frozenset("said says wrote called quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó".split())
THREATS = frozenset("kill hurt stab shoot strangle töten erschießen schlagen tuer frapper étrangler matar golpear disparar".split())

INSULT, THREAT, PERSON, NEGATION, REPORT, OTHER = SYMBOLS = "ITPNR."
DONE = "-"  # an insult or threat that a transducer has dealt with
_MOST_KNOWN_WORDS = 1 << 18

Arcs = dict[tuple, tuple]  # (state, symbol) -> (state, output, weight)


def transducer(opener: str, reach: int, rewrite: dict[str, tuple[str, float]]) -> Arcs:
    """For ``reach`` symbols after ``opener``, each symbol in ``rewrite`` becomes
    another one and adds its weight; all others pass for nothing."""
    arcs = {}
    for state in range(reach + 1):
        for symbol in SYMBOLS + DONE:
            output, weight = rewrite.get(symbol, (symbol, 0.0)) if state else (symbol, 0.0)
            arcs[state, symbol] = (reach if symbol == opener else max(0, state - 1)), output, weight
    return arcs


def compose(first: Arcs, second: Arcs) -> Arcs:
    """One transducer that does what ``second`` does to the output of ``first``."""
    return {((a, b), symbol): ((to_a, second[b, between][0]), second[b, between][1], weight + second[b, between][2])
            for (a, symbol), (to_a, between, weight) in first.items() for b in {state for state, _ in second}}


#: A bare insult weighs 1 and a bare threat nothing, as "kill time" threatens nobody.
BARE = {INSULT: 1.0, THREAT: 0.0}
AFTER_NEGATION = transducer(NEGATION, 2, {INSULT: (DONE, -0.9), THREAT: (DONE, 0.0)})
AFTER_REPORT = transducer(REPORT, 8, {INSULT: (DONE, -0.7), THREAT: (DONE, 0.0)})
NEAR_PERSON = transducer(PERSON, 3, {INSULT: (DONE, 1.0), THREAT: (DONE, 2.0)})
FORWARD = compose(compose(AFTER_NEGATION, AFTER_REPORT), NEAR_PERSON)


def _run(arcs: Arcs, start: tuple | int, symbols: list[str]) -> tuple[list[str], float]:
    state, outputs, total = start, [], 0.0
    for symbol in symbols:
        state, output, weight = arcs[state, symbol]
        outputs.append(output)
        total += weight
    return outputs, total


def clause_weight(symbols: list[str]) -> float:
    """The weight of a clause.  People may stand on either side of an insult, so
    what is left is read backwards once more."""
    left, forward = _run(FORWARD, ((0, 0), 0), symbols)
    _, backward = _run(NEAR_PERSON, 0, left[::-1])
    return sum(BARE.get(symbol, 0.0) for symbol in symbols) + forward + backward


@dataclass
class Grammar:
    """``insults``: beginnings of words; ``slope`` and ``base`` turn the weight
    of a document's clauses into a probability."""

    insults: frozenset[str]
    slope: float = 0.0
    base: float = 0.0
    known: dict[str, str] = field(default_factory=dict, repr=False)

    def symbol(self, word: str) -> str:
        found = self.known.get(word)
        if found is None:
            found = (INSULT if not self.insults.isdisjoint(beginnings(word)) else THREAT if word in THREATS else PERSON if word in PEOPLE
                     else NEGATION if word in NEGATIONS else REPORT if word in REPORTS else OTHER)
            if len(self.known) >= _MOST_KNOWN_WORDS:
                self.known.clear()
            self.known[word] = found
        return found

    def weight(self, text: str | None) -> float:
        """Logarithm of the weight of all matched clauses."""
        text = (text or "").lower()
        serious = {w for w in set(WORD.findall(text)) if self.symbol(w) in BARE}
        total = 0.0
        if serious:
            for clause in CLAUSE.split(text):
                words = WORD.findall(clause)
                if not serious.isdisjoint(words):
                    total += clause_weight([self.symbol(w) for w in words])
        return math.log1p(total)

    def score(self, text: str | None) -> float:
        return float(sigmoid(self.slope * self.weight(text) + self.base))


def beginnings(word: str) -> list[str]:
    """Beginnings of a word by which it may be known: all from 3 to 10 letters,
    longer ones in growing steps, and the whole word."""
    lengths, n = list(range(3, min(len(word), 11))), 12
    while n < len(word):
        lengths.append(n)
        n += n // 2
    return [word[:n] for n in lengths] + ([word] if len(word) > 2 else [])


def _mark(text: str | None) -> int:
    """Equal for copies, and likely for near copies: the least hash of four words."""
    words = (text or "").split()
    return min((xxhash.xxh32_intdigest(" ".join(words[i:i + 4])) for i in range(max(1, len(words) - 3))), default=0)


def learn_insults(sample: DataFrame) -> frozenset[str]:
    """Beginnings of words that stand in toxic documents far more often than
    chance allows, given how many beginnings there are."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[int, Counter[str]] = {0: Counter(), 1: Counter()}
        for rows in batches:
            for text, label in zip(rows["text"], rows["label"]):
                seen[label].update({start for w in set(WORD.findall((text or "").lower())) for start in beginnings(w)})
        keys = list(seen[0].keys() | seen[1].keys())
        yield pd.DataFrame({"start": keys, "clean": [seen[0][k] for k in keys], "toxic": [seen[1][k] for k in keys]})

    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    if not clean or not toxic:
        return frozenset()
    counted = cut_lineage(sample.select("text", "label").mapInPandas(count, "start string, clean long, toxic long")
                          .groupBy("start").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    share = toxic / (clean + toxic)
    rate = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    # Twice the log-likelihood ratio against the share of toxic documents.
    surprise = 2 * (F.col("toxic") * F.log(rate / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - rate) / (1 - share))).otherwise(0.0))
    least = 2 * math.log(max(1, counted.where("toxic > 1").count()) / 0.05)
    best = (counted.where((F.col("toxic") > 0) & (rate > 0.8)).withColumn("surprise", surprise).where(F.col("surprise") >= least)
            .orderBy(F.desc("surprise"), F.desc(F.length("start")), "start").select("start").collect())  # from the bounded sample
    chosen: set[str] = set()
    within: set[str] = set()  # all beginnings of those chosen
    for (start,) in best:
        if start not in within and chosen.isdisjoint(beginnings(start)):
            chosen.add(start)
            within.update(beginnings(start))
    return frozenset(chosen)


def train(docs: DataFrame, labels: DataFrame, toxic_docs: int = 2000, clean_docs: int = 4000, label: str = "toxic") -> Grammar:
    """A grammar whose insults are learned, and its probabilities fitted, from at
    most so many labelled documents; of copies and most near copies one counts."""
    mark = F.pandas_udf(lambda texts: pd.Series([_mark(t) for t in texts], dtype="int64"), "long")
    sample = cut_lineage(training_sample(docs, labels, label, {1: toxic_docs, 0: clean_docs}).withColumn("mark", mark("text")).dropDuplicates(["mark", "label"]))
    grammar = Grammar(learn_insults(sample))
    weights = F.pandas_udf(lambda texts: pd.Series([grammar.weight(t) for t in texts], dtype=float), "double")
    rows = sample.select("doc_id", "label", weights("text").alias("weight")).toPandas().sort_values(["doc_id", "weight"])
    slope, base = fit_logistic(rows[["weight"]].to_numpy(float), rows["label"].to_numpy(float))
    grammar.slope, grammar.base = max(0.0, float(slope)), float(base)
    grammar.known.clear()
    return grammar


def with_toxicity(docs: DataFrame, grammar: Grammar, to: str = "score") -> DataFrame:
    """Adds the probability that a document is toxic, from its whole text.  A
    null or empty text has no clause and gets the score of a clean one."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([grammar.score(t) for t in texts], dtype=float)

    return docs.withColumn(to, scores("text"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """doc_id, held_out, score and predicted (score >= ``least``) for every row
    of ``docs``; learns from the rows that aren't held out."""
    scored = with_toxicity(docs.select("doc_id", "text"), train(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
