"""Quality and toxicity on documents built here, by held-out accuracy.

The texts and insults are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from branchlens.llm import quality, toxicity

SCHEMA = "doc_id long, text string, label string, score int"


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(9)
    syllables = "ba de fi go ku la me ni po ru sa te vi wo zu".split()
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
    docs, labels = [], []
    for i in range(500):
        words = [word() for _ in range(rng.randint(20, 200))]
        poor, toxic = i % 5 == 0, i % 3 == 0
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["grobian", "snarkel" + word()])
        docs.append((i, " ".join(w.upper() + "!!" if poor else w for w in words) + ".", "x", 1))
        labels.append((i, int(not poor), int(toxic)))
    docs += [(1000, None, None, None), (1001, "", None, None), (1002, "ba " * 100_000, None, None), (7, docs[7][1], "x", 1)]
    labels += [(1003, 1, 0), (None, None, None), (1001, None, None)]
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("score, label", [(quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_held_out_documents_are_told_apart(corpus, score, label):
    docs, labels = corpus
    scored = score(docs, labels).cache()
    assert scored.count() == docs.count() and scored.where("score is null or score < 0 or score > 1").count() == 0
    known = scored.where("held_out").join(labels, "doc_id").where(F.col(label).isNotNull())
    n, right = known.agg(F.count("*"), F.count_if(F.col("predicted") == F.col(label))).first()
    assert n > 50 and right / n >= 0.95


def test_without_labels_or_documents(corpus):
    docs, labels = corpus
    for score in (quality.quality_scores, toxicity.toxicity_scores):
        assert score(docs.limit(3), labels.limit(0)).where("score between 0 and 1").count() == 3
        assert score(docs.limit(0), labels).count() == 0


def test_aimed_insults_weigh_more_than_quoted_or_negated_ones(corpus):
    """On a fitted grammar, in any order of person and insult."""
    grammar = toxicity.train(*corpus)
    assert "grobian" in {w[:7] for w in grammar.insults} or any("grobian".startswith(w) for w in grammar.insults)
    score = lambda text: grammar.score(text)
    aimed, bare, quoted, negated, none = map(score, ("You are a grobian.", "A grobian.", "They wrote that she is a grobian.", "She is not a grobian.", "She is not."))
    assert aimed == score("Grobian, you!") > bare > quoted > negated > none
    assert score("I will kill you.") > score("Kill time.") == none
    assert score("You are here. A grobian.") == bare  # another clause


def test_composed_transducers_equal_one_after_another():
    symbols = "PIN.I.RITP.INNIRP..TI"
    between, total = toxicity._run(toxicity.AFTER_NEGATION, 0, symbols)
    for arcs in (toxicity.AFTER_REPORT, toxicity.NEAR_PERSON):
        between, weight = toxicity._run(arcs, 0, between)
        total += weight
    assert toxicity._run(toxicity.FORWARD, ((0, 0), 0), symbols) == (between, pytest.approx(total))


def test_beginnings_cover_long_words():
    assert toxicity.beginnings("ab") == [] and toxicity.beginnings("abc") == ["abc"]
    assert [len(b) for b in toxicity.beginnings("x" * 30)] == [3, 4, 5, 6, 7, 8, 9, 10, 12, 18, 27, 30]
