"""Secrets in documents: pattern rules behind a trigram index.

From each rule's pattern follow trigrams that any match must contain, as
alternatives of sets.  The index says which of these trigrams a text has, and
only texts whose postings satisfy a rule's query are searched with its
pattern.  Rules without such trigrams search every text.  Everything runs as
DataFrame operations.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchlens.llm.columns import unused_name
from branchlens.session import cut_lineage


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what stands before the value, the characters of the
    value, and how many it has at least.  With ``takes_short``, a value that is
    too short isn't reported but still uses up its text."""

    kind: str
    before: str
    value: str
    least: int
    takes_short: bool = False
    base: bool = False

    @property
    def pattern(self) -> str:
        return f"({self.before})({self.value}{{{1 if self.takes_short else self.least},}})"

    @property
    def masked_pattern(self) -> str:
        return f"({self.before}){self.value}{{{self.least},}}"


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]", 8, takes_short=True, base=True),
    Rule("access", "AKIA", "[A-Z0-9]", 12, base=True),
    Rule("hex", "", "[0-9a-f]", 32, base=True),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", r"[A-Za-z0-9+/=\s]", 1),
    Rule("code_host", "gh[pousr]_", "[A-Za-z0-9]", 36),
    Rule("chat", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    Rule("cloud_key", "AIza", "[0-9A-Za-z_-]", 35),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]", 1),
)


def literal_runs(pattern: str) -> list[list[str]]:
    """Alternatives of a pattern, each as the lower-cased literal strings that
    a match contains one after another.  Anything that isn't literal ends a string."""
    kinds, gap = re._parser, "\0"

    def runs(node) -> set[str]:
        texts = {""}
        for what, value in node:
            if what == kinds.LITERAL:
                more = {chr(value).lower()}
            elif what == kinds.IN and len(value) <= 8 and all(kind == kinds.LITERAL for kind, _ in value):
                more = {chr(code).lower() for _, code in value}
            elif what == kinds.SUBPATTERN:
                more = runs(value[3])
            elif what == kinds.BRANCH:
                more = set().union(*(runs(option) for option in value[1]))
            elif what == kinds.MAX_REPEAT and value[:2] == (0, 1) and value[2][0][0] == kinds.LITERAL:
                more = runs(value[2]) | {""}
            else:
                more = {gap}
            texts = {a + b for a, b in product(texts, more)}
        return texts

    return [[part for part in text.split(gap) if part] for text in sorted(runs(kinds.parse(pattern)))]


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of trigrams: a text with a match has all of at least one set.
    None if some match needs no trigram."""
    sets = {frozenset(run[i:i + 3] for run in runs for i in range(len(run) - 2)) for runs in literal_runs(pattern)}
    smallest = [s for s in sets if not any(other < s for other in sets)]
    return None if frozenset() in sets else sorted(smallest, key=sorted)


def _with_candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> tuple[DataFrame, list[Column]]:
    """Adds a column of postings, the numbers of the needed trigrams that a text
    has, and gives for each rule whether the text must be searched."""
    low, postings = unused_name(docs, "low"), unused_name(docs, "postings")
    queries = [trigram_query(rule.pattern) for rule in rules]
    grams = sorted({gram for query in queries for grams in query or () for gram in grams})
    docs = (docs.withColumn(low, F.lower("text"))
            .withColumn(postings, F.array_compact(F.array(*[F.when(F.contains(F.col(low), F.lit(gram)), F.lit(i)) for i, gram in enumerate(grams)]))).drop(low))
    has = {gram: F.array_contains(postings, i) for i, gram in enumerate(grams)}
    return docs, [reduce(or_, [reduce(and_, [has[g] for g in sorted(s)]) for s in query]) if query else F.lit(True) for query in queries]


def _parts(rule: Rule) -> Column:
    """For each match: the text before it since the last one, the match, and
    its value; at the end the text after the last match, with nulls."""
    pattern = F.lit(rule.pattern)
    return F.arrays_zip(F.split("text", rule.pattern, -1).alias("before"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
                        F.regexp_extract_all("text", pattern, F.lit(2)).alias("value"))


_MEASURED = "array<struct<rule:int,at:int,before:int,length:int,counts:boolean>>"


def _measured(rule: Rule, number: int) -> Column:
    """The rule's parts by length alone."""
    return F.transform(_parts(rule), lambda x, i: F.struct(
        F.lit(number).alias("rule"), i.alias("at"), F.length(x["before"]).alias("before"), F.length(x["match"]).alias("length"),
        (F.length(x["value"]) >= rule.least).alias("counts"))).cast(_MEASURED)


def secret_scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document with the places of the secrets in its whole text.

    Matches of one rule don't overlap and are taken from left to right.  A
    span is kind:start:end in characters from 0, the end exclusive; spans are
    ordered by start, then as the rules are listed, and comma-joined.  Returns
    doc_id, ``n_<kind>`` for each base rule, ``base_spans`` and ``spans``.
    A null text counts as an empty one; repeated rows stay repeated.
    """
    docs, candidate = _with_candidates(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), rules)
    found = F.concat(*[F.when(searched, _measured(rule, n)).otherwise(F.array().cast(_MEASURED))
                       for n, (rule, searched) in enumerate(zip(rules, candidate))])
    files = cut_lineage(docs.select(F.monotonically_increasing_id().alias("file"), "doc_id",
                                    F.filter(found, lambda x: x["length"].isNotNull()).alias("found")))
    so_far = Window.partitionBy("file", "rule").orderBy("at")
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    spans = (files.where(F.size("found") > 0).select("file", F.inline("found"))
             .withColumn("end", F.sum(F.col("before") + F.col("length")).over(so_far)).where("counts")
             .select("file", F.struct((F.col("end") - F.col("length")).alias("start"), "rule", "end").alias("span")))
    base = [n for n, rule in enumerate(rules) if rule.base]

    def joined(listed: Column) -> Column:
        return F.array_join(F.transform(listed, lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    by_file = spans.groupBy("file").agg(F.array_sort(F.collect_list("span")).alias("all"),
                                        *[F.count_if(F.col("span.rule") == n).alias(f"n_{rules[n].kind}") for n in base])
    return files.join(by_file, "file", "left").select(
        "doc_id", *[F.coalesce(f"n_{rules[n].kind}", F.lit(0)).alias(f"n_{rules[n].kind}") for n in base],
        F.coalesce(joined(F.filter("all", lambda s: s["rule"].isin(base))), F.lit("")).alias("base_spans"),
        F.coalesce(joined(F.col("all")), F.lit("")).alias("spans"))


def without_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with every secret value replaced by its kind in brackets.

    What stands before the value stays.  The rules apply in their order, each
    to the text that the previous one left.  Other columns, null texts and
    texts without secrets stay as they are; ``n_chars`` follows the new text
    where there is such a column.
    """
    columns = docs.columns
    searched, candidate = _with_candidates(docs, rules)
    indexed = [trigram_query(rule.pattern) is not None for rule in rules]

    def masked(text: Column, through_index: bool) -> Column:
        for rule, by_index in zip(rules, indexed):
            if by_index == through_index:
                text = F.regexp_replace(text, rule.masked_pattern, f"$1[{rule.kind}]")
        return text

    some = reduce(or_, [c for c, by_index in zip(candidate, indexed) if by_index], F.lit(False))
    cleaned = searched.withColumn("text", masked(F.when(some, masked(F.col("text"), True)).otherwise(F.col("text")), False))
    if "n_chars" in columns:
        cleaned = cleaned.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return cleaned.select(columns)
