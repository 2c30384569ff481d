"""Licence passages in documents, found with a positional index of rare words.

The index holds the place of every licence word of every file, with the word
after it.  A template's rarest word in the corpus leads to the places where the
template may stand; the other words must then stand at the same distances as in
the template, and its key phrase must stand there word for word.  Everything
runs as DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchlens.session import cut_lineage

#: Words are runs of letters, digits and anything that isn't ASCII, in lower-cased text.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence passage, and the phrase in it that must stand there whole, by
    default all of it.  Plain templates are the bare names of the most common
    licences.  Common words (NOT_INDEXED) in a key phrase stand alone between others."""

    label: str
    passage: str
    key: str = ""
    plain: bool = False


TEMPLATES = (
    Template("mit", "mit license", plain=True),
    Template("apache", "apache license", plain=True),
    Template("gpl", "general public license", plain=True),
    Template("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "hereby granted free"),
    Template("mit-text", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software", "permission notice shall"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("apache-2.0", "you may not use this file except in compliance with the license", "file except in compliance"),
    Template("gpl-2.0", "gnu general public license version 2"),
    Template("gpl-3.0", "gnu general public license version 3"),
    Template("gpl-text", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the "
             "free software foundation", "gnu general public license as published"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("mpl-2.0", "mozilla public license version 2 0"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Template("bsd", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software",
             "endorse or promote products derived"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose", "use copy modify"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Template("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Template("cc-by-nd-4.0", "licensed under cc by nd 4 0", "cc by nd 4 0"),
    Template("all-rights-reserved", "all rights reserved"),
)

#: Too common in any text to be worth a place in the index.
NOT_INDEXED = frozenset("a and any are as be by can for in into is it its may not of or the this to under with without you".split())


def _postings(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """(template, label, plain, word, offset, key, then), one row per indexed word
    of a template.  ``then`` is the common word that must follow in the key phrase."""
    rows = []
    for number, t in enumerate(templates):
        words, key = t.passage.split(), (t.key or t.passage).split()
        start = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        common = [i for i in range(start, start + len(key)) if words[i] in NOT_INDEXED]
        if start in common or any(i + 1 in common for i in common):
            raise ValueError(f"the key phrase of {t.label} begins with a common word or holds two in a row")
        rows += [F.struct(F.lit(number).alias("template"), F.lit(t.label).alias("label"), F.lit(t.plain).alias("plain"), F.lit(w).alias("word"),
                          F.lit(i).alias("offset"), F.lit(start <= i < start + len(key)).alias("key"),
                          F.lit(words[i + 1] if i + 1 in common else None).cast("string").alias("then"))
                 for i, w in enumerate(words) if w not in NOT_INDEXED]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _joined(values: Column) -> Column:
    return F.coalesce(F.array_join(F.array_sort(F.collect_set(values)), ","), F.lit(""))


def license_scan(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, least_share: float = 0.8) -> DataFrame:
    """One row per document with the licences that its whole text names.

    n_words; n_base, first_word and last_word: number, first and last place
    (in words from 0) of plain licence names; base_labels and labels: distinct,
    sorted and comma-joined labels of the plain names and of all templates;
    score: the largest share of a template's word weights found in place.

    A template counts with all words of its key phrase and ``least_share`` of
    its weights in place.  Word weights are inverse document frequencies over
    all documents.  A null text counts as an empty one; texts without licence
    get empty labels, null places and score 0.  Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    postings = _postings(spark, templates)
    vocabulary = sorted({w for t in templates for w in t.passage.split()} - NOT_INDEXED)
    # One row per indexed word, and one for the start of every file.
    places = cut_lineage(
        docs.select(F.monotonically_increasing_id().alias("file"), "doc_id",
                    F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD), F.lit(0)).alias("words"))
        .select("file", "doc_id", "words", F.size("words").cast("long").alias("n_words"), F.posexplode_outer("words").alias("place", "word"))
        .where((F.coalesce("place", F.lit(0)) == 0) | F.col("word").isin(vocabulary))
        .select("file", "doc_id", "n_words", "place", "word", F.get("words", F.col("place") + 1).alias("after")))
    files = places.where("coalesce(place, 0) = 0").select("file", "doc_id", "n_words")
    held = places.where(F.col("word").isin(vocabulary)).select("file", "place", "word", "after")

    frequency = held.groupBy("word", "file").agg(F.lit(1)).groupBy("word").agg(F.count("*").alias("files"))  # one row per indexed word
    weighed = (postings.join(F.broadcast(frequency), "word", "left")
               .withColumn("weight", F.log((files.count() + 1) / (F.coalesce("files", F.lit(0)) + 0.5))))
    of_template = Window.partitionBy("template")
    weighed = (weighed.withColumn("share", F.col("weight") / F.sum("weight").over(of_template))
               .withColumn("keys", F.count_if("key").over(of_template))
               .withColumn("rarest", F.row_number().over(of_template.orderBy(F.desc("key"), F.desc("weight"), "offset")) == 1))

    # The rarest words come first: a template without its own in a file is not looked up there.
    candidates = held.join(F.broadcast(weighed.where("rarest").select("word", "template")), "word").select("file", "template").distinct()
    found = (held.join(F.broadcast(weighed), "word").join(candidates, ["file", "template"], "left_semi")
             .groupBy("file", "template", "label", "plain", "keys", (F.col("place") - F.col("offset")).alias("start"))
             .agg(F.sum("share").alias("share"), F.count_if(F.col("key") & (F.col("then").isNull() | (F.col("then") == F.col("after")))).alias("found_keys"))
             .withColumn("whole", (F.col("found_keys") == F.col("keys")) & (F.col("share") >= least_share)))
    named = F.col("whole") & F.col("plain")
    summary = found.groupBy("file").agg(
        F.count_if(named).alias("n_base"), F.min(F.when(named, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(named, F.col("start"))).cast("long").alias("last_word"),
        _joined(F.when(named, F.col("label"))).alias("base_labels"), _joined(F.when(F.col("whole"), F.col("label"))).alias("labels"),
        F.least(F.lit(1.0), F.max("share")).alias("score"))
    return (files.join(summary, "file", "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
                    F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))
