"""License phrases, notices and whole license texts in documents, found by votes on diagonals.

Every pair of neighbouring words of every document is hashed and joined with the same pairs of the
templates. A hit votes for a diagonal: the document position minus the template position. A copied
passage gathers its votes on one diagonal, or on neighbouring ones where words were added or left
out; those are merged. Every word of a merged span is then held against its template: those that
belong to no common pair count against it, as do the template's words that the span lacks. A short
notice must also keep the words that change a license's meaning. Of overlapping spans the one that
shares most words with its template counts.
"""

from __future__ import annotations

import re
from collections import Counter
from importlib import resources
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.columns import let

# Phrases whose every occurrence counts, and the label each one stands for.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Common sentences of license notices; a span may differ from them in some words.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nd 4 0": "cc-by-nd",
    "licensed under cc by nc sa 4 0": "cc-by-nc-sa",
    "licensed under cc by nc nd 4 0": "cc-by-nc-nd",
    "licensed under cc by 4 0": "cc-by",
    "this work is licensed under a creative commons attribution noncommercial": "cc-by-nc",
    "this work is licensed under a creative commons attribution sharealike": "cc-by-sa",
    "this work is licensed under a creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "this work is licensed under a creative commons attribution": "cc-by",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "all rights reserved": "proprietary",
}
# Share of words that a span and its template must have in common.
NOTICE_SHARE = 0.8
# How far merged diagonals may be apart: so many words, or one for so many words of the template.
DRIFT, WORDS_PER_DRIFT = 2, 20
# Diagonals with a smaller share of the template's pairs are chance hits of common words.
DIAGONAL_SHARE = 0.05
# Words that make another license of a notice: a span must hold those of its template and no others.
QUALIFIERS = ("nc", "sa", "nd", "noncommercial", "non", "sharealike", "share", "noderivatives", "noderivs", "no", "not", "lesser", "affero")

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-case words: runs of ASCII letters, digits and all characters beyond ASCII.

    Lower-casing letters beyond ASCII too moves no word boundary and makes no phrase of ASCII
    letters that was none before, save through the Kelvin sign, which no template contains.
    """
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _BREAKS), lambda w: w != "")


def license_texts() -> dict[str, str]:
    """Whole license texts, and the notices that longer licenses prescribe, by label; without
    lines that name a copyright holder."""
    folder = resources.files("ledgerline.llm") / "license_texts"
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}


def _templates(spark: SparkSession, texts: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """The templates' word pairs ``(pair, found, at)``, and what to hold their spans against.

    A pair that a template repeats doesn't vote, since it would vote for several diagonals.
    """
    groups = [("phrase", PHRASES.items()), ("notice", NOTICES.items()), ("text", ((t, label) for label, t in texts.items()))]
    pairs, facts = [], []
    for kind, templates in groups:
        for text, label in templates:
            template, words = len(facts), re.split(_BREAKS, text.lower().strip())
            words = [w for w in words if w]
            times = Counter(pairwise(words))
            at = [i for i, pair in enumerate(pairwise(words)) if times[pair] == 1]
            drift = 0 if kind == "phrase" else max(DRIFT, len(words) // WORDS_PER_DRIFT)
            pairs += [(words[i], words[i + 1], (template, drift, int(len(at) * DIAGONAL_SHARE)), i) for i in at]
            n_words, length = len({*at, *(i + 1 for i in at)}), at[-1] - at[0] + 2
            qualifiers = [w for w in QUALIFIERS if w in words] if kind == "notice" else None
            facts.append((template, label, kind == "phrase", n_words, length, qualifiers, "attribution" in words))
    schema = "first string, second string, found struct<template: int, drift: int, fewest: int>, at int"
    hashed = spark.createDataFrame(pairs, schema).select(F.xxhash64("first", "second").alias("pair"), "found", "at")
    schema = "template int, label string, exact boolean, n_words int, length int, qualifiers array<string>, named boolean"
    return hashed, spark.createDataFrame(facts, schema).select("template", F.struct("*").alias("of"))


def _same_qualifiers(span: Column, qualifiers: Column) -> Column:
    """Whether a span holds the qualifiers of its notice and no others; true for other templates.
    The word after ``attribution`` and what may follow it belongs to the license's name too."""
    end = span["last"] + 1 + span["of"]["named"].cast("int")
    inside = F.filter(qualifiers, lambda q: (q["place"] >= span["first"]) & (q["place"] <= end))
    own = span["of"]["qualifiers"]
    held = F.transform(inside, lambda q: q["word"])
    return own.isNull() | ((F.size(F.array_except(held, own)) == 0) & (F.size(F.array_except(own, held)) == 0))


def _beats(one: Column, other: Column) -> Column:
    """Whether two spans overlap and the first has more words of its template, or a larger share."""
    overlap = (one["first"] <= other["last"]) & (other["first"] <= one["last"])
    better = (one["same"] > other["same"]) | ((one["same"] == other["same"]) & (one["share"] > other["share"]))
    return overlap & better


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", texts: dict[str, str] | None = None) -> DataFrame:
    """Licenses named or quoted in every document.

    ``texts`` are whole license texts by label, those of :func:`license_texts` if not given.

    Returns one row per id: ``n_words``; ``n_base``, the places where a phrase of ``PHRASES``
    stands; ``first_word`` and ``last_word``, the smallest and largest word position of such a
    place (from 0, null if there is none); their distinct labels in ``base_labels``; ``labels``,
    which adds those of notices and license texts found with small changes; and ``score``, the
    largest share of words that a span has in common with its template. Label lists are sorted and comma-joined, empty
    if nothing was found. Null and empty texts have no words and score 0. Copies of a row with the
    same id are counted as one document with the places of all. Other columns are ignored.
    """
    templates, facts = _templates(docs.sparkSession, license_texts() if texts is None else texts)
    # One entry per word pair, and one at position -1 that carries the number of words.
    entries = let(
        words(F.col(text_col)),
        lambda w: F.concat(
            F.array(F.struct(F.lit(-1).alias("at"), F.size(w).cast("bigint").alias("pair"), F.lit(None).cast("string").alias("word"))),
            F.transform(w, lambda x, i: F.struct(i.alias("at"), F.xxhash64(x, F.get(w, i + 1)).alias("pair"), x.alias("word"))),
        ),
    )
    pairs = docs.select(F.col(id_col).alias("id"), F.inline(entries).alias("place", "pair", "word"))
    qualifies = F.coalesce(F.col("word").isin(*QUALIFIERS), F.lit(False))
    hits = (
        pairs.join(F.broadcast(templates), "pair", "left")
        .where((F.col("place") == -1) | F.col("found").isNotNull() | qualifies)
        .select(
            "id",
            F.when(F.col("place") == -1, F.col("pair")).alias("n_words"),
            F.when(F.col("place") >= 0, F.col("found")).alias("found"),
            (F.col("place") - F.col("at")).alias("diagonal"),
            "at",
            "place",
            F.when(qualifies, F.struct("place", "word")).alias("qualifier"),
        )
        # What follows groups by document first, so it needs no other shuffle.
        .repartition("id")
    )
    votes = hits.groupBy("id", "found", "diagonal").agg(
        F.collect_set("at").alias("hit"),
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.collect_set("qualifier").alias("qualifiers"),
        F.max("n_words").alias("n_words"),
    )
    votes = votes.withColumn("found", F.when(F.size("hit") >= F.col("found.fewest"), F.col("found")))
    by_place = Window.partitionBy("id", "found").orderBy("diagonal")
    is_new = F.col("diagonal") - F.lag("diagonal").over(by_place) > F.col("found.drift")
    merged = (
        votes.withColumn("is_new", F.coalesce(is_new, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("is_new").over(by_place))
        .groupBy("id", "found", "span")
        .agg(
            F.min("diagonal").alias("start"),
            F.flatten(F.collect_list("hit")).alias("hit"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.flatten(F.collect_list("qualifiers")).alias("qualifiers"),
            F.max("n_words").alias("n_words"),
        )
    )
    # A pair vouches for both of its words. A span that is longer than its template has words of its
    # own; one that is shorter lacks words, also some that stand in no pair that votes.
    merged = merged.withColumn("same", F.size(F.array_union("hit", F.transform("hit", lambda at: at + 1))))
    merged = merged.withColumn("template", F.col("found.template")).join(F.broadcast(facts), "template", "left")
    longer = F.col("last") - F.col("first") + 2 - F.col("of.length")
    lacking = F.col("of.n_words") - F.col("same")
    other = F.greatest(longer, -longer - lacking, F.lit(0))
    share = F.when(F.col("of").isNotNull(), F.col("same") / (F.col("of.n_words") + other))
    base = F.col("of.exact") & (share == 1)
    notice = F.struct(share.alias("share"), "same", "first", "last", "of")
    listed = lambda labels: F.array_join(F.array_sort(labels), ",")
    spans = merged.groupBy("id").agg(
        F.max("n_words").alias("n_words"),
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start").cast("bigint"))).alias("first_word"),
        F.max(F.when(base, F.col("start").cast("bigint"))).alias("last_word"),
        F.collect_set(F.when(base, F.col("of.label"))).alias("base_labels"),
        F.collect_set(F.when(~F.col("of.exact") & (share >= NOTICE_SHARE), notice)).alias("notices"),
        F.flatten(F.collect_list("qualifiers")).alias("qualifiers"),
        F.coalesce(F.max(share), F.lit(0.0)).alias("score"),
    )
    spans = spans.withColumn("notices", F.filter("notices", lambda s: _same_qualifiers(s, F.col("qualifiers"))))
    best = F.filter("notices", lambda s: ~F.exists("notices", lambda o: _beats(o, s)))
    return spans.select(
        F.col("id").alias(id_col),
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        listed(F.col("base_labels")).alias("base_labels"),
        listed(F.array_union("base_labels", F.transform(best, lambda s: s["of"]["label"]))).alias("labels"),
        "score",
    )
