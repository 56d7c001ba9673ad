"""Find license notices in texts.

Texts are cut into overlapping windows of words.  MinHash values retrieve the templates that a
window may hold; whether a template is there is then decided on its exact word shingles.  A
band is one MinHash value: with BANDS of them, a window that shares a fifth of its shingles with
a template misses it with a probability of 0.8 ** 48, or one in 45,000.  Only windows with
a word that no match can do without are hashed, so most texts are read once and dropped.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framesight.llm.barrier import with_computed

WINDOW, STRIDE, SHINGLE, BANDS = 16, 8, 3, 48
CONTAINMENT = 0.8

# Usual notices by licence.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+"), F.lit(0))


def shingles_of(words: Column) -> Column:
    """Distinct runs of SHINGLE words; none if there are fewer words."""
    starts = F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(1), F.size(words) - SHINGLE + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(words, i, SHINGLE), " ")))


def windows_of(words: Column) -> Column:
    """Start (from 0) of each window; the last one reaches the end of the text."""
    return F.sequence(F.lit(0), F.greatest(F.size(words) - WINDOW + STRIDE - 1, F.lit(0)), F.lit(STRIDE))


def bands_of(shingles: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(
        k, F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, k)))))


def needed_words(templates: list[tuple[str, str]]) -> list[str]:
    """Words of which every text that holds a template has at least one.

    For each template its longest words are taken until fewer shingles than a match needs are
    left without one.
    """
    needed = set()
    for _, text in templates:
        words = re.findall("[a-z0-9]+", text.lower())
        shingles = {tuple(words[i:i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)}
        taken: set[str] = set()
        for word in sorted(set(words), key=lambda w: (-len(w), w)):
            if sum(not taken & set(s) for s in shingles) < CONTAINMENT * len(shingles):
                break
            taken.add(word)
        needed |= taken
    return sorted(needed)


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """One row for every licence notice found in a document: doc_id, license, notice, containment, n_windows (how many windows led to it).

    ``containment`` is the share of the notice's shingles found together, at least CONTAINMENT.
    ``templates`` are pairs of a licence and a notice of SHINGLE words or more; shorter ones match
    nothing.  So do null texts.  Rows with equal doc_id count as one document.
    """
    spark = docs.sparkSession
    longest = max([len(t.split()) for _, t in templates], default=0) + WINDOW
    known = spark.createDataFrame(templates, "license string, notice string").withColumn("words", words_of(F.col("notice")))
    known = known.withColumn("wanted", shingles_of(F.col("words"))).filter(F.size("wanted") > 0)
    needed = needed_words(templates)
    index = (known.select("license", "notice", "wanted", F.explode(windows_of(F.col("words"))).alias("at"), "words")
             .withColumn("piece", shingles_of(F.slice("words", F.col("at") + 1, WINDOW))).filter(F.size("piece") > 0)
             .select("license", "notice", "wanted", F.explode(bands_of(F.col("piece"))).alias("band")))

    # A window goes on only if it has one of the needed words; the text's words stay behind.
    anchors = F.array(*map(F.lit, needed)).cast("array<string>")
    near = F.filter(windows_of(F.col("words")), lambda at: F.arrays_overlap(F.slice("words", at + 1, WINDOW), anchors))
    cut = F.transform(near, lambda at: F.struct(
        at.alias("at"), F.array_join(F.slice("words", at + 1, WINDOW), " ").alias("window"),
        F.slice("words", F.greatest(at + 1 - longest, F.lit(1)), WINDOW + 2 * longest).alias("around")))
    anywhere = "(?i)(?<![a-z0-9])(?:" + "|".join(needed or [r"\b\B"]) + ")(?![a-z0-9])"
    windows = (with_computed(docs.filter(F.col("text").rlike(anywhere)).select(F.col("doc_id").cast("bigint"), "text"), words=words_of(F.col("text")))
               .select("doc_id", cut.alias("cut")).select("doc_id", F.explode("cut").alias("w")).select("doc_id", "w.*"))
    # Windows that many documents share are looked up once.
    retrieved = (with_computed(windows.select("window").distinct(), shingles=shingles_of(F.split("window", " "))).filter(F.size("shingles") > 0)
                 .select("window", F.explode(bands_of(F.col("shingles"))).alias("band"))
                 .join(index, "band").select("window", "license", "notice", "wanted").distinct())
    share = F.size(F.array_intersect("wanted", shingles_of(F.col("around")))) / F.size("wanted")
    return (windows.join(retrieved, "window").withColumn("containment", share).filter(F.col("containment") >= CONTAINMENT)
            .groupBy("doc_id", "license", "notice").agg(F.max("containment").alias("containment"), F.count_distinct("at").alias("n_windows")))
