"""License notices in documents, by phrases and by similarity to notice templates.

Phrases are found wherever their words stand consecutively.  Templates are found by an exact
set-similarity join of text blocks with the templates: a block matches if it holds at least
the share ``threshold`` of a template's distinct words, and all of them where they are few:
there, one word such as "MIT" or "NC" tells licenses apart.  Blocks are the sentences within each
line, and also the sentences of each paragraph, since license files wrap notices over lines.

Template words are ordered by their frequency in all documents, rarest first.  A template of
n words that needs m of them must share one of its first n - m + 1 words with the block
(prefix filter), the block must have m words (length filter), and enough of the template
must remain from the first shared word on (position filter).  What passes is counted
exactly, so no match is missed.  The templates are few and travel inside the expressions:
documents are neither shuffled nor exploded for the join.

Null texts are empty ones: no words, no labels, score 0.  Each row is judged by itself.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every character but digits, ASCII letters and all beyond ASCII separates words.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
BLOCK_END = r"\n+|(?<=[.!?])[ \t\r]+"
WRAPPED_END = r"\n[ \t\r]*\n|(?<=[.!?])[ \t\r\n]+"

FEW_WORDS = 12  # templates of up to so many distinct words must be held whole

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices as the licenses ask for them, one sentence each.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("all-rights-reserved", "All rights reserved"),
]


def split_words(text: Column) -> Column:
    """Lower-case words in order; split() leaves an empty string where a text starts or ends with a gap."""
    return F.array_remove(F.split(F.lower(text), GAP + "+"), "")


def _phrase(words: str) -> str:
    """The phrase as whole words, in either case of A-Z, whatever separates them."""
    return rf"(?i)(?<!{LETTER})" + rf"{GAP}+".join(words.split()) + rf"(?!{LETTER})"


def ordered_templates(docs: DataFrame, templates: list[tuple[str, str]], threshold: float) -> list[dict]:
    """Each template's words, rarest in the corpus first, and how many of them a block needs."""
    spark = docs.sparkSession
    listed = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(templates)], "template int, text string")
    pairs = listed.select("template", F.explode(F.array_distinct(split_words(F.col("text")))).alias("word"))
    vocabulary = pairs.select("word").distinct()  # bounded by the templates, so safe to broadcast
    # Counts only decide the order of the words, so a plain split at spaces is enough.
    counts = (docs.select(F.explode(F.split(F.lower("text"), " ")).alias("word"))
              .join(F.broadcast(vocabulary), "word").groupBy("word").count())
    rows = pairs.join(counts, "word", "left").groupBy("template").agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word"))),
                    lambda x: x["word"]).alias("words")).collect()
    need = lambda n: n if n <= FEW_WORDS else ceil(threshold * n - 1e-9)
    return [{"label": templates[r["template"]][0], "words": r["words"], "need": need(len(r["words"]))}
            for r in sorted(rows, key=lambda r: r["template"])]


def _matches(text: Column, templates: list[dict], rare: list[str]) -> Column:
    """An array of (share, shared, label) for every block that matches a template."""
    literal = F.array(*[F.struct(
        F.lit(t["label"]).alias("label"), F.lit(t["need"]).alias("need"),
        F.array(*map(F.lit, t["words"])).alias("words"),
        F.array(*map(F.lit, t["words"][:len(t["words"]) - t["need"] + 1])).alias("prefix")) for t in templates])
    shortest = min(t["need"] for t in templates)
    blocks = F.filter(F.transform(F.array_union(F.split(text, BLOCK_END), F.split(text, WRAPPED_END)), split_words),
                      lambda b: (F.size(b) >= shortest) & F.exists(b, lambda w: w.isin(rare)))

    def compare(block: Column) -> Column:
        left = lambda t: F.size(t["words"]) + 1 - F.array_position(
            F.transform(t["words"], lambda w: F.array_contains(block, w)), True)
        near = F.filter(literal, lambda t: (F.size(block) >= t["need"]) & F.arrays_overlap(block, t["prefix"])
                        & (left(t) >= t["need"]))
        shared = lambda t: F.size(F.array_intersect(t["words"], block))
        # Of several templates in one block, such as CC BY within CC BY-NC, the closest names it.
        return F.array_max(F.transform(F.filter(near, lambda t: shared(t) >= t["need"]), lambda t: F.struct(
            (shared(t) / F.size(t["words"])).alias("share"), shared(t).alias("shared"), t["label"].alias("label"))))

    return F.array_compact(F.transform(blocks, compare))


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES,
         threshold: float = 0.8) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) for every row.

    ``score`` is the largest share of a template found, or 1 where a phrase stands.
    """
    ordered = ordered_templates(docs, templates, threshold)
    rare = sorted({w for t in ordered for w in t["words"][:len(t["words"]) - t["need"] + 1]})
    count = lambda column, pattern: (F.size(F.split(column, pattern)) - 1).cast("long")
    anywhere = "|".join(f"(?:{_phrase(p)})" for p in phrases)
    before = lambda reach: count(F.regexp_extract("_text", f"(?s)^({reach})(?:{anywhere})", 1), LETTER + "+")
    # Only texts with a phrase's longest word are searched for phrases, only texts with a rare word for notices.
    hint = reduce(or_, [F.lower("_text").contains(max(p.split(), key=len)) for p in phrases])
    some = F.col("n_base") > 0
    nothing = F.array().cast("array<string>")
    base = F.array_compact(F.array(*[
        F.when(F.regexp_like("_text", F.lit(_phrase(p))), F.lit(label)) for p, label in phrases.items()]))
    found = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
        .withColumn("_words", split_words(F.col("_text")))
        .select("doc_id", "_text", F.size("_words").cast("long").alias("n_words"),
                F.exists("_words", lambda w: w.isin(rare)).alias("_rare"))
        .withColumn("n_base", F.when(hint, count(F.col("_text"), anywhere)).otherwise(F.lit(0).cast("long")))
        .withColumn("_base", F.when(some, base).otherwise(nothing))
        .withColumn("_near", F.when(F.col("_rare"), _matches(F.col("_text"), ordered, rare)))
    )
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", "n_base", F.when(some, before(".*?")).alias("first_word"),
        F.when(some, before(".*")).alias("last_word"), listed(F.col("_base")).alias("base_labels"),
        listed(F.concat("_base", F.coalesce("_near.label", nothing))).alias("labels"),
        F.when(some, 1.0).otherwise(F.coalesce(F.array_max("_near.share"), F.lit(0.0))).alias("score"))
