"""License scan by an exact set-similarity join.

Short phrases are found where their words stand one after another. Beyond that, every text
block that holds nearly all words of a license template is found by a join on words: words
are ordered from the rarest of the corpus to the most frequent, and a block and a template can
only be alike enough if they share one of their first few words (prefix filter), if the block
has enough words (length filter) and if enough words follow the shared one (positional filter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Digits, letters and everything outside ASCII make words.
_LETTER = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
_WORD = f"{_LETTER}+"
_APART = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Notices and opening sentences of widely used licenses.
TEMPLATES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "licensed under cc by nc 4 0": "cc-by-nc",
}
CONTAINED = 0.9  # the share of a template's words that a block must hold


def words(text: Column | str) -> Column:
    """The lower-cased words of a text (A-Z only are lower-cased)."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(_WORD), F.lit(0))


def phrase_places(found: Column, phrase: str) -> Column:
    """Where a phrase's words stand one after another, as word numbers from 0."""
    parts = phrase.split()
    starts = F.sequence(F.lit(0), F.size(found) - len(parts))
    here = lambda i: F.slice(found, i + 1, F.lit(len(parts))) == F.array(*map(F.lit, parts))
    return F.when(F.size(found) >= len(parts), F.filter(starts, here)).otherwise(F.array().cast("array<int>"))


def template_matches(docs: DataFrame, templates: dict[str, str] = TEMPLATES, contained: float = CONTAINED) -> DataFrame:
    """For each document (doc_id, text_hash) with a block like a template: label and the largest share of its words held.

    Blocks are stretches of twice a template's length that overlap by half, so every passage
    as long as the template lies within one.
    """
    spark = docs.sparkSession
    vocabulary = sorted({w for t in templates for w in t.split()})
    known = F.array(*map(F.lit, vocabulary))
    # How many documents have each word of the templates, whatever the templates' number a small table.
    counts = docs.select(F.explode(F.array_intersect(words("text"), known)).alias("word")).groupBy("word").count().collect()
    frequent = {r["word"]: r["count"] for r in counts}
    rank = {w: k for k, w in enumerate(sorted(vocabulary, key=lambda w: (frequent.get(w, 0), w)))}
    sets = []
    for number, (text, label) in enumerate(templates.items()):
        ranks = sorted({rank[w] for w in text.split()})
        least = -int(-contained * len(ranks) // 1)
        sets.append((number, label, len(text.split()), ranks, len(ranks), least))
    known_sets = spark.createDataFrame(sets, "template int, label string, length int, ranks array<int>, n int, least int")
    rare = sorted({w for w, r in rank.items() if any(r in s[3][: s[4] - s[5] + 1] for s in sets)})

    # Only documents with a word of some template's prefix can have a block like it.
    ranks = F.create_map(*[F.lit(x) for w in vocabulary for x in (w, rank[w])])
    marked = docs.where(F.col("text").rlike(f"(?i)(?<!{_LETTER})(?:{'|'.join(rare)})(?!{_LETTER})"))
    tokens = marked.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(words("text")).alias("at", "word")).where(F.col("word").isin(vocabulary))
    lengths = F.explode(F.array(*[F.lit(n) for n in sorted({s[2] for s in sets})]))
    placed = tokens.select("doc_id", "text_hash", "at", F.element_at(ranks, F.col("word")).alias("rank"), lengths.alias("length"))
    in_block = placed.withColumn("block", F.explode(F.array(F.floor(F.col("at") / F.col("length")), F.floor(F.col("at") / F.col("length")) - 1)))
    # A block holds at most twice a template's words, so these sets are small.
    blocks = in_block.groupBy("doc_id", "text_hash", "length", "block").agg(F.array_sort(F.collect_set("rank")).alias("held"))

    least_of_length = known_sets.groupBy("length").agg(F.min("least").alias("fewest"))
    heads = blocks.join(F.broadcast(least_of_length), "length").where(F.size("held") >= F.col("fewest"))  # a row for each template
    heads = heads.select("*", F.posexplode(F.slice("held", F.lit(1), F.size("held") - F.col("fewest") + 1)).alias("i", "rank"))
    prefixes = known_sets.select("*", F.posexplode(F.slice("ranks", F.lit(1), F.col("n") - F.col("least") + 1)).alias("j", "rank"))
    enough = (F.size("held") >= F.col("least")) & (F.least(F.size("held") - F.col("i"), F.col("n") - F.col("j")) >= F.col("least"))
    pairs = heads.join(F.broadcast(prefixes), ["length", "rank"]).where(enough)
    shared = F.size(F.array_intersect("held", "ranks"))
    return pairs.where(shared >= F.col("least")).groupBy("doc_id", "text_hash", "label").agg(F.max(shared / F.col("n")).alias("share"))


def licensed(docs: DataFrame, *, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: its words, where the phrases stand, the labels of phrases and templates, and a score.

    Columns: doc_id, n_words, n_base (places of all phrases), first_word and last_word (the
    smallest and largest place, null without any), base_labels, labels, score (1 with a
    phrase, else the largest share of a template's words in one block, 0 without). Null and
    empty texts have no words. Rows with equal key and text have equal results.
    """
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    found = template_matches(docs).groupBy("doc_id", "text_hash").agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
    phrase = F.col("text").rlike("(?i)" + "|".join(p.replace(" ", _APART) for p in PHRASES))
    places = {label: phrase_places(F.col("words"), p) for p, label in PHRASES.items()}
    none = F.array().cast("array<int>")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("bigint").alias("n_words"), F.when(phrase, words("text")).alias("words"))
    rows = rows.select("doc_id", "text_hash", "n_words", *(F.when(F.col("words").isNotNull(), p).otherwise(none).alias(label) for label, p in places.items()))
    every = F.concat(*(F.col(f"`{label}`") for label in places))
    base = F.array_compact(F.array(*(F.when(F.size(F.col(f"`{label}`")) > 0, F.lit(label)) for label in places)))
    rows = rows.select("doc_id", "text_hash", "n_words", every.alias("every"), base.alias("base"))
    same = (F.col("a.doc_id").eqNullSafe(F.col("b.doc_id"))) & (F.col("a.text_hash") == F.col("b.text_hash"))
    joined = rows.alias("a").join(found.alias("b"), same, "left")
    listed = lambda c: F.array_join(F.array_sort(F.array_distinct(c)), ",")
    return joined.select(
        "a.doc_id", "n_words", F.size("every").cast("bigint").alias("n_base"), F.array_min("every").cast("bigint").alias("first_word"), F.array_max("every").cast("bigint").alias("last_word"),
        listed(F.col("base")).alias("base_labels"), listed(F.concat("base", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
