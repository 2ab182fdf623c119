"""License statements in texts, found by an exact join of text blocks with license templates.

A text is cut into overlapping blocks of words, so that every stretch as long as a template lies whole in one
of them. A block meets a template if it holds nearly all of the template's different words. The join is exact:

1. The templates' words are put in order of how many texts have them, the rarest first.
2. A block that meets a template has one of the template's first few words in that order (its prefix).
   Only blocks with such a word are looked at, and joined with the templates by it.
3. Blocks with too few template words are left out, and so are pairs where too few words come
   after the shared one in the order.
4. The overlap of the pairs that are left is counted.

All of it runs as DataFrame expressions. Texts are read twice: to count words, and to cut blocks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.corpus import documents
from rivulet.session import scratch_dir

#: Phrases that name a license, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Statements and notices by which texts are put under a license, and their labels. None of them may hold all the words of
#: another. The short form of CC BY is left out for that reason.
TEMPLATES = [
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0."),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
]
#: Share of a template's different words that a block must hold.
CONTAINMENT = 0.9
#: What parts words, in lower case: all ASCII characters but letters and digits.
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def license_words(text: Column) -> Column:
    """The words of a text in small letters; none for null or blank text.

    The Kelvin sign is the only other character whose small form is an ASCII letter, so it is taken out first.
    """
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212A"), F.lit("é")))
    return F.filter(F.split(lower, _GAPS), lambda w: w != "")


def phrase_places(words: Column) -> Column:
    """Where the phrases start, as structs of word number and label."""
    def starts(phrase: str) -> Column:
        first, *rest = phrase.split()
        at = F.filter(F.transform(words, lambda w, i: F.when(w == first, i)), lambda i: i.isNotNull())
        follows = lambda i: reduce(lambda a, b: a & b, [F.coalesce(F.get(words, i + k + 1) == w, F.lit(False))
                                                        for k, w in enumerate(rest)])
        return F.transform(F.filter(at, follows), lambda i: F.struct(i.alias("at"), F.lit(PHRASES[phrase]).alias("label")))
    return F.concat(*map(starts, PHRASES))


def template_table(spark: SparkSession, templates: list[tuple[str, str]], containment: float) -> DataFrame:
    """``template``, ``label``, its different ``tokens``, the ``need`` of them, and the block ``width``: a power of two."""
    rows = spark.createDataFrame([(k, *t) for k, t in enumerate(templates)], "template int, label string, text string")
    words = license_words(F.col("text"))
    width = F.pow(F.lit(2), F.ceil(F.log2(F.size(words)))).cast("int")
    need = F.ceil(F.lit(str(containment)).cast("decimal(4,3)") * F.size(F.array_distinct(words))).cast("int")
    return rows.select("template", "label", F.array_distinct(words).alias("tokens"), need.alias("need"), width.alias("width"))


def ranked_templates(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """``templates`` with their tokens in the order of the number of texts that have them, the rarest first.

    ``ranked`` lists each token with its place in the order of all templates' tokens.
    """
    vocabulary = templates.select(F.explode("tokens").alias("token")).distinct()
    seen = docs.select(F.explode(F.array_distinct(license_words(F.col("text")))).alias("token"))
    counts = seen.join(F.broadcast(vocabulary), "token").groupBy("token").count()
    texts = vocabulary.join(counts, "token", "left").select("token", F.coalesce("count", F.lit(0)).alias("texts"))
    order = texts.agg(F.array_sort(F.collect_list(F.struct("texts", "token"))).alias("order"))  # a row for each template word
    ranks = order.select(F.posexplode("order").alias("rank", "x")).select("rank", "x.token")
    listed = templates.select("template", F.explode("tokens").alias("token")).join(ranks, "token").groupBy("template").agg(
        F.array_sort(F.collect_list(F.struct("rank", "token"))).alias("ranked"))
    return templates.join(listed, "template").drop("tokens")


def blocks(words: Column, keys: list[str], width: int) -> Column:
    """Blocks of ``2 * width`` words, one starting every ``width``, that have one of the ``keys``; each with its different words."""
    found = F.filter(F.transform(words, lambda w, i: F.when(w.isin(keys), (i / width).cast("int"))), lambda b: b.isNotNull())
    numbers = F.array_distinct(F.flatten(F.transform(found, lambda b: F.array(F.greatest(b - 1, F.lit(0)), b))))
    return F.transform(numbers, lambda b: F.struct(
        F.lit(width).alias("width"), F.array_distinct(F.slice(words, b * width + 1, F.lit(2 * width))).alias("tokens")))


def matches(found: DataFrame, ranked: DataFrame) -> DataFrame:
    """``row``, ``label`` and ``share`` of each template that a block of ``found`` (``row``, ``blocks``) meets."""
    ranks = ranked.select(F.explode("ranked").alias("r")).select("r.rank", "r.token").distinct()
    prefixes = ranked.select("template", "label", "need", "width", F.size("ranked").alias("size"), F.transform(
        "ranked", lambda r: r.rank).alias("wanted"), F.posexplode(F.slice("ranked", F.lit(1), F.size("ranked") - F.col("need") + 1))
        .alias("place", "r")).withColumn("rank", F.col("r.rank")).drop("r")
    each = found.select("row", F.posexplode("blocks").alias("block", "b")).select("row", "block", "b.width", "b.tokens")
    tokens = each.select("row", "block", "width", F.explode("tokens").alias("token")).join(F.broadcast(ranks), "token")
    coded = tokens.groupBy("row", "block", "width").agg(F.array_sort(F.collect_list("rank")).alias("ranks"))
    looked_up = coded.select("*", F.posexplode("ranks").alias("at", "rank"))
    # Holds for the first word that a pair shares, if it holds enough of them.
    can_reach = F.least(F.col("size") - F.col("place"), F.size("ranks") - F.col("at")) >= F.col("need")
    pairs = looked_up.join(F.broadcast(prefixes), ["rank", "width"]).where((F.size("ranks") >= F.col("need")) & can_reach)
    overlap = F.size(F.array_intersect("ranks", "wanted"))
    return pairs.where(overlap >= F.col("need")).select("row", "label", (overlap / F.col("size")).alias("share"))


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, containment: float = CONTAINMENT) -> DataFrame:
    """License phrases and statements in ``docs`` (``doc_id``, ``text``), one row for each input row.

    ``n_words``; ``places``, where phrases start, with their labels; ``stated``, the sorted labels of the
    templates that a block of the text meets; and ``share``, the largest share of a template's words found in one.
    A null or blank text has no words and no licenses. Blocks that the join looks at are written to the shared folder.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "license-blocks")
    ranked = ranked_templates(docs, template_table(spark, templates or TEMPLATES, containment))
    ranked.write.parquet(f"{path}/templates")
    ranked = spark.read.parquet(f"{path}/templates")
    keys: dict[int, set[str]] = {}
    for t in ranked.collect():  # a row for each template
        keys.setdefault(t.width, set()).update(r.token for r in t.ranked[:len(t.ranked) - t.need + 1])

    read = docs.select("doc_id", license_words(F.col("text")).alias("words"))
    # A text with none of the first words of phrases or templates is done; the words of others are gone through one by one.
    has = lambda wanted: F.arrays_overlap("words", F.array(*map(F.lit, sorted(wanted))))
    empty = F.array().cast("array<struct<width:int,tokens:array<string>>>")
    cut = [F.when(has(k), blocks(F.col("words"), sorted(k), width)).otherwise(empty) for width, k in sorted(keys.items())]
    places = F.when(has({p.split()[0] for p in PHRASES}), phrase_places(F.col("words"))).otherwise(
        F.array().cast("array<struct<at:int,label:string>>"))
    read.select("doc_id", F.monotonically_increasing_id().alias("row"), F.size("words").cast("long").alias("n_words"),
                places.alias("places"), F.concat(*cut).alias("blocks")).write.parquet(f"{path}/documents")
    found = spark.read.parquet(f"{path}/documents")
    stated = matches(found.where(F.size("blocks") > 0), ranked).groupBy("row").agg(
        F.array_sort(F.collect_set("label")).alias("stated"), F.max("share").alias("share"))
    return found.drop("blocks").join(stated, "row", "left").drop("row").withColumn(
        "stated", F.coalesce("stated", F.array().cast("array<string>"))).withColumn("share", F.coalesce("share", F.lit(0.0)))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases and labels of the licenses in every document.

    ``score`` is the share of the best template, and 0.5 at least for a text that names a license.
    """
    found = find_licenses(documents(spark, data_dir))
    at, named = F.transform("places", lambda p: p.at.cast("long")), F.transform("places", lambda p: p.label)
    both = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"), both(named).alias("base_labels"), both(F.concat(named, "stated")).alias("labels"),
        F.greatest("share", F.when(F.size("places") > 0, 0.5)).alias("score"))
