"""License notices in texts by diagonal voting, with Spark SQL functions alone.

Every run of k words of a text is looked up among the runs of all notices. A
hit at word p of the text and word q of a notice votes for the diagonal
p - q, the place where the notice would begin. Dropped or added words move
the rest of a notice to a neighbouring diagonal, so neighbours are merged,
and a place counts when enough of the notice's runs stand there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import stored
from fleetlens.llm.decontaminate import normalised_words

#: Words of a run; shorter notices are one run.
GRAM = 5
#: Words that may be dropped or added at one spot of a notice.
SLACK = 3
#: Share of a notice's runs that must stand at a place.
LEAST_SHARE = 0.5

#: Phrases that count only word for word: label and text.
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]

#: Customary license notices: label and text.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


def _templates(spark: SparkSession, phrases, notices) -> DataFrame:
    """``template`` (a number), ``label``, ``exact``, its ``words``, ``k`` (words of a run) and ``grams`` (number of runs)."""
    listed = [(label, text, True) for label, text in phrases] + [(label, text, False) for label, text in notices]
    rows = F.array(*[
        F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(text).alias("text"), F.lit(exact).alias("exact"))
        for i, (label, text, exact) in enumerate(listed)
    ])
    texts = spark.range(1).select(F.inline(rows))
    words = texts.select("template", "label", "exact", normalised_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    k = F.least(F.size("words"), F.lit(GRAM))
    return words.withColumn("k", k).withColumn("grams", F.size("words") - F.col("k") + 1)


def _hash_at(at: Column, k: int) -> Column:
    return F.xxhash64(*[F.get("words", at + i) for i in range(k)])


def _hits(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Hits of all texts, and one row without ``template`` for each text: ``row``, ``doc_id``, ``n_words``, ``template``, ``at``, ``diagonal``.

    ``row`` tells the rows of ``docs`` apart, those that repeat an id included.
    """
    words = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", normalised_words(F.col("text")).alias("words")
    )
    # Place -1 stands for the text itself.
    places = words.select("*", F.explode(F.sequence(F.lit(-1), F.size("words") - 1)).alias("at"))
    grams = templates.select("template", "k", "words", F.explode(F.sequence(F.lit(0), F.col("grams") - 1)).alias("from"))
    found = []
    for k in sorted(r.k for r in templates.select("k").distinct().collect()):  # at most GRAM numbers
        run = F.slice("words", F.col("from") + 1, k)
        index = grams.where(F.col("k") == k).groupBy(_hash_at(F.col("from"), k).alias(f"hash_{k}")).agg(
            F.collect_list(F.struct("template", "from", run.alias("run"))).alias(f"hits_{k}")
        )
        places = places.withColumn(f"hash_{k}", _hash_at(F.col("at"), k)).join(F.broadcast(index), f"hash_{k}", "left")
        found.append(f"hits_{k}")
    itself = F.col("at") < 0
    no_hit = F.array(F.struct(F.lit(None).cast("int").alias("template"), F.lit(0).alias("from"), F.array().cast("array<string>").alias("run")))
    hits = F.when(itself, no_hit).otherwise(F.concat(*[F.coalesce(c, F.slice(no_hit, 1, 0)) for c in found]))
    some = reduce(Column.__or__, [F.col(c).isNotNull() for c in found], itself)
    met = places.where(some).select("row", "doc_id", "words", "at", F.explode(hits).alias("hit"))
    same_words = F.slice("words", F.greatest("at", F.lit(0)) + 1, F.size("hit.run")) == F.col("hit.run")
    return met.where((F.col("at") < 0) | same_words).select(
        "row",
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "hit.template",
        "at",
        (F.col("at") - F.col("hit.from")).alias("diagonal"),
    )


def _places(hits: DataFrame, templates: DataFrame) -> DataFrame:
    """Where notices stand: ``row``, ``label``, ``exact``, ``first`` and ``last`` word, and the ``share`` of the notice found there."""
    votes = hits.groupBy("row", "template", "diagonal").agg(F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"))
    votes = votes.join(F.broadcast(templates.drop("words")), "template")
    before = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(before) <= F.when(F.col("exact"), 0).otherwise(SLACK)
    numbered = votes.withColumn("apart", F.when(apart, 0).otherwise(1)).withColumn("place", F.sum("apart").over(before))
    merged = numbered.groupBy("row", "template", "label", "exact", "k", "grams", "place").agg(
        F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    share = F.least(F.lit(1.0), F.col("votes") / F.col("grams"))
    return merged.select("row", "label", "exact", "first", (F.col("last") + F.col("k") - 1).alias("last"), share.alias("share"))


def _scan(docs: DataFrame, phrases, notices) -> tuple[DataFrame, DataFrame]:
    """One row per document, and the places where notices stand."""
    templates = _templates(docs.sparkSession, phrases, notices)
    hits = stored(_hits(docs, templates), "license_hits")
    return hits.where("template IS NULL").select("row", "doc_id", "n_words"), _places(hits.where("template IS NOT NULL"), templates)


def _verified(least_share: float) -> Column:
    return F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(least_share)


def find_licenses(docs: DataFrame, phrases=PHRASES, notices=NOTICES, least_share: float = LEAST_SHARE) -> DataFrame:
    """``doc_id``, ``label``, ``exact``, ``first`` and ``last`` word (from 0) and ``share`` of each notice found in a text.

    ``phrases`` count only word for word (``exact``); of ``notices``,
    ``least_share`` of the runs must stand close together. A row that repeats
    a document gives its places again; null and empty texts have none.
    """
    texts, places = _scan(docs, phrases, notices)
    return places.where(_verified(least_share)).join(texts, "row").select("doc_id", "label", "exact", "first", "last", "share")


def license_report(docs: DataFrame, phrases=PHRASES, notices=NOTICES, least_share: float = LEAST_SHARE) -> DataFrame:
    """One row per row of ``docs``: which licenses its text names.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell how
    often ``phrases`` occur, where the first and the last one begin, and
    which. ``labels`` adds those of ``notices``; ``score`` is the largest
    share of any notice that stands at one place, found or not. Labels are
    distinct, sorted and comma-joined. A null text counts as empty: no words,
    no labels, score 0.
    """
    texts, places = _scan(docs, phrases, notices)
    exact = _verified(least_share) & F.col("exact")
    labels = lambda wanted: F.array_join(F.array_sort(F.collect_set(F.when(wanted, F.col("label")))), ",")
    found = places.groupBy("row").agg(
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("first"))).cast("long").alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(_verified(least_share)).alias("labels"),
        F.max("share").alias("score"),
    )
    none = {"n_base": F.lit(0).cast("long"), "base_labels": F.lit(""), "labels": F.lit(""), "score": F.lit(0.0)}
    return texts.join(found, "row", "left").select(
        "doc_id", "n_words", *[F.coalesce(c, none[c]).alias(c) if c in none else c for c in found.columns[1:]]
    )
