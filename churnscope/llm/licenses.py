"""Licence notices in documents, found by voting on alignments with known texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases that name a licence by themselves, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening words of common licence notices, their labels, and the words in them that tell the licence from its relatives.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": ("mit", "software and associated documentation files"),
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": ("apache-2", "apache license version 2 0"),
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": ("bsd", "redistribution and use in source and binary forms"),
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": ("isc", "for any purpose with or without fee"),
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": ("gpl", "gnu general public license"),
    "licensed under the gnu general public license version 3": ("gpl-3", "gnu general public license version 3"),
    "this source code form is subject to the terms of the mozilla public license v 2 0": ("mpl-2", "mozilla public license v 2 0"),
    "licensed under the creative commons attribution noncommercial 4 0 international license": ("cc-by-nc", "creative commons attribution noncommercial 4 0"),
    "licensed under the creative commons attribution 4 0 international license": ("cc-by", "creative commons attribution 4 0"),
}
GRAM = 3
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _grams(words: Column) -> Column:
    """All runs of three words of an array, with nulls past its end."""
    size = F.size(words)
    return F.arrays_zip(words.alias("a"), F.slice(words, 2, size).alias("b"), F.slice(words, 3, size).alias("c"))


def templates(spark: SparkSession) -> DataFrame:
    """Every three-word run of the known texts with its place ``at``; a constant table of a few hundred rows.

    ``telling`` marks the runs of the words that tell the licence from others; there are ``tells`` of them.
    """
    texts = [(text, label, text, True) for text, label in PHRASES.items()] + [(text, label, words, False) for text, (label, words) in NOTICES.items()]
    known = [(k, text, label, exact, len(text[:text.index(words)].split()), len(words.split()) - GRAM + 1) for k, (text, label, words, exact) in enumerate(texts)]
    rows = spark.createDataFrame(known, "template int, text string, label string, exact boolean, tells_from int, tells int").withColumn("words", F.split("text", " "))
    runs = rows.select("template", "label", "exact", "tells_from", "tells", (F.size("words") - GRAM + 1).alias("grams"), F.posexplode(_grams(F.col("words"))).alias("at", "gram"))
    telling = F.col("at").between(F.col("tells_from"), F.col("tells_from") + F.col("tells") - 1)
    return runs.where("gram.c is not null").select("template", "label", "exact", "grams", "tells", telling.alias("telling"), "at", F.col("gram.a").alias("t0"), F.col("gram.b").alias("t1"),
                                                   F.col("gram.c").alias("t2"), F.xxhash64("gram.a", "gram.b", "gram.c").alias("key"))


def scan_licenses(docs: DataFrame, drift: int = 3, least_share: float = 0.7) -> DataFrame:
    """Licence labels of each document's whole ``text``, one row per document.

    Three-word runs of the text meet those of the known texts. Each meeting
    votes for a diagonal: the word at which the known text would begin. Votes
    on diagonals at most ``drift`` apart whose words follow each other are
    merged, which allows for words put in or left out. A phrase must be there
    word for word; a longer notice counts if at least ``least_share`` of its
    runs are found in order and the words that tell its licence from others
    stand there unchanged, with none put in between. Of notices that share
    words of the text, the one with the largest share counts.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (their first and last start, null without
    any), ``base_labels``, ``labels`` (phrases and notices; sorted, joined by
    commas) and ``score`` (the best share found). Null and empty texts have no
    words. Repeated rows and ids each keep their row; other columns are ignored.
    """
    split = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS), "")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", split.alias("words"))
    runs = texts.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), F.posexplode_outer(_grams(F.col("words"))).alias("pos", "gram"))
    known = F.broadcast(templates(docs.sparkSession))
    same = ((F.xxhash64("gram.a", "gram.b", "gram.c") == known["key"]) & (F.col("gram.a") == known["t0"])
            & (F.col("gram.b") == known["t1"]) & (F.col("gram.c") == known["t2"]))
    # The first run of each text stays without a match as well, so that no document is lost.
    votes = (runs.join(known, same, "left").where("template is not null or coalesce(pos, 0) = 0")
             .select("row", "doc_id", "n_words", "template", "label", "exact", "grams", "tells", "telling", "pos", (F.col("pos") - F.col("at")).alias("diagonal"))
             .repartition("row"))
    document = ["row", "doc_id", "n_words"]
    known_text = ["template", "label", "exact", "grams", "tells"]
    diagonals = votes.groupBy(*document, *known_text, "diagonal").agg(
        F.count("template").alias("votes"), F.count(F.when(F.col("telling"), 1)).alias("told"), F.min("pos").alias("first"), F.max("pos").alias("last"))

    order = Window.partitionBy("row", "template").orderBy("first", "diagonal")
    apart = ((F.abs(F.col("diagonal") - F.lag("diagonal").over(order)) > drift) | (F.col("first") <= F.lag("last").over(order))
             | (F.col("first") > F.lag("last").over(order) + F.col("grams")) | F.col("exact"))
    spans = (diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy(*document, *known_text, "span").agg(F.sum("votes").alias("votes"), F.max("told").alias("told"), F.min("diagonal").alias("start"),
                                                         F.min("first").alias("first"), (F.max("last") + GRAM - 1).alias("last"))
             .withColumn("share", F.least(F.lit(1.0), F.col("votes") / F.col("grams"))))
    base = F.col("exact") & (F.col("votes") == F.col("grams"))
    verified = ~F.col("exact") & (F.col("share") >= least_share) & (F.col("told") == F.col("tells"))
    # Votes of a span lie within this many words, as each of them can shift the rest by no more than the drift.
    reach = max(len(text.split()) for text in NOTICES) * (drift + 1)
    rank = F.struct("share", "votes", (-F.col("template")).alias("earlier"))
    near = Window.partitionBy("row").orderBy("first").rangeBetween(-reach, reach)
    spans = spans.withColumn("rank", rank).withColumn("near", F.collect_list(F.when(verified, F.struct("rank", "first", "last"))).over(near))
    beaten = F.exists("near", lambda o: (o["rank"] > F.col("rank")) & (o["first"] <= F.col("last")) & (o["last"] >= F.col("first")))
    found = base | (verified & ~beaten)
    joined = lambda condition: F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")
    return spans.groupBy(*document).agg(
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"), joined(base).alias("base_labels"), joined(found).alias("labels"),
        F.coalesce(F.max(F.when(found | ~F.col("exact"), F.col("share"))), F.lit(0.0)).alias("score")).drop("row")
