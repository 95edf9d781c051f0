"""License notices in documents, found by votes on diagonals.

Every run of three words of a document is looked up among the runs of the notices. A
hit votes for the diagonal of its offset between document and notice. An exact copy puts all
its votes on one diagonal; inserted or missing words move the rest to a neighbour,
which is merged. A place counts when enough of the notice's runs were found there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from participa.llm.corpus import given_id, id_of, stored, text_of

RUN = 3
# Letters and digits, and everything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a license outright: they count only word for word.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
# Opening sentences of the notices themselves: they may be slightly changed.
NOTICES = {
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "bsd-notice": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "gpl-notice": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "apache-notice": "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    "cc-notice": "this work is licensed under a creative commons attribution",
}
# Up to this size all license texts together travel to every task; larger collections are joined by their runs.
BROADCAST_WORDS = 100_000


def license_notices(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    least_share: float = 0.6,
    shift: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Places of license texts: id, label, exact (a phrase), first_word, last_word and share.

    Words count from 0, in lower case A-Z. `share` is the part of the notice's runs
    found, 1 for phrases. Neighbouring diagonals up to `shift` words apart are
    one place. Missing and empty texts have no places; a missing id counts as the
    smallest; rows that repeat a whole row share their places.
    """
    votes = _diagonals(docs, phrases, notices, id_column, text_column)
    return _places(votes, least_share, shift).withColumn("id", given_id("id", id_column)).drop("n_words").withColumnRenamed("id", id_column)


def _diagonals(docs: DataFrame, phrases: dict[str, str], notices: dict[str, str], id_column: str, text_column: str) -> DataFrame:
    """Votes per document, license text and diagonal; and for every document one row without a label.

    The row without a label keeps the number of words and of equal rows, so
    that the texts are split into words only once.
    """
    known = {**{k: (True, v.split()) for k, v in phrases.items()}, **{k: (False, v.split()) for k, v in notices.items()}}
    if any(len(words) < RUN for _, words in known.values()):
        raise ValueError(f"a license text needs {RUN} words")
    runs = [
        (label, exact, len(words) - RUN + 1, i, " ".join(words[i : i + RUN])) for label, (exact, words) in known.items() for i in range(len(words) - RUN + 1)
    ]
    # Each document ends with an empty run, which finds this row.
    runs.append((None, None, None, 0, ""))
    templates = docs.sparkSession.createDataFrame(runs, "label string, exact boolean, runs int, place int, run string")
    templates = templates.withColumn("hash", F.xxhash64("run"))
    if len(runs) <= BROADCAST_WORDS:
        templates = F.broadcast(templates)
    words = docs.select(id_of(id_column).alias("id"), _words(text_of(text_column)).alias("words"))
    last = F.size("words") - RUN
    in_order = F.transform(F.sequence(F.lit(0), F.greatest(last + 1, F.lit(0))), lambda i: F.when(i > last, "").otherwise(_run(F.col("words"), i)))
    found = (
        # The outer form, because the other one computes the runs once more to filter out empty arrays.
        words.select("id", F.size("words").cast("bigint").alias("n_words"), F.posexplode_outer(in_order).alias("at", "run"))
        # The hash finds the place; comparing the words confirms it.
        .withColumn("hash", F.xxhash64("run"))
        .join(templates, ["hash", "run"])
    )
    diagonals = found.groupBy("id", "n_words", "label", "exact", "runs", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.min("at").alias("from"), F.max("at").alias("to"), F.collect_set("place").alias("places"), F.count(F.lit(1)).alias("votes")
    )
    return stored(diagonals, "license-diagonals")


def _places(diagonals: DataFrame, least_share: float = 0.6, shift: int = 5) -> DataFrame:
    """Places of license texts, from whole phrases and from merged diagonals of notices."""
    text = ["id", "n_words", "label", "exact"]
    span = [F.col("from").alias("first_word"), (F.col("to") + RUN - 1).alias("last_word")]
    whole = diagonals.where("exact and size(places) = runs").select(*text, *span, F.lit(1.0).alias("share"))
    # A diagonal lies within the length of the notice, so close diagonals are also close in the text.
    order = Window.partitionBy("id", "n_words", "label").orderBy("diagonal")
    apart = (F.col("diagonal") - F.lag("diagonal").over(order) > shift) | F.lag("diagonal").over(order).isNull()
    merged = (
        diagonals.where("not exact")
        .withColumn("apart", apart.cast("int"))
        .withColumn("group", F.sum("apart").over(order))
        .groupBy(*text, "runs", "group")
        .agg(F.min("from").alias("from"), F.max("to").alias("to"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("hits"))
        .withColumn("share", F.col("hits") / F.col("runs"))
        .where(F.col("share") >= least_share)
        .select(*text, *span, "share")
    )
    return whole.unionAll(merged)


def license_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: n_words, the places of license phrases, and all license labels with the best share as score."""
    exact = F.col("exact")
    diagonals = _diagonals(docs, PHRASES, NOTICES, id_column, text_column)
    places = (
        _places(diagonals)
        .groupBy("id", "n_words")
        .agg(
            F.count(F.when(exact, 1)).alias("n_base"),
            F.min(F.when(exact, F.col("first_word"))).cast("bigint").alias("first_word"),
            F.max(F.when(exact, F.col("first_word"))).cast("bigint").alias("last_word"),
            _labels(F.when(exact, F.col("label"))).alias("base_labels"),
            _labels(F.col("label")).alias("labels"),
            F.max("share").alias("score"),
        )
    )
    rows = diagonals.where("label is null").select("id", "n_words", F.explode(F.sequence(F.lit(1), F.col("votes"))).alias("row"))
    return rows.join(places, ["id", "n_words"], "left").select(
        given_id("id", id_column),
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("bigint").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def _folded(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(_folded(text), F.lit(WORD), F.lit(0))


def _run(words: Column, at: Column) -> Column:
    return F.concat_ws(" ", *(F.get(words, at + i) for i in range(RUN)))


def _labels(label: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_set(label)), ",")
