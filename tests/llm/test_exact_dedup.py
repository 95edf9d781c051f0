"""Exact duplicates against a dictionary of texts."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from participa.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

ROWS = [(3, "a b"), (1, "a b"), (2, "a  b"), (9, None), (7, ""), (5, "ü" * 70_000), (6, "ü" * 70_000), (None, "a b"), (8, "A b")]


def table(spark, rows=ROWS):
    # "rest" and "hash" clash with names used inside.
    return spark.createDataFrame([(d, t, d, "k") for d, t in rows], "doc_id long, text string, rest long, hash string").repartition(4)


def test_groups_by_bytes(spark):
    for keep, pick in (("smallest", min), ("largest", max)):
        rows = {r.doc_id: r for r in exact_duplicates(table(spark), keep).collect()}
        assert len(rows) == len(ROWS)
        for doc, text in ROWS:
            group = [d if d is not None else float("-inf") for d, t in ROWS if (t or "") == (text or "")]
            best = pick(group)
            r = rows[doc]
            assert (r.keep_id, r.group_size) == (None if best == float("-inf") else best, len(group))
            assert r.kept == (r.keep_id == doc)
            assert r.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_drop_keeps_one_whole_row_per_text(spark):
    docs = table(spark)
    left = drop_exact_duplicates(docs, keep="largest")
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.rest, r.text) for r in left.collect()) == sorted(
        (d, d, t or "") for d, t in ROWS if d in (3, 2, 9, 6, 8)
    )


def test_normalized_comparison_repeated_rows_and_empty_table(spark):
    folded = exact_duplicates(table(spark), normalize=F.lower("text"))
    assert {r.doc_id: r.group_size for r in folded.collect()}[8] == 4
    twice = table(spark, [(1, "x"), (1, "x")])
    assert [(r.keep_id, r.group_size, r.kept) for r in exact_duplicates(twice).collect()] == [(1, 2, True)] * 2
    assert drop_exact_duplicates(twice).count() == 1
    assert exact_duplicates(twice.where("false")).count() == drop_exact_duplicates(twice.where("false")).count() == 0
