"""Held-out accuracy of the selection on documents made up for the test."""

from __future__ import annotations

import random

from participa.llm.quality_sampling import keep_sampled, sample_by_importance


def corpus(prose):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        good = i % 4 != 0
        text = prose(30 + i % 90) + "." if good else " ".join(f"{w} !!" for w in prose(40).split()) if i % 8 else f"w{rng.randrange(400)} " * 60
        rows.append((i, text, good))
    return rows


def test_keeps_good_and_drops_junk(spark, prose):
    rows = corpus(prose)
    odd = [(None, prose(80) + "."), (700, None), (701, ""), (1, rows[1][1]), (702, "!! " * 50_000)]
    docs = spark.createDataFrame([(d, t, 0, "x") for d, t, _ in rows] + [(d, t, 0, "x") for d, t in odd], "doc_id long, text string, fits int, key string")
    target = spark.createDataFrame([(d,) for d, _, good in rows if good and d % 3 == 0] + [(None,), (9999,)], "doc_id long")
    decided = sample_by_importance(docs, target).collect()
    assert len(decided) == len(rows) + len(odd)
    kept = {r.doc_id: r.kept for r in decided}
    unseen = [(d, good) for d, _, good in rows if d % 3]
    assert sum(kept[d] == good for d, good in unseen) >= 0.97 * len(unseen)
    assert kept[None]
    assert not kept[702]
    assert {r.log_weight for r in decided if r.doc_id in (700, 701)} == {0.0}
    left = keep_sampled(docs, target)
    assert left.columns == docs.columns
    assert left.count() == sum(r.kept for r in decided)


def test_only_the_rejected_row_of_an_id_goes(spark, prose):
    good, junk = prose(80) + ".", "!! " * 5_000
    rows = [(d, t) for d, t, _ in corpus(prose)] + [(None, good), (None, junk), (700, good), (700, junk)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([(d,) for d, _, good in corpus(prose) if good], "doc_id long")
    left = {(r.doc_id, r.text) for r in keep_sampled(docs, target).where("doc_id is null or doc_id = 700").collect()}
    assert left == {(None, good), (700, good)}


def test_cut_off_rests_on_all_target_documents(spark, prose):
    docs = spark.createDataFrame([(d, t) for d, t, _ in corpus(prose)], "doc_id long, text string")
    target = {d for d, _, good in corpus(prose) if good}
    decided = sample_by_importance(docs, spark.createDataFrame([(d,) for d in target], "doc_id long"), retain=0.9, sample_size=40).collect()
    assert abs(sum(r.kept for r in decided if r.doc_id in target) - 0.9 * len(target)) <= 1


def test_without_target_all_stay(spark, prose):
    docs = spark.createDataFrame([(1, prose(9)), (2, None)], "doc_id long, text string")
    assert [r.kept for r in sample_by_importance(docs, docs.select("doc_id").where("false")).collect()] == [True, True]
    assert sample_by_importance(docs.where("false"), docs).count() == 0
