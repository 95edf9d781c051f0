"""Language labels on texts made up for the test; the path search against all paths."""

from __future__ import annotations

import itertools

import numpy as np

from participa.llm.language_spans import best_path, label_languages, learn_languages

SOUNDS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "eng", "ück", "torf"], "cc": ["же", "ло", "ни", "ка"], "dd": ["πα", "λο", "γι"]}


def write(lang, n, rng):
    return " ".join("".join(rng.choice(SOUNDS[lang], rng.integers(1, 5))) for _ in range(n))


def test_held_out_accuracy_and_spans(spark):
    rng = np.random.default_rng(1)
    train = spark.createDataFrame([(write(lang, 60, rng), lang) for lang in SOUNDS for _ in range(20)] + [(None, "aa"), ("kalo", None)], "text string, lang string")
    model = learn_languages(train)
    assert model.languages == sorted(SOUNDS)
    rows = [(i, write(lang, 1 + i, rng), lang) for i, lang in enumerate(list(SOUNDS) * 20)]
    mixed = f"{write('aa', 30, rng)}. {write('bb', 20, rng)} 12 {write('cc', 9, rng)}"
    odd = [(200, None, "und"), (201, "", "und"), (202, "12 !? 🙂", "und"), (None, write("bb", 9, rng), "bb"), (203, write("aa", 40_000, rng), "aa"), (204, mixed, "aa")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows + odd], "doc_id long, text string, lang string, score double").repartition(3)
    found = {r.doc_id: r for r in label_languages(docs, model).collect()}
    assert sum(found[d].lang_pred == lang for d, _, lang in rows) >= 0.97 * len(rows)
    assert all(found[d].lang_pred == lang for d, _, lang in odd)
    assert [tuple(s) for s in found[204].spans] == [(0, 30, "aa"), (30, 50, "bb"), (50, 59, "cc")]
    assert found[200].score == 0 and 0 < found[204].score < 1


def test_nothing_learnt_and_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = learn_languages(none)
    some = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert [r.lang_pred for r in label_languages(some, model).collect()] == ["und"]
    assert label_languages(none, model).count() == 0


def test_best_path_is_the_best_of_all():
    rng = np.random.default_rng(3)
    for _ in range(200):
        scores, switch = rng.normal(0, 2, (6, 3)), rng.uniform(0, 4)

        def value(path):
            return sum(scores[i, k] for i, k in enumerate(path)) - switch * sum(a != b for a, b in zip(path, path[1:]))

        begin, langs = best_path(scores, switch)
        path = np.repeat(langs, np.diff([*begin, 6])).tolist()
        assert np.isclose(value(path), max(map(value, itertools.product(range(3), repeat=6))))
