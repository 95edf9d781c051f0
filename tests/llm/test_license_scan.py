"""License phrases against a word-by-word search; notices with small changes."""

from __future__ import annotations

import re

from participa.llm.license_scan import NOTICES, PHRASES, license_notices, license_report

MIT = NOTICES["mit-notice"]
ROWS = [
    (1, "Released under the MIT License. UNDER-THE mit/license! under the mit licenses"),
    (2, "CC BY-NC 4.0, cc by nc cc by nc; Apache License, Version 2.0"),
    (3, None),
    (4, ""),
    (5, "mit license"),
    (6, "é" + " word" * 40_000 + " apache license version 2 é"),
    (7, "x " + MIT.upper()),
    (8, MIT.replace("free of charge", "free of any charge").replace("copy of this", "copy of the")),
    (9, "permission is hereby granted to all"),
    (None, "cc by nc"),
    (10, "cc by nc, a cc by ncé cc by nc"),
]


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hits = [(i, k) for k, p in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in hits]
    return len(words), len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted({k for _, k in hits}))


def test_phrases_match_direct_search(spark):
    docs = spark.createDataFrame([(d, t, "c", 0) for d, t in ROWS], "doc_id long, text string, label string, at int").repartition(3)
    rows = {r.doc_id: r for r in license_report(docs).collect()}
    assert len(rows) == len(ROWS)
    for doc, text in ROWS:
        r = rows[doc]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(text), doc
    assert [rows[i].labels for i in (7, 8, 9)] == ["mit-notice", "mit-notice", ""]
    assert rows[7].score == 1 and 0.6 <= rows[8].score < 1 and rows[9].score == 0


def test_changed_notice_is_one_place(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    places = [r for r in license_notices(docs).collect() if r.doc_id == 8]
    assert [(r.label, r.first_word, r.last_word) for r in places] == [("mit-notice", 0, len(MIT.split()))]
    assert license_report(docs.where("false")).count() == 0


def test_notice_with_words_of_its_own_inserted(spark):
    """Made-up texts: the inserted words vote for a place of their own between those of the rest."""
    words = MIT.split()
    twice = " ".join([*words[:12], *words[3:8], *words[12:], "and then some words", *words])
    docs = spark.createDataFrame([(1, " ".join([*words[:9], *words[14:18], *words[9:]])), (2, twice)], "doc_id long, text string")
    places = {(r.doc_id, r.first_word, r.last_word) for r in license_notices(docs).collect()}
    assert places == {(1, 0, len(words) + 3), (2, 0, len(words) + 4), (2, len(words) + 9, 2 * len(words) + 8)}


def test_large_collections_are_joined_instead(spark, monkeypatch):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    small = sorted(map(str, license_report(docs).collect()))
    monkeypatch.setattr("participa.llm.license_scan.BROADCAST_WORDS", 0)
    assert sorted(map(str, license_report(docs).collect())) == small
