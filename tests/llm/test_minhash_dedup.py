"""Near duplicates against all pairs of full shingle sets."""

from __future__ import annotations

import random
import re

from participa.llm.minhash_dedup import drop_near_duplicates, near_duplicates


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size=5):
    sets = [shingles(t, size) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 80 * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc), doc)
    return {doc: (len(sets[i]), least[find(i)], least[find(i)] == doc) for i, (doc, _) in enumerate(rows)}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def edited(text, changes, rng):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_matches_all_pairs(spark, prose):
    rng = random.Random(3)
    rows = [(i, prose(20 + 3 * i)) for i in range(60)]
    # Copies of copies: the ends of a chain are linked only through its middle.
    for start in (100, 200, 300):
        text = prose(150, 10**6)
        for k in range(25):
            rows.append((start + k, text))
            text = edited(text, rng.randrange(4), rng)
    rows += [(400 + i, edited(rows[70][1], 2 + i % 5, rng)) for i in range(90)]
    rows += [(600, None), (601, ""), (602, "  "), (603, "Ab c"), (604, "aB  c"), (605, "É c"), (606, "é c"), (607, rows[5][1].upper())]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(d, t, d, "x") for d, t in rows], "doc_id long, text string, n long, node string").repartition(6)
    assert found(near_duplicates(docs)) == expected(rows)
    assert found(near_duplicates(docs, shingle_words=4)) == expected(rows, 4)


def test_missing_id_repeated_rows_and_empty_table(spark, prose):
    text = prose(40)
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (5, prose(40))], "doc_id long, text string")
    rows = near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (4, 0, False), (4, 0, False), (5, 5, True)]
    assert near_duplicates(docs.where("false")).count() == 0


def test_only_copies_are_dropped_where_ids_repeat(spark, prose):
    text, unique = prose(60), prose(60)
    docs = spark.createDataFrame([(1, text, 0), (2, text + " end", 0), (2, unique, 0)], "doc_id long, text string, gone long")
    assert {r.text for r in drop_near_duplicates(docs).collect()} == {text, unique}


def test_texts_without_an_id_keep_their_own_links(spark, prose):
    a, b = prose(60), prose(60)
    docs = spark.createDataFrame([(None, a), (None, b), (5, b + " end"), (7, a + " end"), (8, "alone here")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()} == {(None, None), (5, None), (7, None), (8, 8)}
    linked = spark.createDataFrame([(None, b), (3, a), (None, a + " end"), (4, "x " + a)], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in near_duplicates(linked).collect()} == {(None, None), (3, None), (4, None)}
