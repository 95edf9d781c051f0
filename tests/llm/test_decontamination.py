"""Benchmark items planted in documents made up for the test."""

from __future__ import annotations

import re

from participa.llm.decontamination import drop_leaks, find_leaks


def test_finds_planted_items_and_no_others(spark, prose):
    items = [(i, prose(12 + 3 * i)) for i in range(15)] + [(90, "w1 w2"), (91, None), (92, ""), (None, prose(30))]
    docs, planted = [(500 + i, prose(20 + 7 * i)) for i in range(120)], set()
    for i, text in items:
        if text and len(text.split()) >= 8:
            doc = 100 + (i if i is not None else 50)
            docs.append((doc, f"{prose(31)} {text.upper().replace(' ', ', ')}. {prose(44)}"))
            planted.add((doc, i))
    # Reworded: every sixth word changed, the end kept.
    words = items[14][1].split()
    docs.append((300, prose(40) + " " + " ".join(f"new{k}" if k % 6 == 1 and k < len(words) - 5 else w for k, w in enumerate(words))))
    planted.add((300, 14))
    docs += [(400, items[10][1]), (401, None), (402, ""), (403, "w1 w2"), (None, items[9][1]), (404, "x" * 50_000), (400, items[10][1])]
    planted |= {(400, 10), (None, 9)}
    planted |= {(d, 90) for d, t in docs if t and re.search(r"\bw1\W+w2\b", t.lower())}
    table = spark.createDataFrame([(d, t, 0, d) for d, t in docs], "doc_id long, text string, item int, id long").repartition(5)
    benchmark = spark.createDataFrame(items + items[:2], "item_id long, text string")
    found = find_leaks(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted
    assert len(found) == len(planted)
    left = drop_leaks(table, benchmark)
    assert left.columns == table.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(d for d, _ in docs if d is not None and d not in {p[0] for p in planted})


def test_answers_confirm_doubtful_places(spark, prose):
    words = prose(40).split()
    changed = " ".join(f"new{k}" if k % 3 == 0 else w for k, w in enumerate(words))
    docs = spark.createDataFrame(
        [(1, f"{prose(50)} {changed} the answer"), (2, f"{prose(50)} {changed} another one")] + [(10 + i, prose(60)) for i in range(300)],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame([(7, " ".join(words), "The Answer")], "item_id long, text string, answer string")
    found = find_leaks(docs, benchmark, answer_column="answer").collect()
    assert [(r.doc_id, r.has_answer) for r in found] == [(1, True)]


def test_reworded_items_are_found_at_any_rate_and_position(spark, prose):
    items = {i: prose(n, 5000).split() for i, n in enumerate((15, 24, 40, 59))}
    docs, planted = [(10_000 + i, prose(200, 5000)) for i in range(200)], set()
    for i, words in items.items():
        for kept in (0.55, 0.65, 0.8, 0.95):
            for before in range(0, 40, 3):
                # Changes are spread evenly over all but the last five words, which stand for the answer.
                n = int((1 - kept) * len(words))
                changed = {k * (len(words) - 5) // n for k in range(n)}
                text = " ".join(f"new{k}" if k in changed else w for k, w in enumerate(words))
                docs.append((len(planted), f"{prose(before, 5000)} {text} {prose(40, 5000)}"))
                planted.add((len(planted), i))
    found = find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
        spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string"),
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == planted


def common_words(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, by the textbook recursion."""
    row = [0] * (len(b) + 1)
    for x in a:
        last, row = row, [0]
        for k, y in enumerate(b):
            row.append(last[k] + 1 if x == y else max(last[k + 1], row[k]))
    return row[-1]


def test_latent_search_finds_reworded_items(spark, prose):
    items = {i: prose(n, 3000).split() for i, n in enumerate((15, 24, 40, 59))}
    docs = [prose(150, 3000) for _ in range(150)]
    for words in items.values():
        for kept in (0.45, 0.6, 0.7, 0.8, 0.95):
            for before in range(0, 40, 5):
                n = int((1 - kept) * len(words))
                changed = {k * (len(words) - 5) // n for k in range(n)} if n else set()
                text = " ".join(prose(1, 3000) if k in changed else w for k, w in enumerate(words))
                docs.append(f"{prose(before, 3000)} {text} {prose(30, 3000)}")
    # By brute force: every place of every text is compared with every item.
    leaks = set()
    for d, text in enumerate(docs):
        place = text.split()
        for i, words in items.items():
            if len(set(words) & set(place)) >= 0.4 * len(set(words)):
                width = len(words) + len(words) // 2
                overlap = max(common_words(words, place[k : k + width]) for k in range(max(1, len(place) - width + 1))) / len(words)
                if overlap >= 0.75 or overlap >= 0.5 and " ".join(words[-5:]) in text:
                    leaks.add((d, i))
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").repartition(4)
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    assert len(leaks) >= 120
    assert {(r.doc_id, r.item_id) for r in find_leaks(table, benchmark).collect()} == leaks
    close = {(r.doc_id, r.item_id) for r in find_leaks(table, benchmark, exhaustive=False).collect()}
    assert close <= leaks
    assert len(close) >= 0.9 * len(leaks)


def test_short_items_stand_word_for_word(spark):
    texts = ["So: what is an OX? A bull.", "what is an ox", "what is the ox? a bull", "what is", "an ox", "Name the river!", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    items = [(1, "What is an ox?", "A bull"), (2, "Name the river", None), (3, "ox", "bull"), (4, "?", None)]
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string, answer string"), answer_column="answer").collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.last_word) for r in found} == {(0, 1, 1, 5), (5, 2, 0, 3), (0, 3, 4, 5), (2, 3, 3, 4)}


def test_an_item_in_a_short_last_text(spark, prose):
    item = prose(12)
    docs = spark.createDataFrame([(1, prose(17)), (2, item)], "doc_id long, text string").coalesce(1)
    found = find_leaks(docs, spark.createDataFrame([(5, item)], "item_id long, text string"), exhaustive=False).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(2, 5)]


def test_only_the_leaking_row_of_an_id_goes(spark, prose):
    item, clean = prose(30), prose(50)
    docs = spark.createDataFrame([(None, f"{item} end"), (None, clean), (1, f"{item} end"), (1, clean)], "doc_id long, text string")
    left = drop_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in left} == {(None, clean), (1, clean)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert find_leaks(none, none.toDF("item_id", "text")).count() == 0
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert drop_leaks(some, none.toDF("item_id", "text")).count() == 1
