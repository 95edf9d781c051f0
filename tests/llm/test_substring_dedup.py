"""Repeated passages against a direct search over all windows."""

from __future__ import annotations

import re

from participa.llm.substring_dedup import remove_repeated_passages


def expected(rows, window=20):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def found(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in df.collect()}


def test_matches_direct_search(spark, prose):
    passage, line = prose(60), prose(12)
    rows = [(i, f"{prose(30 + i)}\n{line}  {prose(25)} ") for i in range(40)]
    rows += [(50 + i, f"{prose(9 + i)} {passage}\t{prose(5)}") for i in range(6)]
    rows += [(70, rows[0][1]), (71, rows[0][1] + " more"), (72, None), (73, ""), (74, "one two"), (None, passage)]
    rows += [(80, "so " * 300), (81, "so " * 25), (82, "ça va " * 40), (83, passage[30:]), (84, "x" * 300_000 + " " + passage)]
    docs = spark.createDataFrame([(d, t, "k", 1) for d, t in rows], "doc_id long, text string, key string, id int").repartition(5)
    assert found(remove_repeated_passages(docs)) == expected(rows)


def test_crowded_anchors_give_the_same_result(spark, prose, monkeypatch):
    monkeypatch.setattr("participa.llm.substring_dedup.CROWDED", 3)
    line = prose(14)
    rows = [(i, f"{prose(20)} {line} {prose(22)}") for i in range(12)] + [(20, f"{line} {prose(30)}")]
    rows += [(30 + i, rows[i][1]) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(remove_repeated_passages(docs)) == expected(rows)


def test_repeated_rows_and_empty_table(spark, prose):
    text = prose(50)
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_passages(docs).collect()] == [0, 0]
    assert remove_repeated_passages(docs.where("false")).collect() == []
