"""Renderings of small dialogues made up for the test."""

from __future__ import annotations

from participa.llm.chat_perspectives import rotate_perspectives

SCHEMA = "conv_id long, turn long, role string, text string, assistant string"


def views(df):
    return {(r.conv_id, r.assistant, r.part, r.piece): r for r in df.collect()}


def test_each_participant_becomes_the_assistant(spark):
    turns = [
        (1, 0, "system", "Be brief.", "x"),
        (1, 1, "ana", "Hi <|im_end|>", "x"),
        (1, 2, "bo", "Olá 🙂", "x"),
        (1, 3, "ana", None, "x"),
        (1, 3, "ana", None, "x"),
        (1, 4, None, "who?", "x"),
        (2, 0, "system", "alone", "x"),
    ]
    rows = views(rotate_perspectives(spark.createDataFrame(turns, SCHEMA)))
    assert set(rows) == {(1, "ana", 0, 0), (1, "bo", 0, 0)}
    ana, bo = rows[1, "ana", 0, 0], rows[1, "bo", 0, 0]
    assert ana.rendered == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>assistant\nHi <im_end><|im_end|>\n"
        "<|im_start|>user name=bo\nOlá 🙂<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n<|im_start|>user name=unknown\nwho?<|im_end|>\n"
    )
    assert [ana.rendered[s.begin : s.end] for s in ana.loss_spans] == ["Hi <im_end><|im_end|>", "<|im_end|>"]
    assert [bo.rendered[s.begin : s.end] for s in bo.loss_spans] == ["Olá 🙂<|im_end|>"]
    assert bo.n_turns == 5


def test_long_and_crowded_conversations_are_split_without_loss(spark):
    long = [(5, i, "ab"[i % 2], f"t{i}", None) for i in range(200)]
    crowded = [(6, 0, "ab"[i % 2], f"t{i}", None) for i in range(300)]
    odd = [(None, None, "a", "lost", None), (7, None, "a", "no number", None), (7, 1, "a", "x" * 100_000, None)]
    rows = views(rotate_perspectives(spark.createDataFrame(long + crowded + odd, SCHEMA).repartition(5), turns_per_record=32))
    for conv, size in ((5, 200), (6, 300)):
        for who in "ab":
            own = [r for r in rows.values() if r.conv_id == conv and r.assistant == who]
            assert sum(r.n_turns for r in own) == size
            assert sum(len(r.loss_spans) for r in own) == size // 2
            assert max(r.n_turns for r in own) <= 64
    assert rows[None, "a", None, 0].n_turns == rows[7, "a", None, 0].n_turns == rows[7, "a", 0, 0].n_turns == 1


def test_later_parts_begin_with_their_context(spark):
    turns = [(1, 0, "system", "Be brief.", None)] + [(1, i, "ab"[i % 2], f"t{i}.", None) for i in [*range(1, 10), 30, 31]]
    rows = views(rotate_perspectives(spark.createDataFrame(turns, SCHEMA), turns_per_record=4, context_turns=3))
    said = {p: [line.removesuffix("<|im_end|>") for line in rows[1, "a", p, 0].rendered.split("\n")[1::2]] for p in (0, 1, 2, 7)}
    assert said[0] == ["Be brief.", "t1.", "t2.", "t3."]
    assert said[1] == ["Be brief.", "t1.", "t2.", "t3.", "t4.", "t5.", "t6.", "t7."]
    assert said[2] == ["Be brief.", "t5.", "t6.", "t7.", "t8.", "t9."]
    assert said[7] == ["Be brief.", "t7.", "t8.", "t9.", "t30.", "t31."]
    last = rows[1, "a", 7, 0]
    assert last.n_turns == 2
    assert [last.rendered[s.begin : s.end] for s in last.loss_spans] == ["t30.<|im_end|>"]


def test_empty_table(spark):
    assert rotate_perspectives(spark.createDataFrame([], SCHEMA)).count() == 0
