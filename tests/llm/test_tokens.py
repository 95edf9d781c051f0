"""Token files and packed sequences against the tokenizer itself."""

from __future__ import annotations

import numpy as np
import pytest

from participa.llm.packing import pack_documents, pack_lengths
from participa.llm.token_files import decode_levels, encode_levels, read_token_files, token_at, write_token_files
from participa.llm.tokenizing import CachedTokenizer, tokenizer_file
from participa.session import scratch_path

TEXTS = [
    "Hello  world\n\n it's\t42|7 | a  b\x1c c",
    None,
    "",
    " \n ",
    "<|endoftext|> <|startoftext|>x <|endoftext|>",
    "Çà et là  ́x 日本語 🙂🙂 ΣΑΣ",
    "word " * 9000,
    "y" * 20_000,
    "don't\r\nDON'T ...!!  \v end ",
]


def reference(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file(name))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_the_whole_text(name, prose):
    texts = [t or "" for t in TEXTS] + [prose(300, 5000), "\n".join(TEXTS[i] or "" for i in (0, 5, 8))]
    expected = [e.ids for e in reference(name).encode_batch(texts, add_special_tokens=False)]
    encode = CachedTokenizer(tokenizer_file(name))
    for _ in range(2):
        assert [np.frombuffer(t, "<u4").tolist() for t in encode(texts)] == expected


def test_new_words_are_encoded_once_and_kept_words_stay(monkeypatch):
    monkeypatch.setattr("participa.llm.tokenizing._MOST_PIECES", 3)
    encode = CachedTokenizer(tokenizer_file("byte_bpe_50k.json"))
    learnt, learn = [], encode._learn
    monkeypatch.setattr(encode, "_learn", lambda pieces: (learnt.append(set(pieces)), learn(pieces)))
    for text in ("a b c d", "a b e", "a b f"):
        encode([text])
    assert learnt == [{"a", " b", " c", " d"}, {" e"}, {" f"}]


def test_any_token_is_read_alone():
    ids = np.random.default_rng(1).choice([0, 255, 256, 65_535, 65_536, 2**31], 3000).astype(np.uint32)
    chunks, continues, counts = encode_levels(ids)
    assert decode_levels(chunks, continues).tolist() == ids.tolist()
    assert [token_at(chunks, continues, counts, i) for i in range(len(ids))] == ids.tolist()


def test_files_hold_all_documents_in_order(spark, monkeypatch):
    monkeypatch.setattr("participa.llm.token_files.BLOCK_TOKENS", 50)
    rows = [(97 * i % 101, TEXTS[i % len(TEXTS)], i) for i in range(90)] + [(None, "first", 0), (5, "again", 0), (5, "again", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(7)
    path = scratch_path(spark, "token-files")
    write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), 0)
    read = read_token_files(spark, path)
    # Only the sizes of files are exchanged, however large the blocks are.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in read._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    found = sorted(read.collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    encode = reference("byte_bpe_50k.json").encode
    texts = {r[0]: r[1] or "" for r in rows if r[0] != 5}
    for r in found:
        if r.doc_id != 5:
            assert np.frombuffer(r.tokens, "<u4").tolist() == [*encode(texts[r.doc_id], add_special_tokens=False).ids, 0]
    write_token_files(docs.where("false"), path + "-none", tokenizer_file("byte_bpe_50k.json"), 0)
    assert read_token_files(spark, path + "-none").count() == 0


def test_lengths_are_packed_whole_and_tightly():
    lengths = np.random.default_rng(2).integers(1, 5000, 3000).tolist() + [2048, 1, 4096]
    sequences = pack_lengths(lengths, 2048)
    covered = [[] for _ in lengths]
    for sequence in sequences:
        assert sum(n for _, _, n in sequence) <= 2048
        for doc, start, n in sequence:
            covered[doc].append((start, n))
    for n, own in zip(lengths, covered):
        at = 0
        for start, size in sorted(own):
            assert start == at and size > 0
            at += size
        assert at == n
    assert len(sequences) * 2048 < 1.005 * sum(lengths) + 2048


def test_packed_pieces_hold_each_token_once(spark, monkeypatch):
    monkeypatch.setattr("participa.llm.packing.GROUP_BYTES", 40_000)
    rows = [(i, TEXTS[i % len(TEXTS)], "a") for i in range(60)] + [(None, "no id", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(5)
    pieces = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 1).collect()
    encode = reference("word_bpe_49k.json").encode
    for doc, text, _ in rows:
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.tokens for p in own), "<u4").tolist()
        assert ids == [*encode(text or "", add_special_tokens=False).ids, 1]
        assert {p.doc_tokens for p in own} == {len(ids)}
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p)
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert sum(p.length for p in own) <= 2048
    assert pack_documents(docs.where("false"), tokenizer_file("word_bpe_49k.json"), 1).count() == 0
