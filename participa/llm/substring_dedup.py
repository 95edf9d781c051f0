"""Removal of passages that already stand elsewhere in the corpus.

A passage repeats when a window of `window` consecutive words also starts
earlier: in a document with a smaller id, or earlier in the same one. Every word
covered by such a window goes, so the first occurrence stays and later ones are
cut out.

Method: compressed full-text indexes over shards of the corpus, searched
backwards. Testing every document against every shard would grow with the square of
the corpus, so the text is dealt to shards by content: a window belongs to
the shard of the least hash among its runs of `ANCHOR` words. Equal windows meet in
one shard, and neighbouring windows mostly share it, so they travel as one
stretch of words. Stretches whose least hash occurs once cannot repeat and
never travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from participa.llm.corpus import given_id, id_of, stored, text_of
from participa.llm.fm_index import FMIndex
from participa.llm.words import (
    WordHasher,
    Words,
    binary_array,
    gather_ranges,
    join_words,
    mix,
    ngrams,
    row_blocks,
    sliding,
    split_words,
    text_bytes,
)

ANCHOR = 8
# An anchor this frequent (a common line, say) has its windows dealt out one by one, each by its own content.
CROWDED = 4096
# Words in one index; a shard is built from whole anchors until it has as many.
SHARD_WORDS = 1 << 18


def remove_repeated_passages(docs: DataFrame, window: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document without the passages that start earlier elsewhere.

    Returns a row per input row: the id, n_words, n_removed and kept_text (the
    words left, joined by one space). Words are runs of characters other than ASCII white
    space. A missing text has no words; a missing id counts as the smallest.
    Rows that repeat a whole row are one document and get the same result.
    Texts shorter than a window stay as they are.
    """
    if window <= ANCHOR:
        raise ValueError(f"window must be over {ANCHOR} words")
    texts = docs.select(id_of(id_column).alias("id"), text_of(text_column).alias("text"))
    anchors = texts.mapInArrow(lambda it: _anchors(it, window), "key long, id long, n long")
    counts = anchors.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1")
    shared = anchors.select("key", "id").join(counts.select("key", (F.col("n") > CROWDED).alias("crowded")), "key")
    shared = stored(
        shared.groupBy("id").agg(F.collect_list("key").alias("keys"), F.collect_list("crowded").alias("crowded")), "shared-anchors"
    )
    stretches = (
        texts.join(shared, "id")
        .mapInArrow(lambda it: _stretches(it, window), "key long, words binary, id long, at long")
        .groupBy("key", "words")
        .agg(F.min(F.struct("id", "at")).alias("first"))
        .select("key", "words", "first.id", "first.at")
    )
    firsts = (
        stretches.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda it: _first_windows(it, window), "id long, low long, high long")
        .groupBy("id")
        .agg(F.collect_list("low").alias("low"), F.collect_list("high").alias("high"))
    )
    nothing = F.array().cast("array<bigint>")
    joined = texts.join(shared.drop("crowded"), "id", "left").join(firsts, "id", "left")
    joined = joined.select("id", "text", *(F.coalesce(c, nothing).alias(c) for c in ("keys", "low", "high")))
    cut = joined.mapInArrow(lambda it: _cut(it, window), "id long, n_words long, n_removed long, kept_text string")
    return cut.select(given_id("id", id_column), "n_words", "n_removed", "kept_text")


def _windows(hashes: np.ndarray, words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the anchors, each window's least one, and which windows lie in one text."""
    grams = ngrams(hashes, ANCHOR)
    least = sliding(np.minimum, grams, window - ANCHOR + 1)
    whole = words.row[: len(least)] == words.row[window - 1 :] if len(least) else np.zeros(0, bool)
    return grams, least, whole


def _anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """How often each anchor is the least of some window, per document."""
    hasher = WordHasher()
    for batch in row_blocks(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        words = split_words(data, offsets)
        grams, least, whole = _windows(hasher(data, words), words, window)
        span = window - ANCHOR
        edge = np.zeros(span, np.uint64)
        greatest = sliding(np.maximum, np.concatenate([edge, np.where(whole, least, np.uint64(0)), edge]), span + 1)
        at = np.flatnonzero(greatest == grams)
        key, row = grams[at], words.row[at]
        order = np.lexsort((key, row))
        key, row = key[order], row[order]
        new = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (row[1:] != row[:-1])][: len(key)])
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {"key": key[new].view(np.int64), "id": ids[row[new]], "n": np.diff(np.append(new, len(key)))}
        )


def _list_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column, and the row of each."""
    lengths = np.diff(column.offsets.to_numpy())
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), lengths)


def _runs(least: np.ndarray, whole: np.ndarray, words: Words, keys: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows of one text and anchor, if the anchor is in the text's list: begin, end, anchor, place in the list."""
    if not len(least):
        return (np.zeros(0, np.int64),) * 4
    row = words.row[: len(least)]
    change = np.flatnonzero((least[1:] != least[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])) + 1
    begin, end = np.r_[0, change], np.r_[change, len(least)]
    inside = whole[begin]
    begin, end = begin[inside], end[inside]
    listed, list_row = _list_rows(keys)
    if not len(listed):
        return (np.zeros(0, np.int64),) * 4
    tag = mix(listed.astype(np.int64).view(np.uint64) ^ mix(list_row.astype(np.uint64)))
    order = np.argsort(tag)
    sought = mix(least[begin] ^ mix(row[begin].astype(np.uint64)))
    place = order[np.minimum(np.searchsorted(tag[order], sought), len(tag) - 1)]
    found = tag[place] == sought
    return begin[found], end[found], least[begin[found]], place[found]


def _stretches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The word hashes of each run of windows whose anchor occurs again; windows of crowded anchors one by one."""
    hasher = WordHasher()
    for batch in row_blocks(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        words = split_words(data, offsets)
        hashes = hasher(data, words)
        _, least, whole = _windows(hashes, words, window)
        begin, end, key, place = _runs(least, whole, words, batch.column("keys"))
        crowded = _list_rows(batch.column("crowded"))[0].astype(bool)[place] if len(place) else np.zeros(0, bool)
        single, _ = gather_ranges(begin[crowded], (end - begin)[crowded])
        begin = np.concatenate([begin[~crowded], single])
        length = np.concatenate([(end - 1)[~crowded], single]) - begin + window
        key = np.concatenate([key[~crowded], ngrams(hashes, window)[single] if len(single) else np.zeros(0, np.uint64)])
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        row = words.row[begin]
        for lo in range(0, len(begin), 50_000):  # bounds the bytes of one batch
            part = slice(lo, lo + 50_000)
            index, at = gather_ranges(begin[part], length[part])
            yield pa.record_batch(
                {
                    "key": key[part].view(np.int64),
                    "words": binary_array(hashes[index].view(np.uint8), at * 8),
                    "id": ids[row[part]],
                    "at": begin[part] - words.first[row[part]],
                }
            )


def _first_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Index stretches shard by shard; report the windows that start nowhere earlier."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        start = 0
        keys = batch.column("key").to_numpy(zero_copy_only=False)
        _, offsets = text_bytes(batch.column("words"))
        # A shard may end only where the anchor changes.
        last = held[-1].column("key")[-1].as_py() if held else None
        for stop in [*(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]:
            if held or start:
                before = keys[start - 1] if start else last
                if size >= SHARD_WORDS and before != keys[start]:
                    yield _search(held, window)
                    held, size = [], 0
            held.append(batch.slice(start, stop - start))
            size += int(offsets[stop] - offsets[start]) // 8
            start = stop
    if held:
        yield _search(held, window)


def _search(parts: list[pa.RecordBatch], window: int) -> pa.RecordBatch:
    shard = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
    data, offsets = text_bytes(shard.column("words"))
    hashes, lengths = data.view(np.uint64), np.diff(offsets) // 8
    # Word numbers from 1; a 0 ends each stretch, so no match runs over it.
    _, numbers = np.unique(hashes, return_inverse=True)
    text = np.zeros(len(hashes) + len(lengths), np.int64)
    index, at = gather_ranges(offsets[:-1] // 8 + np.arange(len(lengths)), lengths)
    text[index] = numbers + 1
    count = lengths - window + 1
    start, begin = gather_ranges(at[:-1] + np.arange(len(lengths)), count)
    stretch = np.repeat(np.arange(len(lengths)), count)
    ids = shard.column("id").to_numpy(zero_copy_only=False)[stretch]
    place = shard.column("at").to_numpy(zero_copy_only=False)[stretch] + np.arange(len(start)) - begin[:-1][stretch]
    which, interval = FMIndex(text, window).repeated(text, start, window)
    order = np.lexsort((place[which], ids[which], interval))
    same = np.r_[False, interval[order][1:] == interval[order][:-1]][: len(order)]
    first = np.ones(len(start), dtype=bool)
    first[which[order][same]] = False
    ids, place, stretch = ids[first], place[first], stretch[first]
    new = np.flatnonzero(np.r_[True, (stretch[1:] != stretch[:-1]) | (place[1:] != place[:-1] + 1)][: len(place)])
    last = np.append(new[1:], len(place)) - 1 if len(new) else new
    return pa.record_batch({"id": ids[new], "low": place[new], "high": place[last] + 1})


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Drop the words under windows that are repeated and not the first of their kind."""
    hasher = WordHasher()
    for batch in row_blocks(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        words = split_words(data, offsets)
        _, least, whole = _windows(hasher(data, words), words, window)
        begin, end, _, _ = _runs(least, whole, words, batch.column("keys"))
        repeats = _covered(begin, end, len(words.start))
        low, row = _list_rows(batch.column("low"))
        high, _ = _list_rows(batch.column("high"))
        limit = words.first[row + 1]
        repeats &= ~_covered(np.minimum(words.first[row] + low, limit), np.minimum(words.first[row] + high, limit), len(words.start))
        at = np.flatnonzero(repeats)
        gone = _covered(at, at + window, len(words.start))
        removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
        yield pa.record_batch(
            {"id": batch.column("id"), "n_words": np.diff(words.first), "n_removed": np.diff(removed), "kept_text": join_words(data, words, ~gone)}
        )


def _covered(begin: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` places lie in any of the ranges."""
    depth = np.bincount(begin.astype(np.int64), minlength=size + 1) - np.bincount(end.astype(np.int64), minlength=size + 1)
    return np.cumsum(depth[:size]) > 0
