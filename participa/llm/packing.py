"""Packing of documents into training sequences of fixed length.

Documents are dealt into random groups of limited size, and each group is packed by itself, so no
task sees more than its groups. A document's full sequences are cut off first. The
remainders are placed first-fit decreasing: longest first, each into the first sequence with room,
found by a tournament tree over the room left in each sequence. What little
room then remains is filled by cutting up the emptiest sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from participa.llm.corpus import given_id, id_of, text_of
from participa.llm.tokenizing import cached_tokenizer
from participa.llm.words import row_blocks

# Bytes of text per group: some thousand documents, so that their remainders fit together well.
GROUP_BYTES = 8 << 20
# Room smaller than this is padded rather than filled with a scrap of a document.
SMALLEST_PIECE = 32


class Tournament:
    """A binary tree over sequences whose inner nodes hold the most room below them."""

    def __init__(self, leaves: int, room: int) -> None:
        self._size = 1 << max(0, leaves - 1).bit_length()
        self._room = [room] * (2 * self._size)

    def take(self, length: int) -> int:
        """The first sequence with room for `length`, which is then taken from it."""
        room, node = self._room, 1
        while node < self._size:
            node *= 2
            if room[node] < length:
                node += 1
        found = node - self._size
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return found


def pack_lengths(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, length) that hold every token of every document once."""
    full, rest = [], []
    for doc, n in enumerate(lengths):
        whole = n - n % capacity
        full += [[(doc, start, capacity)] for start in range(0, whole, capacity)]
        if n > whole:
            rest.append((n - whole, doc, whole))
    rest.sort(key=lambda r: (-r[0], r[1]))
    tree = Tournament(len(rest), capacity)
    open_: dict[int, list[tuple[int, int, int]]] = {}
    for n, doc, start in rest:
        open_.setdefault(tree.take(n), []).append((doc, start, n))
    return full + _fill(list(open_.values()), capacity)


def _fill(sequences: list[list[tuple[int, int, int]]], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Pour the emptiest sequences into the room of the others."""
    used = [sum(n for _, _, n in s) for s in sequences]
    order = sorted(range(len(sequences)), key=lambda i: used[i])
    giver, taker = 0, len(order) - 1
    while giver < taker:
        to, source = order[taker], sequences[order[giver]]
        room = capacity - used[to]
        if room < SMALLEST_PIECE:
            taker -= 1
        elif not source:
            giver += 1
        else:
            doc, start, n = source.pop()
            moved = min(n, room)
            if moved < n:
                source.append((doc, start, n - moved))
            sequences[to].append((doc, start + n - moved, moved))
            used[to] += moved
            used[order[giver]] -= moved
    return [s for s in sequences if s]


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, seed: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pieces of documents and their places in sequences of at most `capacity` tokens.

    Returns a row per piece: the id, start (tokens of the document before it), length, tokens
    (little-endian 32-bit ids), doc_tokens, sequence_id and offset (place in the sequence;
    pieces follow each other without a gap). `end_id` follows each document, so a missing or
    empty text has one token. A missing id counts as the smallest; rows that repeat a
    whole row are packed as often as they stand there. Sequences hold documents of one group only.
    """
    texts = docs.select(id_of(id_column).alias("id"), text_of(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // GROUP_BYTES + 1
    dealt = texts.withColumn("group", F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(groups)))
    pieces = (
        dealt.repartition("group")
        .sortWithinPartitions("group", "id")
        .mapInArrow(
            lambda it: _pack(it, tokenizer, end_id, capacity),
            "id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long",
        )
    )
    return pieces.select(given_id("id", id_column), "start", "length", "tokens", "doc_tokens", "sequence_id", "offset")


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    encode, end = cached_tokenizer(tokenizer), int(end_id).to_bytes(4, "little")
    group, ids, held = None, [], []
    for batch in row_blocks(batches, "text", 1 << 20):
        tokens = encode(batch.column("text").to_pylist())
        for g, doc, own in zip(batch.column("group").to_pylist(), batch.column("id").to_pylist(), tokens):
            if g != group and held:
                yield from _pieces(group, ids, held, capacity)
                ids, held = [], []
            group = g
            ids.append(doc)
            held.append(own + end)
    if held:
        yield from _pieces(group, ids, held, capacity)


def _pieces(group: int, ids: list[int], held: list[bytes], capacity: int) -> Iterator[pa.RecordBatch]:
    sequences = pack_lengths([len(t) // 4 for t in held], capacity)
    flat = [(number, *piece) for number, sequence in enumerate(sequences) for piece in sequence]
    number, doc, start, length = np.array(flat, np.int64).T
    before = np.cumsum(length) - length
    first = np.searchsorted(number, number)
    yield pa.record_batch(
        {
            "id": np.array(ids, np.int64)[doc],
            "start": start,
            "length": length,
            "tokens": pa.array([held[d][4 * s : 4 * (s + n)] for _, d, s, n in flat], pa.binary()),
            "doc_tokens": np.array([len(t) // 4 for t in held], np.int64)[doc],
            "sequence_id": (group << 32) + number,
            "offset": before - before[first],
        }
    )
