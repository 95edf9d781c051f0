"""Near-duplicate documents by SimHash, compared exactly in tiles.

Every distinct fingerprint stands in three sorted lists, one for each third of its bits: of two
fingerprints that differ in at most two bits, at least one third is the same. Each list is sorted by that
third and then by the number of set bits, and cut into tiles. NumPy compares all fingerprints of a tile
with each other by exclusive-or and bit count. A third that many fingerprints share fills several tiles,
and two of them are compared only if their bit counts can be within the radius. A tile reports the links
that hold its groups together and not every pair, so a large group of copies stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from participa.llm.corpus import given_id, id_of, stored, text_of
from participa.llm.words import gather_ranges, row_blocks, split_words, text_bytes
from participa.operators.network import star_components

RADIUS = 2
SEED = 42
# First bit and width of each third.
THIRDS = ((0, 22), (22, 21), (43, 21))
TILE = 4096
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def simhash_groups(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents connected by fingerprints that differ in at most two bits.

    A fingerprint bit is set if more than half of the hashes of the text's runs of
    `shingle_words` words have it, repeated runs counting each time; A-Z are lowered. A text with
    fewer words is one run, and one without words (or a missing text) has fingerprint zero, which links
    like any other. Returns a row per input row: the id, fingerprint (16 hex digits) and
    component_id, the smallest id reachable over links. A missing id counts as the smallest; rows
    that share an id keep their own fingerprints and groups.
    """
    texts = docs.select(id_of(id_column).alias("id"), text_of(text_column).alias("text"))
    prints = stored(texts.mapInArrow(lambda it: _fingerprints(it, shingle_words), "id long, print long"), "fingerprints")
    nodes = stored(prints.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = star_components(_links(nodes.select("print")))
    placed = nodes.join(roots, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component"))
    of_print = placed.join(smallest, "root").select("print", "component")
    return prints.join(of_print, "print").select(
        given_id("id", id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), given_id("component", "component_id")
    )


def _links(prints: DataFrame) -> DataFrame:
    """Links (u, v) that connect all fingerprints within the radius of each other."""
    thirds = F.array(*[F.struct(F.lit(i).alias("list"), _bits("print", at, width).alias("third")) for i, (at, width) in enumerate(THIRDS)])
    listed = prints.select(F.explode(thirds).alias("t"), F.bit_count("print").alias("ones"), "print").select("t.list", "t.third", "ones", "print")
    order = ["list", "third", "ones", "print"]
    entry = "struct<list: int, third: long, ones: int, print: long>"
    tiles = stored(
        listed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_cut_tiles, f"head {entry}, tail {entry}, prints binary"), "tiles"
    )
    # A third that goes on in later tiles ends the earlier one and begins each later one.
    a, b = tiles.alias("a"), tiles.alias("b")
    shared = (F.col("a.tail.list") == F.col("b.head.list")) & (F.col("a.tail.third") == F.col("b.head.third"))
    near = (F.col("a.head") < F.col("b.head")) & (F.col("b.head.ones") - F.col("a.tail.ones") <= RADIUS)
    pairs = a.join(b, shared & near).select(F.col("a.prints").alias("left"), F.col("b.prints").alias("right"))
    within = tiles.select(F.col("prints").alias("left"), F.lit(None).cast("binary").alias("right"))
    return stored(within.unionAll(pairs).mapInArrow(_compare_tiles, "u long, v long"), "links")


def _bits(column: str, first: int, width: int) -> F.Column:
    return F.shiftrightunsigned(column, first).bitwiseAND(F.lit((1 << width) - 1).cast("long"))


def _fingerprints(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in row_blocks(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        words = split_words(data, offsets)
        # All words in lower case, each followed by one space.
        index, at = gather_ranges(words.start, words.end - words.start + 1)
        flat = _LOWER[data[np.minimum(index, len(data) - 1)]] if len(data) else data
        flat[at[1:] - 1] = 0x20
        n_words = np.diff(words.first)
        n_runs = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
        run, _ = gather_ranges(words.first[:-1], n_runs)
        row = np.repeat(np.arange(len(n_runs)), n_runs)
        last = np.minimum(run + size, words.first[1:][row])
        counts = _count_bits(flat.tobytes(), at[run], at[last] - 1, row, len(n_runs))
        prints = np.packbits(2 * counts > n_runs[:, None], axis=1, bitorder="little").view(np.int64).ravel()
        yield pa.record_batch({"id": batch.column("id"), "print": prints})


def _count_bits(text: bytes, start: np.ndarray, end: np.ndarray, row: np.ndarray, rows: int, chunk: int = 1 << 17) -> np.ndarray:
    """How many hashes of each row's runs have each of the 64 bits set."""
    counts = np.zeros((rows, 64), np.int64)
    for lo in range(0, len(start), chunk):
        ends = zip(start[lo : lo + chunk].tolist(), end[lo : lo + chunk].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(text[a:b], SEED) for a, b in ends], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        held, first = np.unique(row[lo : lo + chunk], return_index=True)
        counts[held] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
    return counts


def _cut_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles of consecutive fingerprints, each with its first and last entry."""
    waiting: list[pa.RecordBatch] = []

    def tile(rows: pa.Table) -> pa.RecordBatch:
        ends = rows.take([0, rows.num_rows - 1]).to_pylist()
        prints = rows.column("print").to_numpy().tobytes()
        return pa.record_batch({"head": pa.array(ends[:1], entry), "tail": pa.array(ends[1:], entry), "prints": pa.array([prints], pa.binary())})

    entry = pa.struct([("list", pa.int32()), ("third", pa.int64()), ("ones", pa.int32()), ("print", pa.int64())])
    for batch in batches:
        waiting.append(batch)
        rows = pa.Table.from_batches(waiting)
        while rows.num_rows >= TILE:
            yield tile(rows.slice(0, TILE))
            rows = rows.slice(TILE)
        waiting = rows.to_batches()
    if waiting:
        yield tile(pa.Table.from_batches(waiting))


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch.column("left"), batch.column("right")):
            a = np.frombuffer(left.as_buffer(), np.uint64)
            both = np.concatenate([a, np.frombuffer(right.as_buffer(), np.uint64)]) if right.is_valid else a
            u, v = _connecting_links(both, len(a))
            yield pa.record_batch({"u": both[u].view(np.int64), "v": both[v].view(np.int64)})


def _connecting_links(prints: np.ndarray, rows: int, step: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Links of the first `rows` fingerprints with the others, or with each other if these are all.

    There are as few as connect the same groups.
    """
    group = np.arange(len(prints))
    found = [(group[:0], group[:0])]
    for lo in range(0, rows, step):
        first = lo if rows == len(prints) else rows
        apart = np.bitwise_count(prints[lo : min(lo + step, rows), None] ^ prints[None, first:])
        u, v = np.nonzero(apart <= RADIUS)
        u, v = u + lo, v + first
        while True:
            open_ = group[u] != group[v]
            u, v = u[open_], v[open_]
            if not len(u):
                break
            # Each group with a link to a smaller one joins it, by one of these links.
            high, low = np.maximum(group[u], group[v]), np.minimum(group[u], group[v])
            joined, link = np.unique(high, return_index=True)
            found.append((u[link], v[link]))
            parent = np.arange(len(prints))
            parent[joined] = low[link]
            while (parent[parent] != parent).any():
                parent = parent[parent]
            group = parent[group]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
