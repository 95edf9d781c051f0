"""Token files with directly addressable codes.

An id is split into chunks of eight bits. The first chunks of all ids stand together, then
the second chunks of the ids that need one, and so on. A bitmap per level says which
ids continue, and a directory of counts over it says where: any token is read with one
look at each of its levels, and no block is decoded.

The files are Parquet; a row is a block of whole documents, in ascending order of ids over all
files (`part`, then `block`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from participa.llm.corpus import given_id, id_of, text_of
from participa.llm.tokenizing import cached_tokenizer
from participa.llm.words import row_blocks

# Bits of the bitmap for each entry of its directory.
_SPAN = 512
BLOCK_TOKENS = 1 << 20
# A row is a block: part and block give its place, within the tokens before it in its file, ids and lengths its documents.
_LEVELS = "chunks array<binary>, continues array<binary>, counts array<binary>"
FILE_SCHEMA = f"part long, block long, within long, n_tokens long, ids array<long>, lengths array<long>, {_LEVELS}"


def encode_levels(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Chunks, continuation bitmap and directory of each level."""
    chunks, continues, counts = [], [], []
    while True:
        rest = ids >> 8
        more = rest > 0
        bits = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(more, np.arange(0, len(more), _SPAN), dtype=np.uint32) if len(more) else np.zeros(0, np.uint32)
        chunks.append((ids & 0xFF).astype(np.uint8).tobytes())
        continues.append(bits.tobytes())
        counts.append((np.cumsum(ones, dtype=np.uint32) - ones).astype("<u4").tobytes())
        if not more.any():
            return chunks, continues, counts
        ids = rest[more]


def decode_levels(chunks: list[bytes], continues: list[bytes]) -> np.ndarray:
    """All ids of a block."""
    ids = np.zeros(0, np.uint32)
    for chunk, bits in zip(reversed(chunks), reversed(continues)):
        own = np.frombuffer(chunk, np.uint8).astype("<u4")
        if len(ids):
            own[np.unpackbits(np.frombuffer(bits, np.uint8), count=len(own), bitorder="little").view(bool)] |= ids << np.uint32(8)
        ids = own
    return ids


def token_at(chunks: list[bytes], continues: list[bytes], counts: list[bytes], at: int) -> int:
    """The id at one place of a block, without decoding the others."""
    token = 0
    for level, chunk in enumerate(chunks):
        token |= chunk[at] << (8 * level)
        bits = continues[level]
        if not bits[at >> 3] >> (at & 7) & 1:
            break
        span = at // _SPAN
        before = int.from_bytes(bits[span * _SPAN >> 3 : (at >> 3) + 1], "little") & ((1 << (at - span * _SPAN)) - 1)
        at = int.from_bytes(counts[level][4 * span : 4 * span + 4], "little") + before.bit_count()
    return token


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode all documents, in ascending order of ids, to token files under `path`.

    `tokenizer` is the vocabulary file, readable on every executor; `end_id` follows each
    document. A missing or empty text is the end id alone. A missing id
    comes first; rows that repeat an id follow each other.
    """
    texts = docs.select(id_of(id_column).alias("id"), text_of(text_column).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(lambda it: _blocks(it, tokenizer, end_id), FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """The documents of token files: id, start (tokens of all documents before it), n_tokens and tokens (little-endian 32-bit ids)."""
    blocks = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row per file, so the blocks themselves are not moved.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    start = (F.col("before") + F.col("within")).alias("start")
    rows = blocks.join(F.broadcast(before), "part").select(start, "ids", "lengths", "chunks", "continues")
    read = rows.mapInArrow(_documents, "id long, start long, n_tokens long, tokens binary")
    return read.select(given_id("id", id_column), "start", "n_tokens", "tokens")


def _blocks(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode, end = cached_tokenizer(tokenizer), int(end_id).to_bytes(4, "little")
    part, block, within = TaskContext.get().partitionId(), 0, 0
    ids: list[int] = []
    held: list[bytes] = []

    def full() -> pa.RecordBatch:
        levels = encode_levels(np.frombuffer(b"".join(held), "<u4"))
        lengths = [len(t) // 4 for t in held]
        row = [part, block, within, sum(lengths), list(ids), lengths, *levels]
        names = ["part", "block", "within", "n_tokens", "ids", "lengths", "chunks", "continues", "counts"]
        kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())] * 2 + [pa.list_(pa.binary())] * 3
        return pa.record_batch([pa.array([v], k) for v, k in zip(row, kinds)], names)

    size = 0
    for batch in row_blocks(batches, "text", 1 << 20):
        for doc, tokens in zip(batch.column("id").to_pylist(), encode(batch.column("text").to_pylist())):
            ids.append(doc)
            held.append(tokens + end)
            size += len(tokens) // 4 + 1
            if size >= BLOCK_TOKENS:
                yield full()
                block, within, size = block + 1, within + size, 0
                ids.clear()
                held.clear()
    if held:
        yield full()


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            tokens = decode_levels(block["chunks"], block["continues"]).tobytes()
            lengths = np.array(block["lengths"], np.int64)
            ends = np.concatenate([[0], np.cumsum(lengths)])
            yield pa.record_batch(
                {
                    "id": pa.array(block["ids"], pa.int64()),
                    "start": block["start"] + ends[:-1],
                    "n_tokens": lengths,
                    "tokens": pa.array([tokens[4 * i : 4 * j] for i, j in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary()),
                }
            )
