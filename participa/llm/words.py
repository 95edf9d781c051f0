"""Words of many texts at once, as NumPy arrays over the bytes of an Arrow column.

Used inside Arrow-batched Spark functions: a batch's texts are one run of
bytes, so splitting and hashing take a few array operations per batch and no
Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes handled at once: small enough that the 8-byte arrays over them stay in the processor's cache.
_BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)

NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False


def row_blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about `size` bytes of text each."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column without nulls, and the offset where each row begins (and the last ends)."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


@dataclass(frozen=True)
class Words:
    """Words of consecutive texts: byte range and text of each, and each text's first word (and one past the last)."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of bytes of one kind; a word never crosses two texts.

    `kinds` has 256 entries: 0 (or False) for bytes between words, and any other number for a kind of word.
    """
    kind = kinds[data].view(np.uint8)
    near = np.zeros(len(data) + 2, np.uint8)
    near[1:-1] = kind
    start = kind != near[:-2]
    start[offsets[:-1][offsets[:-1] < len(data)]] = True
    end = kind != near[2:]
    end[offsets[1:][offsets[1:] > 0] - 1] = True
    inside = kind > 0
    start, end = np.flatnonzero(start & inside), np.flatnonzero(end & inside) + 1
    first = np.searchsorted(start, offsets)
    return Words(start, end, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; a bijection (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """64-bit hashes of words, optionally blind to the case of A-Z."""

    def __init__(self, fold_case: bool = False) -> None:
        codes = np.arange(256, dtype=np.uint64)
        if fold_case:
            codes[65:91] += np.uint64(32)
        self._code = mix(codes + np.uint64(0x5851F42D4C957F2D))
        self._grow(2 * _BLOCK)

    def _grow(self, size: int) -> None:
        with np.errstate(over="ignore"):
            self._power = np.cumprod(np.full(size, _BASE, np.uint64))
            self._undo = np.cumprod(np.full(size, _INVERSE, np.uint64))

    def __call__(self, data: np.ndarray, words: Words) -> np.ndarray:
        """Hash of each word: a polynomial over its bytes, taken from running sums block by block."""
        out = np.empty(len(words.start), np.uint64)
        lo = 0
        while lo < len(out):
            at = words.start[lo]
            hi = max(lo + 1, int(np.searchsorted(words.start, at + _BLOCK)))
            size = int(words.end[hi - 1] - at)
            if size > len(self._power):
                self._grow(2 * size)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(self._code[data[at : at + size]] * self._power[:size], out=sums[1:])
            begin = words.start[lo:hi] - at
            out[lo:hi] = (sums[words.end[lo:hi] - at] - sums[begin]) * self._undo[begin]
            lo = hi
        return mix(out)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n consecutive values; shorter by n - 1 than the input."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + hashes[i : i + size]
    return mix(out)


def sliding(reduce: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum over each run of `width` values, in about log2(width) passes."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = reduce(values[: len(values) - step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def gather_ranges(start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices start[i] .. start[i] + length[i] - 1 for all i in turn, and where each range begins in them (and the last ends)."""
    offsets = np.zeros(len(length) + 1, np.int64)
    np.cumsum(length, out=offsets[1:])
    return np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], length), offsets


def binary_array(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.binary()) -> pa.Array:
    """An Arrow binary or string column over prepared bytes."""
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def join_words(data: np.ndarray, words: Words, kept: np.ndarray, kind: pa.DataType = pa.string()) -> pa.Array:
    """The kept words of each text, joined by one space."""
    start, length = words.start[kept], (words.end - words.start)[kept] + 1
    index, offsets = gather_ranges(start, length)
    gap = offsets[1:] - 1
    np.minimum(index, len(data) - 1, out=index)
    out = data[index]
    out[gap] = 0x20
    rows = np.concatenate([[0], np.cumsum(kept)])[words.first]
    # Each text's last space goes.
    some = np.diff(rows) > 0
    keep = np.ones(len(out), dtype=bool)
    keep[gap[rows[1:][some] - 1]] = False
    ends = offsets[rows] - np.concatenate([[0], np.cumsum(some)])
    return binary_array(out[keep], ends, kind)
