"""Token ids of many texts with the `tokenizers` library, encoding each distinct word once."""

from __future__ import annotations

import functools
import os
import re

import numpy as np

# White space as the library's patterns have it. No token runs from a visible character
# into white space, so a text may be cut there and its pieces encoded apart.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_UNLIKE = re.compile("[\x1c-\x1fΣ]")
# Pieces remembered per Python worker, and their characters: about 150 MB.
_MOST_PIECES, _MOST_CHARACTERS = 700_000, 20_000_000
# New pieces encoded as one text.
_JOINED = 20_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class CachedTokenizer:
    """Encodes texts to little-endian 32-bit ids, without special tokens of its own.

    New pieces are encoded many at a time, as one text with a separator between them that
    always is a token by itself.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._encode = Tokenizer.from_file(path).encode_batch_fast
        self._separator = next((s for s in ("\n", " | ") if len(self._ids(s)) == 1), None)
        # Where neither white space nor case matters, words without them are the pieces.
        self._plain = all(self._ids(a).tolist() == self._ids(b).tolist() for a, b in ((" \n", ""), ("\nÉa ", "éa"), ("A", "a")))
        self._known: dict[str, bytes] = {}
        self._characters = 0

    def _pieces(self, text: str) -> list[str]:
        # Python takes \x1c-\x1f for white space, and lowers a sigma by its place in the word.
        return text.lower().split() if self._plain and not _UNLIKE.search(text) else _PIECE.findall(text)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._encode([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn(self, pieces: set[str]) -> None:
        apart = [p for p in pieces if self._separator is None or self._separator.strip(" ") in p or "<|" in p or len(p) > 200]
        joined = list(pieces.difference(apart))
        parts = [joined[k : k + _JOINED] for k in range(0, len(joined), _JOINED)]
        while parts:
            part = parts.pop()
            ids = self._ids(self._separator.join(part))
            cut = np.flatnonzero(ids == self._ids(self._separator)[0])
            if len(cut) != len(part) - 1:
                half = len(part) // 2
                if half:
                    parts += [part[:half], part[half:]]
                else:
                    apart += part
                continue
            raw = ids.tobytes()
            begin, end = [0, *(4 * cut + 4).tolist()], [*(4 * cut).tolist(), len(raw)]
            self._known.update((p, raw[i:j]) for p, i, j in zip(part, begin, end))
        for piece in apart:
            self._known[piece] = self._ids(piece).tobytes()
        self._characters += sum(map(len, pieces))

    def __call__(self, texts: list[str]) -> list[bytes]:
        pieces, ends = [], [0]
        for text in texts:
            pieces += self._pieces(text)
            ends.append(len(pieces))
        ids = list(map(self._known.get, pieces))
        new = {p for p, known in zip(pieces, ids) if known is None}
        if new:
            if len(self._known) > _MOST_PIECES or self._characters > _MOST_CHARACTERS:
                self._known = {p: known for p, known in zip(pieces, ids) if known is not None}
                self._characters = sum(map(len, self._known))
            self._learn(new)
            ids = [self._known[p] if known is None else known for p, known in zip(pieces, ids)]
        return [b"".join(ids[i:j]) for i, j in zip(ends, ends[1:])]


@functools.cache
def cached_tokenizer(path: str) -> CachedTokenizer:
    """One tokenizer per file and Python process, kept from task to task with what it has learnt."""
    return CachedTokenizer(path)
