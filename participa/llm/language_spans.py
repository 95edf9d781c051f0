"""Languages of texts, span by span.

A word's script leaves the languages written in it as candidates. Each candidate scores the
word by its letter trigrams, and the best path through a text, with a price on every change of
language, labels its words. The path of most texts has one language; texts that mix
languages fall into spans.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from participa.llm.corpus import given_id, id_of, text_of
from participa.llm.words import Words, row_blocks, split_words, text_bytes

BINS = 1 << 15
# A language counts as written in a script if so many of its words are.
_SCRIPT_SHARE = 0.01

# First bytes of UTF-8 sequences by script; 0 is for bytes that tell nothing.
_SCRIPTS = {
    1: [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],  # Latin
    2: [0xCD, 0xCE, 0xCF],  # Greek
    3: [*range(0xD0, 0xD5)],  # Cyrillic
    4: [0xD6, 0xD7],  # Hebrew (and Armenian)
    5: [*range(0xD8, 0xDE)],  # Arabic
    6: [0xE0],  # Indic scripts and Thai
    7: [0xE1],  # Georgian, Ethiopic, Khmer
    8: [0xE3],  # Kana
    9: [*range(0xE4, 0xEA)],  # Han
    10: [*range(0xEA, 0xEE)],  # Hangul
}
_SCRIPT = np.zeros(256, np.uint8)
for _number, _bytes in _SCRIPTS.items():
    _SCRIPT[_bytes] = _number
# Letters; everything outside ASCII may be one.
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
# Letters in lower case A-Z, everything else as a blank.
_FOLDED = np.where(_LETTERS, np.arange(256), 32).astype(np.int64)
_FOLDED[65:91] += 32


@dataclass(frozen=True)
class LanguageModel:
    """Log probability of each trigram bin per language, and the languages of each script."""

    languages: list[str]
    log_odds: np.ndarray
    allowed: np.ndarray


def learn_languages(docs: DataFrame, language_column: str = "lang", text_column: str = "text") -> LanguageModel:
    """Count trigrams of all documents with a language; the model's size depends on the languages alone."""
    texts = docs.where(F.col(language_column).isNotNull()).select(F.col(language_column).cast("string").alias("lang"), text_of(text_column).alias("text"))
    counts = texts.mapInArrow(_count, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BINS + len(_SCRIPTS) + 1, len(languages)))
    table[counts["bin"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    grams, scripts = table[:BINS] + 0.5, table[BINS:]
    allowed = scripts >= _SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=0, keepdims=True))
    allowed[0] = True
    # A script that no known language uses says nothing about them.
    allowed[~allowed.any(axis=1)] = True
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0, keepdims=True)).astype(np.float32), allowed)


def label_languages(docs: DataFrame, model: LanguageModel, switch: float = 15.0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The languages of each text: id, lang_pred, score and spans.

    lang_pred has the most words, and score is its share of them. `spans` lists
    first_word, last_word (not included) and lang; words are runs of letters, counted from 0.
    `switch` is the price of a change of language, in nats. A missing text, one without
    letters, or any text under a model without languages is `und` with score 0 and no
    spans. A missing id stays missing; repeated rows get equal results.
    """
    texts = docs.select(id_of(id_column).alias("id"), text_of(text_column).alias("text"))
    texts = texts.withColumn("lettered", F.col("text").rlike(r"\p{L}"))
    spans = "array<struct<first_word: long, last_word: long, lang: string>>"
    labeled = texts.mapInArrow(lambda it: _label(it, model, switch), f"id long, lang_pred string, score double, spans {spans}")
    return labeled.select(given_id("id", id_column), "lang_pred", "score", "spans")


def _grams(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bins of the trigrams around each letter, and where each word's begin."""
    folded = np.full(len(data) + 2, 32, np.int64)
    folded[1:-1] = _FOLDED[data]
    mixed = (folded[:-2] * 65_599 + folded[1:-1]) * 65_599 + folded[2:]
    bins = ((mixed * 0x9E3779B1) >> 12) % BINS
    inside = np.zeros(len(data), bool)
    inside[:] = _LETTERS[data]
    return bins[inside], np.concatenate([[0], np.cumsum(words.end - words.start)])


def _word_scripts(data: np.ndarray, words: Words) -> np.ndarray:
    return np.maximum.reduceat(_SCRIPT[data], words.start) if len(words.start) else np.zeros(0, np.uint8)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BINS + len(_SCRIPTS) + 1, np.int64))
    for batch in row_blocks(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        words = split_words(data, offsets, _LETTERS)
        bins, begin = _grams(data, words)
        scripts, langs = _word_scripts(data, words), batch.column("lang").dictionary_encode()
        code = langs.indices.to_numpy()
        gram_code = np.repeat(code[words.row], np.diff(begin))
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            tables[lang][:BINS] += np.bincount(bins[gram_code == i], minlength=BINS)
            tables[lang][BINS:] += np.bincount(scripts[code[words.row] == i], minlength=len(_SCRIPTS) + 1)
    for lang, table in tables.items():
        some = np.flatnonzero(table)
        yield pa.record_batch({"lang": pa.array([lang] * len(some), pa.string()), "bin": some.astype(np.int32), "n": table[some]})


def _label(batches: Iterator[pa.RecordBatch], model: LanguageModel, switch: float) -> Iterator[pa.RecordBatch]:
    names = np.array(model.languages, dtype=object)
    kind = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("lang", pa.string())]))
    for batch in row_blocks(batches, "text", 1 << 19):
        data, offsets = text_bytes(batch.column("text"))
        words = split_words(data, offsets, _LETTERS)
        lettered = batch.column("lettered").to_pylist()
        if len(names) and len(words.start):
            bins, begin = _grams(data, words)
            scores = np.add.reduceat(model.log_odds[bins], begin[:-1], axis=0).astype(np.float64)
            scores[~model.allowed[_word_scripts(data, words)]] -= 1000.0
        preds, shares, spans = [], [], []
        for row, (lo, hi) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
            if lo == hi or not lettered[row] or not len(names):
                preds.append("und")
                shares.append(0.0)
                spans.append([])
                continue
            begin_at, langs = best_path(scores[lo:hi], switch)
            sizes = np.bincount(langs, weights=np.diff([*begin_at, hi - lo]), minlength=len(names))
            preds.append(names[sizes.argmax()])
            shares.append(sizes.max() / (hi - lo))
            spans.append([{"first_word": b, "last_word": e, "lang": names[k]} for b, e, k in zip(begin_at, [*begin_at[1:], hi - lo], langs)])
        yield pa.record_batch(
            {"id": batch.column("id"), "lang_pred": pa.array(preds, pa.string()), "score": pa.array(shares, pa.float64()), "spans": pa.array(spans, kind)}
        )


def best_path(scores: np.ndarray, switch: float) -> tuple[list[int], list[int]]:
    """Viterbi path over word scores (words by languages): the first word of each span, and its language."""
    one = int(scores.sum(axis=0).argmax())
    # What any stretch of words would gain in another language; if no gain pays for a change, one language is best.
    sums = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores - scores[:, one : one + 1], axis=0)])
    if (sums - np.minimum.accumulate(sums, axis=0)).max() <= switch:
        return [0], [one]
    rows = scores.tolist()
    best, entered = rows[0], []
    for row in rows[1:]:
        top = max(best)
        source, least = best.index(top), top - switch
        entered.append([source if b < least else k for k, b in enumerate(best)])
        best = [max(b, least) + s for b, s in zip(best, row)]
    lang = best.index(max(best))
    begin, langs = [], [lang]
    for word in range(len(entered), 0, -1):
        before = entered[word - 1][lang]
        if before != lang:
            begin.append(word)
            langs.append(before)
            lang = before
    return [0, *reversed(begin)], langs[::-1]
