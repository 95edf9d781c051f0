"""Benchmark items that stand in training documents, reworded ones included.

Stretches of a document that are close to an item in a latent space are candidates. A candidate is a leak
if it has most of the item's words in order, or a good part of them and the answer. Few leaks are
too far from their item to be candidates; an exact filter on answers and rarer words adds those.
Short items must stand word for word.

The latent space is made of the leading singular directions of the corpus's passages under TF-IDF
weights, found by a randomized decomposition in one distributed pass (the Nyström form of
Halko, Martinsson and Tropp, "Finding Structure with Randomness").
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from participa.llm.corpus import given_id, id_of, row_key, stored, text_of
from participa.llm.words import WordHasher, Words, gather_ranges, ngrams, row_blocks, split_words, text_bytes

# Hashed vocabulary, latent directions, and words per passage of the decomposition.
TERMS, DIRECTIONS, PASSAGE = 1 << 11, 96, 64
# Passages of twice so many words are compared with the items in the latent space.
HALF = 16
# Windows begin at every fourth word at most.
STEP = 4
# Items compared in one pass over the corpus.
ITEM_BLOCK = 20_000
# A place is compared with an item from so many of its rarer words on.
SHARED = 3

_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass(frozen=True)
class LatentSpace:
    """Coordinates of each term, its TF-IDF weight included, and that weight alone."""

    terms: np.ndarray
    weight: np.ndarray


@dataclass(frozen=True)
class Items:
    """Benchmark items of about one length: ids, unit directions, words and answers.

    `rare` holds the rarer words of all items in order, `rare_of` the item of each, and `shared` how many
    of an item's a place must have. `key` holds the rarest word of each answer in order, `key_of` its item
    and `key_at` its place in the answer.
    """

    length: int
    ids: list[int]
    directions: np.ndarray
    words: list[np.ndarray]
    answers: list[np.ndarray]
    rare: np.ndarray
    rare_of: np.ndarray
    shared: np.ndarray
    key: np.ndarray
    key_of: np.ndarray
    key_at: np.ndarray


@dataclass(frozen=True)
class ShortItems:
    """Benchmark items of `length` words, ordered by the hash of all their words; answers only where given."""

    length: int
    ids: list[int]
    grams: np.ndarray
    answers: list[np.ndarray]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    cosine: float = 0.4,
    certain: float = 0.75,
    likely: float = 0.5,
    exhaustive: bool = True,
    least_words: int = 8,
    answer_column: str | None = None,
    answer_words: int = 5,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Pairs of documents and benchmark items found in them.

    Returns the document's id, the item's id, cosine, overlap (the part of the item's words that
    the place has in the same order), has_answer, first_word and last_word (not included) of
    the place; the best place counts. A pair is a leak from an overlap of `certain` on, or from
    `likely` on if the answer stands there word for word. Without an `answer_column`
    the item's last `answer_words` words stand for the answer.

    Places with a `cosine` to an item from the given one on are compared with it word by word. If
    `exhaustive`, so are those that hold its answer or enough of its rarer words, and no leak is missed;
    else some leaks with few of their item's words are.

    An item under `least_words` words is a leak where it stands word for word, if its answer, where one
    is given, stands in the same document; reworded, it would be like too many phrases. This holds
    for an item of one common word too.

    Words are runs of letters and digits, in lower case. Missing or empty texts match nothing. A missing id stays missing; rows that
    repeat a document or an item give one pair.
    """
    texts = docs.select(id_of(id_column).alias("id"), F.lower(text_of(text_column)).alias("text"))
    answer = F.lit(None).cast("string") if answer_column is None else F.lower(F.col(answer_column).cast("string"))
    items = stored(benchmark.select(id_of(item_column).alias("item"), F.lower(text_of(text_column)).alias("text"), answer.alias("answer")).distinct(), "items")
    space = latent_space(texts)
    found = None
    blocks = items.count() // ITEM_BLOCK + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        rows = [(r.item, r.text, r.answer) for r in rows]
        grouped, short = _group_items(rows, space, answer_words, max(certain, likely), least_words), _short_items(rows, least_words)
        places = texts.mapInArrow(
            lambda it, g=grouped, s=short: _search(it, g, s, space, cosine, certain, likely, exhaustive),
            "id long, item long, overlap double, cosine double, has_answer boolean, first_word long, last_word long",
        )
        found = places if found is None else found.unionAll(places)
    best = found.groupBy("id", "item").agg(F.max(F.struct("overlap", "cosine", "has_answer", "first_word", "last_word")).alias("best"))
    return best.select(
        given_id("id", id_column), given_id("item", item_column), "best.cosine", "best.overlap", "best.has_answer", "best.first_word", "best.last_word"
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options: object) -> DataFrame:
    """The documents without any benchmark item, with all their columns."""
    key = row_key(id_column, text_column)
    leaks = find_leaks(docs.select(key.alias("_gone"), text_column), benchmark, id_column="_gone", text_column=text_column, **options)
    gone = stored(leaks.select("_gone").distinct(), "leaks")
    return docs.join(gone, key == F.col("_gone"), "left_anti")


def latent_space(texts: DataFrame) -> LatentSpace:
    """Leading directions of all passages of the column `text`."""
    seen = texts.mapInArrow(_frequencies, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()  # TERMS + 1 rows at most
    counts = np.zeros(TERMS + 1)
    counts[seen["term"]] = seen["n"]
    weight = np.log((1 + counts[TERMS]) / (1 + counts[:TERMS])).astype(np.float32)
    probe = np.random.default_rng(5).standard_normal((TERMS, DIRECTIONS)).astype(np.float32)
    parts = texts.mapInArrow(lambda it: _project(it, weight, probe), "slice int, sums binary")
    sums = parts.repartition("slice").mapInArrow(_add, "slice int, sums binary").groupBy("slice").agg(F.collect_list("sums").alias("sums"))
    image = np.zeros((TERMS, DIRECTIONS))
    for row in sums.collect():  # TERMS x DIRECTIONS numbers in all
        image[_rows_of(row["slice"])] = sum(np.frombuffer(s, np.float64) for s in row["sums"]).reshape(-1, DIRECTIONS)
    # A small multiple of the identity keeps the factorization stable where the corpus has few passages.
    shift = 1e-6 * np.linalg.norm(image) + 1e-9
    image += shift * probe
    core = probe.T.astype(np.float64) @ image
    root = np.linalg.cholesky((core + core.T) / 2)
    directions, strength, _ = np.linalg.svd(np.linalg.solve(root, image.T).T, full_matrices=False)
    # Equal strength in all directions: else the few that tell languages apart would decide.
    return LatentSpace((directions / np.maximum(strength, 0.1 * strength[0]) * weight[:, None]).astype(np.float32), weight)


_SLICES = 32


def _rows_of(part: int) -> slice:
    size = TERMS // _SLICES
    return slice(part * size, (part + 1) * size)


def _terms(batch: pa.RecordBatch, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray, Words]:
    """Word hashes of a batch's texts, their terms, and the words."""
    data, offsets = text_bytes(batch.column("text"))
    words = split_words(data, offsets, _ALNUM)
    hashes = hasher(data, words)
    return hashes, (hashes % np.uint64(TERMS)).astype(np.int64), words


def _passages(terms: np.ndarray, words: Words) -> Iterator[np.ndarray]:
    """Term counts of passages of PASSAGE words, some hundred at a time; a passage ends with its text."""
    place = np.arange(len(terms)) - words.first[words.row]
    passage = np.cumsum(place % PASSAGE == 0) - 1
    for lo in range(0, int(passage[-1]) + 1 if len(passage) else 0, 256):
        a, b = np.searchsorted(passage, [lo, lo + 256])
        rows = int(passage[b - 1]) + 1 - lo
        yield np.bincount((passage[a:b] - lo) * TERMS + terms[a:b], minlength=rows * TERMS).reshape(rows, TERMS)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many passages each term stands; the number of passages comes last."""
    hasher, counts = WordHasher(), np.zeros(TERMS + 1, np.int64)
    for batch in row_blocks(batches, "text"):
        _, terms, words = _terms(batch, hasher)
        for passages in _passages(terms, words):
            counts[:TERMS] += np.count_nonzero(passages, axis=0)
            counts[TERMS] += len(passages)
    yield pa.record_batch({"term": np.arange(TERMS + 1, dtype=np.int32), "n": counts})


def _project(batches: Iterator[pa.RecordBatch], weight: np.ndarray, probe: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A'(A P) over the passages A of a task (TF-IDF rows of unit length) and the probe P."""
    hasher, image = WordHasher(), np.zeros((TERMS, DIRECTIONS))
    for batch in row_blocks(batches, "text"):
        _, terms, words = _terms(batch, hasher)
        for passages in _passages(terms, words):
            rows = passages.astype(np.float32) * weight
            image += rows.T @ (rows @ probe / np.maximum(np.einsum("ij,ij->i", rows, rows), 1e-12)[:, None])
    yield pa.record_batch({"slice": np.arange(_SLICES, dtype=np.int32), "sums": pa.array([image[_rows_of(i)].tobytes() for i in range(_SLICES)], pa.binary())})


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the slices that reach a task, one at a time."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, data in zip(batch.column("slice").to_pylist(), batch.column("sums")):
            sums[part] = sums.get(part, 0) + np.frombuffer(data.as_buffer(), np.float64)
    if sums:
        yield pa.record_batch({"slice": pa.array(list(sums), pa.int32()), "sums": pa.array([s.tobytes() for s in sums.values()], pa.binary())})


def _hashed(texts: list[str]) -> list[np.ndarray]:
    """Word hashes of each text."""
    hashes, _, words = _terms(pa.record_batch({"text": pa.array(texts, pa.string())}), WordHasher())
    return [hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]


def _short_items(rows: list[tuple[int, str, str | None]], least_words: int) -> list[ShortItems]:
    words, answers = _hashed([t for _, t, _ in rows]), _hashed([a or "" for _, _, a in rows])
    out = []
    for length in range(1, least_words):
        grams = sorted((int(ngrams(w, length)[0]), i) for i, w in enumerate(words) if len(w) == length)
        if grams:
            out.append(ShortItems(length, [rows[i][0] for _, i in grams], np.array([g for g, _ in grams], np.uint64), [answers[i] for _, i in grams]))
    return out


def _group_items(rows: list[tuple[int, str, str | None]], space: LatentSpace, answer_words: int, certain: float, least_words: int) -> list[Items]:
    words, answers = _hashed([t for _, t, _ in rows]), _hashed([a or "" for _, _, a in rows])
    groups: dict[int, list[int]] = {}
    for i, own in enumerate(words):
        if len(own) >= max(least_words, 1):
            # Lengths in steps of a quarter share their windows.
            groups.setdefault(int(round(1.25 ** round(np.log(len(own)) / np.log(1.25)))), []).append(i)
    out = []
    for length, members in sorted(groups.items()):
        sums = np.stack([space.terms[(words[i] % np.uint64(TERMS)).astype(np.int64)].sum(axis=0) for i in members])
        directions = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        ends = [answers[i] if len(answers[i]) else words[i][-answer_words:] for i in members]
        rarer = [_rarer(words[i], space, certain) for i in members]
        rare, rare_of = np.concatenate([w for w, _ in rarer]), np.repeat(np.arange(len(members)), [len(w) for w, _ in rarer])
        order = np.argsort(rare, kind="stable")
        shared = np.array([n for _, n in rarer])
        key_at = np.array([np.argmax(_weights(e, space)) for e in ends])
        key = np.array([e[k] for e, k in zip(ends, key_at)], np.uint64)
        key_of = np.argsort(key, kind="stable")
        ids, own = [rows[i][0] for i in members], [words[i] for i in members]
        out.append(Items(length, ids, directions.astype(np.float32), own, ends, rare[order], rare_of[order], shared, key[key_of], key_of, key_at[key_of]))
    return out


def _weights(words: np.ndarray, space: LatentSpace) -> np.ndarray:
    return space.weight[(words % np.uint64(TERMS)).astype(np.int64)]


def _rarer(words: np.ndarray, space: LatentSpace, certain: float) -> tuple[np.ndarray, int]:
    """Rarer words of an item, and how many of them stand in any place with the part `certain` of its words.

    Such a place lacks at most n - least of the item's n words, so it has `shared` of any n - least + shared.
    """
    least = max(1, int(np.ceil(certain * len(words) - 1e-9)))
    shared = min(SHARED, least)
    return np.unique(words[np.argsort(-_weights(words, space), kind="stable")[: len(words) - least + shared]]), shared


def _search(
    batches: Iterator[pa.RecordBatch],
    groups: list[Items],
    short: list[ShortItems],
    space: LatentSpace,
    cosine: float,
    certain: float,
    likely: float,
    exhaustive: bool,
) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    masks = [[_masks(w) for w in g.words] for g in groups]
    directions = np.concatenate([g.directions for g in groups]) if groups else np.zeros((0, DIRECTIONS), np.float32)
    starts = np.cumsum([0, *(len(g.ids) for g in groups)])
    known = np.zeros(1 << 20, bool)
    for group in groups:
        known[np.concatenate([group.rare, group.key]) % np.uint64(len(known))] = True
    for batch in row_blocks(batches, "text", 1 << 19):
        hashes, terms, words = _terms(batch, hasher)
        rare = np.flatnonzero(known[hashes % np.uint64(len(known))])
        close, passage = _close(directions, terms, words, space.terms, cosine)
        ids = batch.column("id").to_pylist()
        found = [(ids[row], item, 1.0, 1.0, True, first, first + s.length) for s in short for row, item, first in _word_for_word(s, hashes, words)]
        for group, own, start in zip(groups, masks, starts):
            # Windows of the items' length, at every quarter of it, and a quarter more on both sides.
            size, margin = max(1, round(group.length / STEP)) * STEP, group.length // 4
            mine = (close >= start) & (close < start + len(group.ids))
            places = _around(group, own, close[mine] - start, passage[mine], hashes, words, size, likely)
            if exhaustive:
                places = np.concatenate([places, _possible(group, hashes, rare, words, size, margin)])
            items, begins = np.divmod(np.unique(places), max(len(hashes), 1))
            for i, begin in zip(items.tolist(), begins.tolist()):
                row = words.row[begin]
                at, end = words.first[row], words.first[row + 1]
                lo, hi = max(begin - margin, at), min(begin + size + margin, end)
                place = hashes[lo:hi].tolist()
                overlap = _common(own[i], place) / len(group.words[i])
                if overlap >= likely:
                    answer = group.answers[i].tolist()
                    has = any(place[k : k + len(answer)] == answer for k in range(len(place) - len(answer) + 1))
                    if overlap >= certain or has:
                        direction = space.terms[terms[begin : min(begin + size, end)]].sum(axis=0)
                        near = float(direction @ group.directions[i] / max(np.linalg.norm(direction), 1e-9))
                        found.append((ids[row], group.ids[i], overlap, near, has, int(lo - at), int(hi - at)))
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.bool_(), pa.int64(), pa.int64()]
        names = ["id", "item", "overlap", "cosine", "has_answer", "first_word", "last_word"]
        yield pa.record_batch([pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)], names)


def _word_for_word(short: ShortItems, hashes: np.ndarray, words: Words) -> Iterator[tuple[int, int, int]]:
    """Texts, the items that stand in them, with their answer if they have one, and each item's first word."""
    grams = ngrams(hashes, short.length)
    index, at = _matches(short.grams, grams, np.flatnonzero(np.isin(grams, short.grams)))
    inside = words.row[at] == words.row[at + short.length - 1]
    index, at = index[inside], at[inside]
    # One place of each item in a text is enough.
    for k in np.unique(words.row[at] * len(short.ids) + index, return_index=True)[1]:
        row, answer = int(words.row[at[k]]), short.answers[index[k]]
        begin, end = words.first[row], words.first[row + 1]
        if _stands(answer, hashes[begin:end]):
            yield row, short.ids[index[k]], int(at[k] - begin)


def _stands(part: np.ndarray, whole: np.ndarray) -> bool:
    """Whether `part` stands in `whole` without gaps."""
    count = len(whole) - len(part) + 1
    same = np.ones(max(count, 0), bool)
    for k, word in enumerate(part):
        same &= whole[k : k + len(same)] == word
    return bool(same.any())


def _matches(known: np.ndarray, hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an index into the sorted `known` and a place of `at` where that word stands."""
    lo, hi = np.searchsorted(known, hashes[at], "left"), np.searchsorted(known, hashes[at], "right")
    return gather_ranges(lo, hi - lo)[0], np.repeat(at, hi - lo)


def _close(directions: np.ndarray, terms: np.ndarray, words: Words, space: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Items and the first word of each passage that has at least this cosine to them.

    Passages of two steps of HALF words begin at every step of a text.
    """
    count = -(-np.diff(words.first) // HALF) + 1
    first_step = np.concatenate([[0], np.cumsum(count)])
    # Texts are padded to whole steps, and by one more, with a term without weight.
    padded = np.full(first_step[-1] * HALF, len(space))
    padded[first_step[words.row] * HALF + np.arange(len(terms)) - words.first[words.row]] = terms
    space = np.vstack([space, np.zeros_like(space[:1])])
    step, item = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for lo in range(0, int(first_step[-1]), 512):
        steps = np.take(space, padded[lo * HALF : (lo + 513) * HALF], axis=0).reshape(-1, HALF, space.shape[1]).sum(axis=1)
        passages = steps[:-1] + steps[1:]
        least = np.maximum(cosine * np.linalg.norm(passages, axis=1), 1e-9)
        at, near = np.nonzero(passages @ directions.T >= least[:, None])
        step.append(at + lo)
        item.append(near)
    at = np.concatenate(step)
    row = np.searchsorted(first_step, at, "right") - 1
    # A passage from the padding on would hold words of the next text.
    inside = at + 1 < first_step[row + 1]
    return np.concatenate(item)[inside], (words.first[row] + (at - first_step[row]) * HALF)[inside]


def _around(
    group: Items, masks: list[dict[int, int]], item: np.ndarray, passage: np.ndarray, hashes: np.ndarray, words: Words, size: int, likely: float
) -> np.ndarray:
    """Windows that meet a passage, where it and what surrounds it have the part `likely` of the item's words in any order."""
    row = words.row[passage]
    lo, hi = np.maximum(passage - size - group.length // 4, words.first[row]), passage + 2 * HALF + size + group.length // 4
    hi = np.minimum(hi, words.first[row + 1])
    missing = [len(m) - len(m.keys() & hashes[a:b].tolist()) for m, a, b in zip([masks[i] for i in item.tolist()], lo.tolist(), hi.tolist())]
    length = np.array([len(w) for w in group.words])[item]
    enough = length - np.array(missing, np.int64) >= likely * length
    item, passage = item[enough], passage[enough]
    return _windows(item, passage, passage - size, passage + 2 * HALF, words, size)


def _windows(item: np.ndarray, word: np.ndarray, after: np.ndarray, last: np.ndarray, words: Words, size: int) -> np.ndarray:
    """Windows of the text of `word` that begin behind word `after` and up to `last`.

    Each is given as its item times the number of words, plus its first word.
    """
    row = words.row[word]
    at, end = words.first[row], words.first[row + 1]
    stride = max(1, size // STEP // 4) * STEP
    low = np.maximum((after - at) // stride + 1, 0)
    count = np.maximum(np.minimum(last, end - 1) - at - low * stride, -1) // stride + 1
    index, _ = gather_ranges(low, count)
    return np.repeat(item, count) * len(words.row) + np.repeat(at, count) + index * stride


def _possible(group: Items, hashes: np.ndarray, rare: np.ndarray, words: Words, size: int, margin: int) -> np.ndarray:
    """Windows that can hold an item by its answer and rarer words, numbered as by `_windows`."""
    pairs = zip(_sharing(group, hashes, rare, words, size + 2 * margin), _answered(group, hashes, rare, words))
    item, first, last = (np.concatenate(p) for p in pairs)
    return _windows(item, first, last - size - margin, first + margin, words, size)


def _sharing(group: Items, hashes: np.ndarray, rare: np.ndarray, words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Items and the first and last of as many of their rarer words as needed, within `width` words of a text."""
    index, at = _matches(group.rare, hashes, rare)
    order = np.lexsort((at, group.rare_of[index]))
    item, at = group.rare_of[index][order], at[order]
    last = np.arange(len(at)) + group.shared[item] - 1
    first = np.flatnonzero(last < len(at))
    last = last[first]
    near = (item[last] == item[first]) & (words.row[at[last]] == words.row[at[first]]) & (at[last] - at[first] < width)
    return item[first[near]], at[first[near]], at[last[near]]


def _answered(group: Items, hashes: np.ndarray, rare: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Items and the first and last word of each place where their answer stands."""
    index, at = _matches(group.key, hashes, rare)
    item, first = group.key_of[index], at - group.key_at[index]
    size = np.array([len(a) for a in group.answers])
    inside = (first >= words.first[words.row[at]]) & (first + size[item] <= words.first[words.row[at] + 1])
    item, first = item[inside], first[inside]
    answers, start = np.concatenate(group.answers), np.cumsum(size) - size
    for k in range(size.max()):
        same = size[item] <= k
        more = np.flatnonzero(~same)
        same[more] = hashes[first[more] + k] == answers[start[item[more]] + k]
        item, first = item[same], first[same]
    return item, first, first + size[item] - 1


def _masks(words: np.ndarray) -> dict[int, int]:
    """For each word of an item, a bit at each of its places."""
    masks: dict[int, int] = {}
    for i, word in enumerate(words.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    return masks


def _common(masks: dict[int, int], words: list[int]) -> int:
    """Length of the longest common subsequence, a word at a time over all places of the item at once."""
    row = 0
    for word in words:
        if mask := masks.get(word):
            either = row | mask
            row = either & ((either - ((row << 1) | 1)) ^ either)
    return row.bit_count()
