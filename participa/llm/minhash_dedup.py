"""Near-duplicate documents by circulant MinHash.

Two fixed random permutations of a universe of 2^20 bins give every signature coordinate:
the first scatters a document's shingles, the second, shifted circularly by k
places, ranks them for coordinate k. The coordinates of a shingle are therefore
neighbouring entries of one table. Bands of coordinates propose pairs, and a pair links
only if the full shingle sets are similar enough.

Documents with equal shingle sets are one node. Two sets share at most the shingles that
each has in common with any other document, so a copy with many changes of its own is
known to have no link without being compared. To link a large group without listing its
pairs, each node is first compared with the leader of its buckets, the one with the
fewest shingles of its own; rounds with other leaders follow while they link anything.
What is still apart then is joined exactly, by rare shingles: if two sets are similar enough, the
first shingle they share, counted from the rarest, comes early in both.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from participa.llm.corpus import given_id, id_of, row_key, stored, text_of
from participa.llm.words import WordHasher, Words, binary_array, mix, ngrams, row_blocks, split_words, text_bytes
from participa.operators.network import star_components
from participa.session import only_result

# 32 bands of 4 coordinates: two sets of similarity 0.8 share no band with a chance of 5e-8.
BANDS, BAND_ROWS = 32, 4
_BINS = 1 << 20


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Groups of documents connected by links of similar texts.

    A document's set holds its distinct runs of `shingle_words` words, in lower
    case A-Z; one with fewer words is a single shingle. Two documents are linked if
    100 * intersection >= `percent` * union; `percent` should be 80 or more, for
    which the bands are made. Returns a row per input row: the id, n_shingles,
    component_id (the smallest id reachable over links) and kept (whether that is
    the row itself). Texts without words have no shingles and no links. A
    missing id counts as the smallest; different texts under one id have their own links.
    """
    return _grouped_rows(docs, shingle_words, percent, id_column, text_column).drop("row")


def _grouped_rows(docs: DataFrame, shingle_words: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """The rows of `near_duplicates`, each with its `row_key` as row."""
    texts = docs.select(id_of(id_column).alias("id"), row_key(id_column, text_column).alias("row"), text_of(text_column).alias("text"))
    sketches = stored(
        texts.mapInArrow(lambda it: _sketches(it, shingle_words), "id long, row long, n long, set_a long, set_b long, bands array<long>"), "sketches"
    )
    texts = texts.select("row", "text")
    same_set = ["set_a", "set_b", "n"]
    # A set's node is one of the rows that have it, so rows without an id or with a repeated one stay apart.
    nodes = sketches.where("n > 0").groupBy(*same_set).agg(F.min("row").alias("node"), F.min("id").alias("first"), F.first("bands").alias("bands"))
    buckets = nodes.select("node", "n", F.posexplode("bands").alias("band", "value")).select("node", "n", F.xxhash64("band", "value").alias("bucket"))
    crowded = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("bucket")

    def components() -> DataFrame:
        """The smallest id that each linked node reaches."""
        roots = _connect(texts, stored(buckets.join(crowded, "bucket"), "buckets"), shingle_words, percent)
        linked = roots.join(nodes.select("node", "first"), "node")
        return linked.join(linked.groupBy("root").agg(F.min("first").alias("component")), "root").select("node", "component")

    reached = only_result(components, "near-components")
    of_set = nodes.select(*same_set, "node", "first").join(reached, "node", "left")
    of_set = of_set.select(*same_set, F.coalesce("component", "first").alias("root"))
    grouped = sketches.select("id", "row", *same_set).join(of_set, same_set, "left")
    component = F.coalesce("root", "id")
    return grouped.select(
        given_id("id", id_column),
        F.col("n").alias("n_shingles"),
        F.when(component != F.lit(-(2**63)), component).alias("component_id"),
        (F.col("id") == component).alias("kept"),
        "row",
    )


def _connect(texts: DataFrame, buckets: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Roots of the nodes that have links."""
    members = buckets.select(F.col("node").alias("row")).distinct()
    sets = stored(
        texts.join(members, "row").dropDuplicates(["row"]).mapInArrow(lambda it: _sets(it, shingle_words), "node long, shingles binary"), "shingle-sets"
    )
    own = (
        sets.mapInArrow(_single_shingles, "shingle long, node long")
        .groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("sets"), F.min("node").alias("node"))
        .where("sets = 1")
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("own"))
    )
    buckets = buckets.join(own, "node", "left").withColumn("common", F.col("n") - F.coalesce("own", F.lit(0))).drop("own")
    buckets = stored(_hopeful(buckets, percent), "buckets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Pairs (u, v) whose full sets are similar enough."""
        left, right = sets.toDF("u", "set_u"), sets.toDF("v", "set_v")
        return stored(pairs.join(left, "u").join(right, "v").mapInArrow(lambda it: _similar(it, percent), "u long, v long"), "links")

    links = confirmed(_leaders(buckets.withColumn("root", F.col("node")), 0, percent))
    roots, turn = star_components(links), 1
    while True:
        placed = buckets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        split = placed.groupBy("bucket").agg(F.min("root").alias("a"), F.max("root").alias("b"), F.count(F.lit(1)).alias("size")).where("a < b")
        placed = stored(placed.join(split.select("bucket", "size"), "bucket"), "apart")
        # Small buckets are settled by direct comparison; large ones get another leader while that still links.
        large = placed.where("size > 64")
        more = None if large.isEmpty() else confirmed(_leaders(large, turn, percent))
        if more is None or more.isEmpty():
            break
        links = links.unionAll(more)
        roots = star_components(links)
        turn += 1
    apart = placed.select("node", "n", "root").distinct()
    shingles = sets.join(apart.select("node"), "node", "left_semi").mapInArrow(_single_shingles, "shingle long, node long")
    pairs = _share_rare_shingles(shingles, apart, percent)
    last = confirmed(pairs)
    return roots if last.isEmpty() else star_components(links.unionAll(last))


def _can_match(n_a: Column, common_a: Column, n_b: Column, common_b: Column, percent: int) -> Column:
    """Whether two sets could be similar enough, from their sizes and the shingles they share with any set."""
    most = F.least(common_a, common_b)
    return 100 * most >= percent * (n_a + n_b - most)


def _share_rare_shingles(shingles: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) of different roots that may be similar enough.

    With t the similarity asked for, sets of sizes a and b share t / (1 + t) * (a + b) shingles. Their
    first common shingle, rarest first, therefore has at least as many from it on in both.
    """
    share = percent / (100 + percent) - 1e-9
    counts = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    ranked = shingles.join(counts, "shingle").join(nodes, "node")
    from_here = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("sets"), "shingle"))
    ranked = ranked.select("shingle", "node", "n", "root", from_here.alias("left")).where(F.col("left") >= percent / 100 * F.col("n") - 1e-6)

    def mixed(rows: DataFrame) -> DataFrame:
        """Shingles that still have more than one root, with the least size among their sets."""
        held = rows.groupBy("shingle").agg(F.min("n").alias("least"), F.min("root").alias("a"), F.max("root").alias("b")).where("a < b")
        return rows.drop("least").join(held.select("shingle", "least"), "shingle")

    early = mixed(mixed(ranked).where(F.col("left") >= share * (F.col("n") + F.col("least"))))
    a, b = early.alias("a"), early.alias("b")
    enough = F.least("a.left", "b.left") >= share * (F.col("a.n") + F.col("b.n"))
    both = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.node") < F.col("b.node")) & (F.col("a.root") != F.col("b.root"))
    return a.join(b, both & enough).select(F.col("a.node").alias("u"), F.col("b.node").alias("v")).distinct()


def _hopeful(buckets: DataFrame, percent: int) -> DataFrame:
    """Bucket members that could be similar enough to some set as large as the bucket's smallest."""
    least = buckets.groupBy("bucket").agg(F.min("n").alias("least"))
    other = F.greatest("least", "common")
    return buckets.join(least, "bucket").where(_can_match(F.col("n"), F.col("common"), other, other, percent)).drop("least")


def _leaders(buckets: DataFrame, turn: int, percent: int) -> DataFrame:
    """One pair per node: with the first leader among its buckets that it isn't connected to yet."""
    rank = (F.col("n") - F.col("common")) / F.col("n") if turn == 0 else F.xxhash64("node", F.lit(turn)).cast("double")
    leads = buckets.groupBy("bucket").agg(F.min(F.struct(rank.alias("rank"), "node", "root", "n", "common")).alias("lead"))
    return (
        buckets.join(leads, "bucket")
        .where((F.col("root") != F.col("lead.root")) & _can_match(F.col("n"), F.col("common"), F.col("lead.n"), F.col("lead.common"), percent))
        .groupBy(F.col("node").alias("u"))
        .agg(F.min(F.struct("lead.rank", "lead.node")).alias("lead"))
        .select("u", F.col("lead.node").alias("v"))
    )


def _shingles(hashes: np.ndarray, words: Words, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    grams = ngrams(hashes, size)
    for lo, hi in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if hi - lo >= size:
            yield np.unique(grams[lo : hi - size + 1])
        else:
            yield ngrams(hashes[lo:hi], hi - lo) if hi > lo else hashes[:0]


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """Where the first permutation sends each bin, and the second's ranks as a row of all coordinates per place."""
    rng = np.random.default_rng(20)
    scatter, rank = rng.permutation(_BINS), rng.permutation(_BINS).astype(np.uint32)
    width = BANDS * BAND_ROWS
    return scatter, np.lib.stride_tricks.sliding_window_view(np.concatenate([rank, rank[: width - 1]]), width)


def _sketches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    hasher, (scatter, ranks) = WordHasher(fold_case=True), _permutations()
    for batch in row_blocks(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        words = split_words(data, offsets)
        rows = batch.num_rows
        n, sums = np.zeros(rows, np.int64), np.zeros((rows, 2), np.uint64)
        least = np.zeros((rows, BANDS * BAND_ROWS), np.uint32)
        for i, shingles in enumerate(_shingles(hasher(data, words), words, size)):
            if len(shingles):
                n[i] = len(shingles)
                sums[i] = shingles.sum(), mix(shingles ^ np.uint64(0xA5A5A5A5)).sum()
                place = scatter[(shingles >> np.uint64(44)).astype(np.int64)]
                least[i] = np.min([ranks[place[k : k + 2048]].min(axis=0) for k in range(0, len(place), 2048)], axis=0)
        bands = np.zeros((rows, BANDS), np.uint64)
        for k in range(BAND_ROWS):
            bands = mix(bands + least[:, k::BAND_ROWS])
        yield pa.record_batch(
            {
                "id": batch.column("id"),
                "row": batch.column("row"),
                "n": n,
                "set_a": sums[:, 0].copy().view(np.int64),
                "set_b": sums[:, 1].copy().view(np.int64),
                "bands": pa.ListArray.from_arrays(np.arange(0, rows * BANDS + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64)),
            }
        )


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(fold_case=True)
    for batch in row_blocks(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        words = split_words(data, offsets)
        sets = list(_shingles(hasher(data, words), words, size))
        ends = np.concatenate([[0], np.cumsum([8 * len(s) for s in sets])])
        yield pa.record_batch({"node": batch.column("row"), "shingles": binary_array(np.concatenate(sets).view(np.uint8), ends)})


def _single_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per shingle of each set."""
    for batch in row_blocks(batches, "shingles"):
        data, offsets = text_bytes(batch.column("shingles"))
        nodes = batch.column("node").to_numpy(zero_copy_only=False)
        yield pa.record_batch({"shingle": data.view(np.int64), "node": np.repeat(nodes, np.diff(offsets) // 8)})


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for i, (a, b) in enumerate(zip(batch.column("set_u"), batch.column("set_v"))):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([a, b]))
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            if 100 * common >= percent * (len(both) - common):
                kept.append(i)
        yield batch.select(["u", "v"]).take(pa.array(kept, pa.int64()))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents left when one stays of each connected group, with all their columns."""

    def gone() -> DataFrame:
        groups = _grouped_rows(docs, shingle_words, percent, id_column, text_column)
        return groups.where("not kept").select(F.col("row").alias("gone")).distinct()

    copies = only_result(gone, "near-duplicates")
    return docs.join(copies, row_key(id_column, text_column) == copies.gone, "left_anti")
