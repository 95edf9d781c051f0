"""Tree of shared conversation beginnings.

Conversations are sorted by their turns and dealt to shards by range, so each node of the tree, the
conversations with the same first turns, is a run of rows. Within a shard the turn ids form
padded matrices of a few columns at a time: a lexicographic sort orders the rows, and the columns
where neighbouring rows begin to differ mark where nodes start. Only nodes on a shard's first or last
row can go on in other shards. These are few, and are put together in the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from participa.llm.conversations import ordered_turns
from participa.llm.corpus import given_id, stored, text_of
from participa.llm.words import gather_ranges

WORDS = r"[^\x20\x09-\x0D]+"
# Turns per padded matrix: conversations that go on are sorted further in the next one.
BLOCK = 8
_PAD = np.iinfo(np.int64).min

_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = {
    "shard": pa.int64(),
    "key": pa.binary(),
    "parent_key": pa.binary(),
    "depth": pa.int64(),
    "conv_id": pa.int64(),
    "parent_conv_id": pa.int64(),
    **{name: pa.int64() for name in _SUMS},
    "ends": pa.string(),
    "ends_sha256": pa.string(),
}


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Every distinct beginning of conversations, from the empty one on.

    Turns are taken in order of turn, missing ones first, and equal numbers in order of a hash of their
    role and text; a missing role or text counts as empty. `conversations` can name conversations
    without turns. Returns a row per node: conv_id, its smallest conversation, and depth; parent_conv_id; n_convs,
    the conversations that begin so; n_children; n_leaves below it; saved_tokens, the words that its
    subtree's nodes spare when each is stored once; and ends_sha256, a digest of the ids of the
    conversations that end there. A missing id counts as the smallest and is empty in that digest. Without
    any conversation there is no node. The ids of a conversation's turns (20 bytes each) must fit a row.
    """
    role, text = text_of(role_column), text_of(text_column)
    # Two independent hashes stand for a turn; the least number is left for padding.
    ids = [F.greatest(F.xxhash64(F.lit(i), role, text), F.lit(_PAD + 1)).alias(f"id_{i}") for i in range(2)]
    words = F.regexp_count(text, F.lit(WORDS)).alias("words")
    lists = ordered_turns(turns, [*ids, words], conversations, id_column, turn_column).select(
        "id", F.flatten(F.transform("turns", lambda t: F.array(t.id_0, t.id_1))).alias("path"), F.col("turns.words").alias("words")
    )
    lists = stored(lists, "conversation-turns")
    shards = stored(lists.repartitionByRange("path", "id").withColumn("shard", F.spark_partition_id().cast("bigint")), "conversation-shards")
    # One row per shard: where the next one begins.
    heads = shards.groupBy("shard").agg(F.min(F.struct("path", "id")).alias("head"))
    following = heads.select("shard", F.lead("head.path").over(Window.orderBy("shard")).alias("path"))
    nodes = shards.groupBy("shard").cogroup(following.groupBy("shard")).applyInArrow(_shard_nodes, _ddl(_NODE))
    return _recombined(stored(nodes, "trie-nodes"), id_column)


def _ddl(fields: dict[str, pa.DataType]) -> str:
    names = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    return ", ".join(f"{name} {names[kind]}" for name, kind in fields.items())


def _recombined(nodes: DataFrame, id_column: str) -> DataFrame:
    """Nodes that lie in one shard, and those put together from several."""
    edges = nodes.where("key is not null")
    totals = edges.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _SUMS]
    )
    pieces = edges.where("ends is not null").select("key", "shard", "ends")
    digests = pieces.repartition("key").sortWithinPartitions("key", "shard").mapInArrow(_digest_pieces, "key binary, ends_sha256 string")
    totals = totals.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    totals = stored(totals, "trie-edges")
    inner = nodes.where("key is null")
    columns = ["parent_key", "depth", "conv_id", *_SUMS, "ends_sha256"]
    parents = totals.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below_edges = inner.where("parent_key is not null").select(*columns).unionAll(totals.where("parent_key is not null").select(*columns))
    root = totals.where("parent_key is null").select(*columns).withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    local = inner.where("parent_key is null").select(*columns, "parent_conv_id")
    whole = local.unionByName(below_edges.join(parents, "parent_key")).unionByName(root)
    return whole.select(
        given_id("conv_id", id_column), "depth", given_id("parent_conv_id", f"parent_{id_column}"), *_SUMS, "ends_sha256"
    )


def _digest_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's pieces, which follow each other, joined by commas."""
    key, digest = None, None

    def result() -> pa.RecordBatch:
        return pa.record_batch({"key": pa.array([key], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for k, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if k == key:
                digest.update(b"," + ends.encode())
                continue
            if digest is not None:
                yield result()
            key, digest = k, sha256(ends.encode())
    if digest is not None:
        yield result()


def _shard_nodes(rows: pa.Table, following: pa.Table) -> pa.Table:
    """The nodes of one shard; `following` holds the first path of the next shard."""
    rows = rows.combine_chunks()
    schema = pa.schema(list(_NODE.items()))
    if rows.num_rows == 0:
        return schema.empty_table()
    ids = rows.column("id").to_numpy()
    path, at = _flat(rows.column("path"))
    path, at = path.reshape(-1, 2), at // 2
    words, _ = _flat(rows.column("words"))
    order, levels = _sort_by_turns(ids, path, at)

    length = np.diff(at)[order]
    ids = ids[order]
    follow = np.array(following.column("path")[0].as_py() or [], np.int64).reshape(-1, 2)
    has_next = following.column("path")[0].is_valid
    last = path[at[order[-1]] : at[order[-1] + 1]]
    same = min(len(last), len(follow))
    shared = int(np.argmin(np.append((last[:same] == follow[:same]).all(axis=1), False))) if has_next else -1

    n = len(ids)
    depth = np.repeat(np.arange(len(levels)), [len(start) for start, _ in levels])
    start, stop = (np.concatenate([level[i] for level in levels]) for i in range(2))
    first_of = np.concatenate([[0], np.cumsum([len(s) for s, _ in levels])])
    parent = np.full(len(start), -1)
    for d in range(1, len(levels)):
        parent[first_of[d] : first_of[d + 1]] = first_of[d - 1] + np.searchsorted(levels[d - 1][0], levels[d][0], "right") - 1

    # A node that goes on is counted by the shard where it ends.
    goes_on = (stop == n) & (depth <= shared)
    n_convs = stop - start
    smallest = np.empty(len(start), np.int64)
    n_ends = np.empty(len(start), np.int64)
    for d, (a, b) in enumerate(levels):
        here = slice(first_of[d], first_of[d + 1])
        member, offsets = gather_ranges(a, b - a)
        smallest[here] = np.minimum.reduceat(ids[member], offsets[:-1])
        n_ends[here] = np.add.reduceat((length[member] == d).astype(np.int64), offsets[:-1])
    said = np.where(depth > 0, words[np.minimum(at[order[start]] + depth - 1, len(words) - 1)], 0) if len(words) else np.zeros(len(start), np.int64)
    saved = n_convs * said - np.where(goes_on, 0, said)
    leaves = ((n_ends == n_convs) & ~goes_on).astype(np.int64)
    children = np.zeros(len(start), np.int64)
    for d in range(len(levels) - 1, 0, -1):
        here = slice(first_of[d], first_of[d + 1])
        up = parent[here]
        np.add.at(saved, up, saved[here])
        np.add.at(leaves, up, leaves[here])
        np.add.at(children, up, (~goes_on[here]).astype(np.int64))

    keys = np.full(len(start), None, object)
    for on_path, row in ((start == 0, order[0]), (goes_on, order[-1])):
        names = _prefix_names(path[at[row] : at[row + 1]])
        for node in np.flatnonzero(on_path):
            keys[node] = names[depth[node]]
    listed = [",".join("" if i == _PAD else str(i) for i in ids[a : a + k].tolist()) if k else None for a, k in zip(start.tolist(), n_ends.tolist())]
    on_edge = np.array([k is not None for k in keys])
    parent_on_edge = (parent >= 0) & on_edge[parent]
    none = sha256(b"").hexdigest()
    columns = {
        "shard": np.full(len(start), rows.column("shard")[0].as_py()),
        "key": pa.array(keys, pa.binary()),
        "parent_key": pa.array(np.where(parent_on_edge, keys[parent], None), pa.binary()),
        "depth": depth,
        "conv_id": smallest,
        "parent_conv_id": pa.array(smallest[parent], mask=parent_on_edge | (parent < 0)),
        "n_convs": n_convs,
        "n_children": children,
        "n_leaves": leaves,
        "saved_tokens": saved,
        "ends": pa.array([text if edge else None for text, edge in zip(listed, on_edge)], pa.string()),
        "ends_sha256": pa.array([None if edge else none if text is None else sha256(text.encode()).hexdigest() for text, edge in zip(listed, on_edge)]),
    }
    return pa.table(columns).cast(schema)


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column in one array, and where each row's begin (and the last end)."""
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    return lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _prefix_names(path: np.ndarray) -> list[bytes]:
    """A digest of each beginning of a path, from the empty one on."""
    digest = blake2b(digest_size=16)
    names = [digest.digest()]
    for turn in path:
        digest.update(turn.tobytes())
        names.append(digest.digest())
    return names


def _sort_by_turns(ids: np.ndarray, path: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The order of rows by turns and id, and for each depth where its nodes start and stop in it."""
    length = np.diff(at)
    order = np.argsort(ids, kind="stable")
    levels = [(np.zeros(1, np.int64), np.array([len(ids)]))]
    # Rows that share all turns so far have the same group.
    group = np.zeros(len(ids), np.int64)
    for begin in range(0, int(length.max()), BLOCK):
        place = np.flatnonzero(length[order] >= begin)
        rows = order[place]
        width = min(BLOCK, int(length.max()) - begin)
        column = begin + np.arange(width)
        filled = column < length[rows, None]
        turns = np.full((len(rows), width, 2), _PAD)
        turns[filled] = path[(at[rows, None] + column)[filled]]
        flat = turns.reshape(len(rows), -1)
        ranked = np.lexsort((ids[rows], *flat.T[::-1], group[place]))
        order[place] = rows = rows[ranked]
        turns, filled = turns[ranked], filled[ranked]
        differs = np.ones((len(rows), width), bool)
        differs[1:] = (turns[1:] != turns[:-1]).any(axis=2)
        differs[1:, 0] |= group[place][1:] != group[place][:-1]
        differs = np.logical_or.accumulate(differs, axis=1)
        for k in range(width):
            held = np.flatnonzero(filled[:, k])
            starts = np.flatnonzero(differs[held, k])
            stops = np.append(starts[1:], len(held)) - 1
            levels.append((place[held[starts]], place[held[stops]] + 1))
        group[place] = np.cumsum(differs[:, -1])
    return order, levels
