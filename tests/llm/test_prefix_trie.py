"""The tree of beginnings against dictionaries over all prefixes. The chat turns are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from participa.llm import prefix_trie as module
from participa.llm.prefix_trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    out = []
    for node, convs in members.items():
        subtree = list(below(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in subtree if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(not children[n] for n in subtree)
        out.append((min(convs), len(node), parent, len(convs), len(children[node]), leaves, saved, sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def check(spark, conversations: dict[int, list[tuple[str, str]]]) -> None:
    rows = [(c, i, *turn, 0, "x") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, shard long, path string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted((tuple(r[c] for c in COLUMNS) for r in prefix_trie(turns, ids).collect()), key=str) == plain_trie(conversations)


@pytest.mark.parametrize("block", [2, 8])
def test_nodes_equal_those_of_all_prefixes(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    rng = random.Random(block)
    said = [("user", "one two"), ("assistant", "three"), ("user", ""), ("user", "four five six")]
    conversations = {i: [rng.choice(said[: rng.choice([1, 2, 4])]) for _ in range(rng.choice([0, 1, 2, 3, 4, 8, 16, 17]))] for i in range(300)}
    conversations |= {i: said * 3 for i in range(1000, 1200)}  # one very common conversation
    check(spark, conversations)


def test_long_and_few_conversations(spark):
    check(spark, {5: [("user", f"word {i}") for i in range(400)], 3: [("user", f"word {i}") for i in range(390)]})
    check(spark, {9: []})


def test_missing_values_and_no_rows(spark):
    rows = [(1, 1, "user", "b"), (1, None, None, None), (None, 0, "", ""), (None, 1, "user", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r["conv_id"], r["depth"], r["parent_conv_id"], r["n_convs"], r["saved_tokens"]) for r in prefix_trie(turns).collect()}
    assert got == {(None, 0, None, 2, 1), (None, 1, None, 2, 1), (None, 2, None, 2, 1)}
    assert prefix_trie(turns.where("false")).count() == 0
