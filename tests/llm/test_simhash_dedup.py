"""SimHash groups against a comparison of all pairs."""

import random
import re

import xxhash

from participa.llm.simhash_dedup import _connecting_links, simhash_groups

import numpy as np


def plain_fingerprint(text: str | None, size: int = 3) -> int:
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids: list, prints: list[int]) -> list:
    component = list(range(len(ids)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2 and component[i] != component[j]:
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    smallest = {}
    for c, i in zip(component, ids):
        smallest[c] = min(smallest.get(c, i), i, key=lambda x: (x is not None, x))
    return [smallest[c] for c in component]


def check(spark, rows: list[tuple]) -> None:
    got = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string, print string, root long")).collect()
    prints = [plain_fingerprint(r[1]) for r in rows]
    want = list(zip([r[0] for r in rows], [f"{p:016x}" for p in prints], plain_components([r[0] for r in rows], prints)))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_groups_equal_those_of_all_pairs(spark, prose):
    rng = random.Random(3)
    texts = [prose(rng.randrange(3, 300)) for _ in range(60)]
    for _ in range(140):  # copies with a word changed, and copies of these
        words = rng.choice(texts).split(" ")
        words[rng.randrange(len(words))] = "other"
        texts.append(" ".join(words))
    odd = ["", None, " \t\n", "One", "ONE", "one two", "Ünï  códe\nX", "a b c a b c a b c", "long " * 50000]
    check(spark, [(i * 7 % 1009, t, "clash", 0) for i, t in enumerate(texts + odd)])


def test_missing_and_repeated_ids_and_no_rows(spark, prose):
    a, b = prose(80), prose(80)
    check(spark, [(None, a, "", 0), (None, b, "", 0), (5, b, "", 0), (5, a + " more", "", 0), (5, b, "", 0)])
    check(spark, [])


def test_groups_that_fill_several_tiles(spark, monkeypatch, prose):
    """Made-up fingerprints that all share a third, in an order that splits groups over tiles."""
    from pyspark.sql import functions as F

    from participa.llm import simhash_dedup
    from participa.operators.network import star_components

    rng = random.Random(5)
    prints = {rng.randrange(1 << 12) << 50 for _ in range(9000)} | {rng.randrange(1 << 60) for _ in range(500)}
    prints = sorted(prints)
    links = simhash_dedup._links(spark.createDataFrame([(p,) for p in prints], "print long"))
    roots = {r["node"]: r["root"] for r in star_components(links).collect()}
    values = np.array(prints, np.uint64)
    u, v = _connecting_links(values, len(values))
    want = {r["node"]: r["root"] for r in star_components(spark.createDataFrame([(int(values[a]), int(values[b])) for a, b in zip(u, v)], "u long, v long")).collect()}
    assert roots == want
    assert links.where(F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) > 2).count() == 0
