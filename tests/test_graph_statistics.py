"""Closeness and communities on made-up author teams, against breadth-first searches and sums over all pairs."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from participa.operators import network
from participa.operators.communities import coauthor_communities, main_programs, modularity

SCHEMA = "production_id long, person_key string, program_id string, year int"


@pytest.fixture(scope="module")
def teams() -> dict[int, tuple[str, list[str]]]:
    """Program and authors of each article: five groups with some articles in common, a chain, a pair of twins and loners."""
    rng = random.Random(9)
    made = []
    for _ in range(120):
        group = rng.randrange(5)
        authors = {f"g{group}-{rng.randrange(14)}" for _ in range(rng.randrange(1, 5))}
        if rng.random() < 0.15:
            authors.add(f"g{rng.randrange(5)}-{rng.randrange(14)}")
        made.append((f"P{group}", sorted(authors)))
    made += [("P9", [f"chain{i}", f"chain{i + 1}"]) for i in range(9)]
    made += [("P9", ["twin1", "twin2", "chain0"]), ("P9", ["alone"]), ("P8", ["alone"])]
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def authorships(spark, teams):
    return spark.createDataFrame([(i, a, program, 2022) for i, (program, authors) in teams.items() for a in authors], SCHEMA).cache()


def weights(teams) -> Counter:
    return Counter(pair for _, authors in teams.values() for pair in combinations(authors, 2))


def neighbours(teams) -> dict[str, set]:
    near = defaultdict(set)
    for _, authors in teams.values():
        for a in authors:
            near[a] |= set(authors) - {a}
    return near


def distances(near: dict[str, set], start: str) -> dict[str, int]:
    found, edge, step = {start: 0}, {start}, 0
    while edge:
        step += 1
        edge = {b for a in edge for b in near[a]} - set(found)
        found |= dict.fromkeys(edge, step)
    return found


def quality(division: dict[str, str], pairs: Counter) -> float:
    total, inside, sums = sum(pairs.values()), 0, Counter()
    for (a, b), w in pairs.items():
        inside += w * (division[a] == division[b])
        sums[division[a]] += w
        sums[division[b]] += w
    return inside / total - sum((s / 2 / total) ** 2 for s in sums.values())


def test_communities_keep_their_laws(spark, authorships, teams):
    pairs, near = weights(teams), neighbours(teams)
    edges = network.coauthor_edges(authorships)
    articles = defaultdict(Counter)
    for program, authors in teams.values():
        for a in authors:
            articles[a][program] += 1
    program = {a: min(c, key=lambda p: (-c[p], p)) for a, c in articles.items()}
    assert {r.person_key: r.program for r in main_programs(authorships).collect()} == program
    everyone = authorships.select("person_key").distinct()
    perfect = spark.createDataFrame([(a, "one" if "chain" in a or "twin" in a else a[:2]) for a in near], "person_key string, program string")
    for known in (main_programs(authorships), perfect):
        rows = coauthor_communities(everyone, edges, known).collect()
        division = {r.person_key: r.community for r in rows}
        members = defaultdict(set)
        for person, community in division.items():
            members[community].add(person)
        assert set(division) == set(near) and len(rows) == len(near) and division["alone"] == "alone"
        assert all(c == min(m) for c, m in members.items()) and all(r.community_size == len(members[r.community]) for r in rows)
        for m in members.values():
            assert set(distances({a: near[a] & m for a in m}, min(m))) == m
        best = quality(division, pairs)
        for a, b in combinations(members, 2):
            assert quality({p: a if c == b else c for p, c in division.items()}, pairs) <= best + 1e-6
        groups = {r.person_key: r.program for r in known.collect()}
        assert best >= quality(groups, pairs) - 1e-12
        links = edges.toDF("u", "v", "w", "first_year")
        assert math.isclose(modularity(known, links), quality(groups, pairs))


def test_persons_without_common_articles_stay_alone(authorships):
    alone = authorships.where("person_key = 'alone'")
    rows = coauthor_communities(alone, network.coauthor_edges(alone), main_programs(alone)).collect()
    assert [tuple(r) for r in rows] == [("alone", "alone", 1)]
