"""Statistics over made-up gendered authorships, against plain loops over the same rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from participa.operators import factors, participation
from tests.compare import spark_rows

SCHEMA = (
    "production_id long, person_key string, author_order int, year int, uf string, region string, knowledge_area string, capes_grade string, "
    "modality string, link_type string, degree_level string, first_name string, gender string"
)
NAMES = SCHEMA.replace(",", "").split()[::2]


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """300 articles with up to six authors; traits, names and genders vary, some are missing."""
    rng = random.Random(4)
    made = []
    for article in range(300):
        uf, region = rng.choice([("PR", "SUL"), ("SC", "SUL"), ("BA", None), (None, "NORTE")])
        place = {"production_id": article, "year": rng.choice([2021, 2022, 2023]), "uf": uf, "region": region}
        place |= {"knowledge_area": rng.choice(["FISICA", "QUIMICA", None]), "capes_grade": rng.choice("345"), "modality": rng.choice(["A", "P"])}
        for order, person in enumerate(rng.sample(range(80), rng.randrange(1, 7))):
            name = rng.choice(["ANA", "RUI", "ALEX", "NOA", None])
            gender = {"ANA": "F", "RUI": "M", "ALEX": "U", "NOA": rng.choice("FM"), None: "U"}[name]
            traits = {"link_type": rng.choice(["docente", "DOCENTE ", "Discente", None]), "degree_level": rng.choice(["MESTRADO", "DOUTORADO"])}
            made.append(place | traits | {"person_key": str(person), "author_order": rng.choice([order, 0]), "first_name": name, "gender": gender})
    return made


@pytest.fixture(scope="module")
def authorships(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in NAMES) for r in rows], SCHEMA).cache()


def majority(genders: list[str]) -> str:
    f, m = genders.count("F"), genders.count("M")
    return "F" if f > m else "M" if m > f else "U"


def test_retention(authorships, rows):
    years, genders = defaultdict(set), defaultdict(list)
    for r in rows:
        years[r["person_key"]].add(r["year"])
        genders[r["person_key"]].append(r["gender"])
    want = []
    for cohort in (2021, 2022, 2023):
        for g in "FMU":
            members = [p for p in years if min(years[p]) == cohort and majority(genders[p]) == g]
            for year in range(cohort, 2024):
                active = sum(year in years[p] for p in members)
                want.append((cohort, g, year, len(members), active, round(active / len(members), 6) if members else None))
    assert spark_rows(participation.author_retention(authorships)) == sorted(want, key=str)
    assert [r.n_persons for r in participation.author_retention(authorships.where("false")).collect()] == [0] * 18


def test_causes_sum_to_the_change(authorships, rows):
    got = participation.share_change_causes(authorships, 2021, 2023).collect()

    def share(year: int, keep=lambda r: True) -> tuple[int, int]:
        known = [r["gender"] for r in rows if r["year"] == year and r["gender"] != "U" and keep(r)]
        return known.count("F"), len(known)

    (f0, n0), (f1, n1) = share(2021), share(2023)
    by_trait = defaultdict(float)
    for r in got:
        by_trait[r.attribute] += r.within_effect + r.shift_effect
    assert set(by_trait) == set(participation.TRAITS)
    assert all(math.isclose(total, f1 / n1 - f0 / n0, abs_tol=1e-12) for total in by_trait.values())

    teachers = next(r for r in got if (r.attribute, r.level) == ("link_type", "DOCENTE"))
    keep = lambda r: (r["link_type"] or "").strip().upper() == "DOCENTE"
    (a0, b0), (a1, b1) = share(2021, keep), share(2023, keep)
    assert math.isclose(teachers.within_effect, (b0 / n0 + b1 / n1) / 2 * (a1 / b1 - a0 / b0))
    assert math.isclose(teachers.shift_effect, (b1 / n1 - b0 / n0) * ((a0 / b0 + a1 / b1) / 2 - (f0 / n0 + f1 / n1) / 2))
    assert (teachers.n_start, teachers.n_end) == tuple(sum(keep(r) and r["year"] == y for r in rows) for y in (2021, 2023))


def test_causes_of_levels_without_known_gender(spark):
    made = [("NEW", 2023, "F"), ("NEW", 2023, "M"), ("OLD", 2021, "F"), ("OLD", 2021, "F"), ("NONE", 2021, "U")]
    frame = spark.createDataFrame(made, "region string, year int, gender string")
    got = {r.level: (r.within_effect, r.shift_effect) for r in participation.share_change_causes(frame, 2021, 2023, ["region"]).collect()}
    assert got == {"NEW": (0, 0.5 - 0.75), "OLD": (0, -(1 - 0.75)), "NONE": (0, 0)}
    alone = participation.share_change_causes(frame.where("year = 2021"), 2021, 2023, ["region"])
    assert {(r.within_effect, r.shift_effect) for r in alone.collect()} == {(None, None)}


def test_lead_authors(authorships, rows):
    teams = defaultdict(list)
    for r in rows:
        teams[r["production_id"]].append(r)
    want = defaultdict(lambda: [0, 0, 0, 0.0])
    for team in teams.values():
        genders = [r["gender"] for r in team]
        order = sorted(team, key=lambda r: (r["author_order"], r["person_key"]))
        for position, lead in (("first", order[0]), ("last", order[-1])) if len(team) > 1 else ():
            counts = want[team[0]["knowledge_area"], position]
            counts[0] += 1
            if lead["gender"] != "U":
                counts[1] += 1
                counts[2] += lead["gender"] == "F"
                counts[3] += genders.count("F") / (genders.count("F") + genders.count("M"))
    rows_wanted = [(*key, *c[:3], round(c[3], 6), round(c[2] / c[3], 6) if c[3] else None) for key, c in want.items()]
    assert spark_rows(participation.lead_authorship(authorships)) == sorted(rows_wanted, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_uncertainty(spark, authorships, rows):
    odds = {"ANA": 0.98, "ALEX": 0.4, "RUI": 0.1, "NOA": 0.6}
    labels = spark.createDataFrame([("ANA", 0.98), ("ALEX", 0.4)], "first_name string, female_fraction double")
    predictions = spark.createDataFrame([("RUI", 0.1), ("NOA", 0.6), ("ANA", 0.5)], "first_name string, p_female double")
    states = spark.createDataFrame([("PR", "SUL"), ("BA", None), ("AC", "NORTE")], "uf string, region string")
    got = {r.uf: r for r in participation.female_share_uncertainty(authorships, states, labels, predictions).collect()}
    assert tuple(got["AC"]) == ("AC", "NORTE", 0, 0, 0, None, None) and len(got) == 3
    persons = defaultdict(list)
    here = [r for r in rows if r["uf"] == "PR"]
    for r in here:
        if r["first_name"]:
            persons[r["person_key"]].append(odds[r["first_name"]])
    k = sum(map(len, persons.values()))
    variance = sum(len(p) ** 2 * (q := sum(p) / len(p)) * (1 - q) for p in persons.values())
    pr = got["PR"]
    assert (pr.n_authorships, pr.n_named, pr.n_listed) == (len(here), k, sum(r["first_name"] in ("ANA", "ALEX") for r in here))
    assert math.isclose(pr.expected_share, sum(map(sum, persons.values())) / k) and math.isclose(pr.margin, 1.645 * math.sqrt(variance) / k)


def test_factors_fit_every_level(authorships, rows):
    traits = ["region", "knowledge_area", "link_type", "year"]
    got = factors.authorship_factors(authorships, traits).collect()
    level = lambda r, t: None if r[t] is None else str(r[t]).strip().upper()
    odds = {(r.attribute, r.level): r.odds_ratio for r in got}
    assert None not in odds.values() and set(odds) == {(t, level(r, t)) for r in rows for t in traits}
    # With the right effects, only the intercept is open; then each level's chances sum to its women.
    known = [r for r in rows if r["gender"] != "U"]
    scores = np.array([sum(math.log(odds[t, level(r, t)]) for t in traits) for r in known])
    women = np.array([r["gender"] == "F" for r in known])
    low, high = -20.0, 20.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if (1 / (1 + np.exp(-scores - middle))).sum() < women.sum() else (low, middle)
    chance = 1 / (1 + np.exp(-scores - low))
    for t, value in odds:
        at = np.array([level(r, t) == value for r in known])
        assert math.isclose(chance[at].sum(), women[at].sum(), abs_tol=1e-5)
    for r in got:
        assert r.n_authorships == sum(level(x, r.attribute) == r.level for x in rows)
        if r.n_authorships == max(x.n_authorships for x in got if x.attribute == r.attribute):
            assert r.odds_ratio == 1


def test_factors_that_the_data_do_not_determine(spark):
    """`b` repeats `a` for most rows, `c` has women only in one level, and `d` separates the rest of another."""
    made = [("X", "X", "K", "U", "F", 3), ("X", "X", "K", "U", "M", 2), ("Y", "Y", "K", "U", "F", 1), ("Y", "Y", "K", "U", "M", 2)]
    made += [("X", "X", "ONLY", "U", "F", 4), ("X", "X", "ONLY", "V", "F", 1), ("Y", "Y", "K", "V", "M", 2)]
    frame = spark.createDataFrame([r[:5] for r in made for _ in range(r[5])], "a string, b string, c string, d string, gender string")
    got = {(r.attribute, r.level): r.odds_ratio for r in factors.authorship_factors(frame, ["a", "b", "c", "d"]).collect()}
    assert got == {("a", "X"): 1, ("a", "Y"): None, ("b", "X"): 1, ("b", "Y"): None, ("c", "K"): 1, ("c", "ONLY"): None, ("d", "U"): 1, ("d", "V"): None}
    alone = {(r.attribute, r.level): r.odds_ratio for r in factors.authorship_factors(frame, ["a", "c", "d"]).collect()}
    assert math.isclose(alone["a", "Y"], (1 / 2) / (3 / 2)) and alone["c", "ONLY"] is None and alone["d", "V"] is None
    unknown = factors.authorship_factors(frame.withColumn("gender", frame.a), ["a"]).collect()
    assert {(r.level, r.n_female, r.odds_ratio) for r in unknown} == {("X", 0, 1), ("Y", 0, None)}
