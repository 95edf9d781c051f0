"""Funder and author resolution: hand-built odd rows, and a pairwise check on the sample tables."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

from pyspark.sql import functions as F

from participa.operators import entities
from participa.plans import jobs
from participa.plans.study import Study
from participa.schemas import AUTHORS, FUNDERS

STOP = set(entities.FUNDER_STOPWORDS)


def _funders(spark, names):
    rows = [("P1", 2022, "X", None, name, "BOLSA", None) for name in names]
    return spark.createDataFrame(rows, FUNDERS)


def _groups(df, key="funder_id", member="funder_name"):
    out: dict[str, set] = {}
    for r in df.collect():
        out.setdefault(r[key], set()).add(r[member])
    return {frozenset(v) for v in out.values()}


def test_funder_spellings_acronyms_and_abbreviations(spark):
    names = [
        "Agência Nacional de Fomento Científico",
        "AGENCIA NACIONAL DE FOMENTO CIENTIFICO",
        "A.N.F.C.",
        " anfc ",
        "FAP-SP",
        "FAPSP",
        "FUNDAÇÃO DE AMPARO À PESQUISA DO ESTADO SP",
        "FUNDAÇÃO DE AMPARO À PESQUISA DO ESTADO RJ",
        "Fap-Rj",
        "FAPE",
        "CIA VALE VERDE",
        "COMPANHIA VALE VERDE DE ENERGIA",
        "CONSÓRCIO ATLÂNTICO DE BIOTECNOLOGIA",
        "CABIO",
        "RECURSOS PRÓPRIOS",
        "PRÓPRIA INSTITUIÇÃO",
        "---",
    ]
    out = entities.canonical_funders(_funders(spark, names + ["A.N.F.C."]))
    groups = _groups(out.where(F.col("funder_id").isNotNull()))
    assert groups == {
        frozenset({"Agência Nacional de Fomento Científico", "AGENCIA NACIONAL DE FOMENTO CIENTIFICO", "A.N.F.C.", " anfc "}),
        frozenset({"FAP-SP", "FAPSP", "FUNDAÇÃO DE AMPARO À PESQUISA DO ESTADO SP"}),
        frozenset({"FUNDAÇÃO DE AMPARO À PESQUISA DO ESTADO RJ", "Fap-Rj"}),
        # FAPE fits both state foundations equally, so it is linked to neither.
        frozenset({"FAPE"}),
        frozenset({"CIA VALE VERDE", "COMPANHIA VALE VERDE DE ENERGIA"}),
        frozenset({"CONSÓRCIO ATLÂNTICO DE BIOTECNOLOGIA", "CABIO"}),
        frozenset({"RECURSOS PRÓPRIOS"}),
        frozenset({"PRÓPRIA INSTITUIÇÃO"}),
    }
    by_name = {r.funder_name: r for r in out.collect()}
    assert by_name["A.N.F.C."].n_rows == 2
    assert by_name["A.N.F.C."].canonical_name == "Agência Nacional de Fomento Científico"
    assert by_name["Agência Nacional de Fomento Científico"].canonical_acronym == "ANFC"
    assert by_name["---"].funder_id is None
    assert out.count() == len(names)


def _compact_words(name):
    stripped = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return [w for w in re.split(r"[^A-Z0-9]+", stripped.upper()) if w]


def _variants(content):
    init = [w if len(w) <= 3 else w[0] for w in content]
    base = "".join(init)
    others = set()
    if len(content) >= 3:
        others |= {"".join(init[:i] + init[i + 1 :]) for i in range(len(init))}
    for i in range(len(init)):
        for p in (2, 3):
            others.add("".join(init[:i] + [content[i][:p]] + init[i + 1 :]))
    others.discard(base)
    return base, others


def brute_force_funders(names):
    """Union-find over links found by comparing every acronym with every full name."""
    info = {}
    for n in names:
        words = _compact_words(n)
        if not words:
            continue
        content = [w for w in words if w not in STOP]
        info[n] = ("".join(words), len(words) == 1 or max(map(len, words)) <= 3, content)
    parent = {c: c for c, _, _ in info.values()}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)

    fulls = {c: content for c, acr, content in info.values() if not acr and len(content) >= 2}
    for c, acr, _ in info.values():
        if acr and len(c) >= 2:
            exact = {f for f, content in fulls.items() if _variants(content)[0] == c}
            loose = {f for f, content in fulls.items() if c in _variants(content)[1]}
            fits = exact or loose
            if len(fits) == 1:
                union(c, fits.pop())
    for s, sc in fulls.items():
        fits = set()
        for f, fc in fulls.items():
            head, full_head = sc[0], fc[0]
            if (
                len(head) < len(full_head)
                and head[0] == full_head[0]
                and fc[1 : len(sc)] == sc[1:]
                and re.match("^" + ".*".join(head), full_head)
            ):
                fits.add(f)
        if len(fits) == 1:
            union(s, fits.pop())
    out: dict[str, set] = {}
    for n, (c, _, _) in info.items():
        out.setdefault(find(c), set()).add(n)
    return {frozenset(v) for v in out.values()}


def test_funders_match_pairwise_comparison(spark, sf001):
    out = jobs.funder_name_canonical(spark, sf001)
    names = [r.funder_name for r in out.collect()]
    assert len(names) == len(set(names))
    assert _groups(out.where(F.col("funder_id").isNotNull())) == brute_force_funders(names)


def _authors(spark, rows):
    ts = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    full = [(prod, pid, 2022, prog, order, name, "DISCENTE", None, None, ts) for prod, pid, prog, order, name in rows]
    return spark.createDataFrame(full, AUTHORS)


def test_author_rows_resolve_to_known_and_new_persons(spark):
    # Invented names in the formats author lists use.
    rows = [
        (1, 11, "A", 1, "Giloela de Suviuza Dabeante"),
        (2, 11, "A", 1, "DABEANTE, Giloela"),
        (3, None, "A", 2, "DABEANTE, G."),
        (4, None, "B", 1, "  giloela  de suviuza dabeante "),
        (5, 21, "A", 1, "Maria Clara Souza"),
        (6, 22, "B", 1, "Marta Souza"),
        (7, None, "B", 2, "SOUZA, M."),
        (8, None, "C", 1, "SOUZA, M."),
        (9, None, "C", 1, "Bail Dijeeira Culoares"),
        (10, None, "C", 2, "CULOARES, Bail"),
        (11, None, "C", 3, "CULOARES, B."),
        (12, None, "D", 1, "Pedro Nunes Filho"),
        (13, None, "D", 1, "NUNES FILHO, P."),
        (14, None, "D", 2, None),
    ]
    out = {r.production_id: r for r in entities.disambiguate_authors(_authors(spark, rows)).collect()}
    assert sorted(out) == [3, 4, 7, 8, 9, 10, 11, 12, 13, 14]
    assert (out[3].person_id, out[3].method) == (11, "known")
    assert (out[4].person_id, out[4].method) == (11, "known")
    # Two known Souzas start with M; the program decides where one exists.
    assert (out[7].person_id, out[7].method) == (22, "known_in_program")
    assert out[8].person_id is None and out[8].resolved_person == "N:M SOUZA"
    assert out[9].resolved_person == out[10].resolved_person == out[11].resolved_person == "N:BAIL DIJEEIRA CULOARES"
    assert out[12].surname == "NUNES FILHO" and out[12].resolved_person == out[13].resolved_person
    assert out[14].resolved_person is None and out[14].method == "no_name"


def brute_force_known(rows):
    """For each id-less row, the persons with an id whose name forms fit its name, found by scanning them all."""
    parsed = {}
    for prod, order, pid, prog, surname, given in rows:
        parsed.setdefault((surname, tuple(given or ())), set()).add(pid)
    persons: dict[str, list[tuple[int, tuple]]] = {}
    for (surname, given), pids in parsed.items():
        for pid in pids:
            if pid is not None:
                persons.setdefault(surname, []).append((pid, given))

    def fits(form, other):
        if all(len(w) >= 2 for w in form) and len(form) <= len(other) and tuple(other[: len(form)]) == form and all(len(o) >= 2 for o in form):
            return True
        return len(form) <= len(other) and all(w[0] == o[0] for w, o in zip(form, other)) and any(len(w) == 1 for w in form)

    answer = {}
    for prod, order, pid, prog, surname, given in rows:
        if pid is None and surname is not None and given:
            found = {p for p, g in persons.get(surname, []) if fits(tuple(given), g)}
            answer[(prod, order)] = found
    return answer


def test_known_matches_agree_with_a_scan(spark, sf0001):
    authors = Study.open(spark, sf0001).tables.authors
    parsed = entities.parse_author_names(authors.where(F.col("author_name").isNotNull()).select("author_name").distinct())
    rows = [
        (r.production_id, r.author_order, r.person_id, r.program_id, r.surname, r.given)
        for r in authors.join(parsed, "author_name").select("production_id", "author_order", "person_id", "program_id", "surname", "given").collect()
    ]
    expected = brute_force_known(rows)
    got = entities.disambiguate_authors(authors).where(F.col("method") == "known").select("production_id", "author_order", "person_id").collect()
    assert got, "the sample holds id-less rows of known persons"
    for r in got:
        assert expected[(r.production_id, r.author_order)] == {r.person_id}
    unique = {k for k, v in expected.items() if len(v) == 1}
    assert unique == {(r.production_id, r.author_order) for r in got}


def test_funding_per_canonical_funder_matches_a_direct_count(spark, sf001):
    s = Study.open(spark, sf001)
    from participa.operators import indicators

    in_scope = indicators.funders_in_scope(s.funders, s.programs, s.scope)
    canonical = entities.canonical_funders(s.tables.funders)
    got = {r.funder_id: r for r in entities.funding_by_canonical_funder(in_scope, canonical).collect()}
    by_compact = {"".join(_compact_words(r.funder_name)): r.funder_id for r in canonical.collect() if r.funder_id is not None}
    want: dict = {}
    links = in_scope.select("funder_name", "program_id", "project_id", "institution").collect()
    for r in links:
        fid = by_compact.get("".join(_compact_words(r.funder_name)))
        w = want.setdefault(fid, {"projects": set(), "programs": set(), "inst": set(), "names": set(), "links": 0})
        w["projects"].add((r.program_id, r.project_id))
        w["programs"].add(r.program_id)
        if r.institution is not None:
            w["inst"].add(r.institution)
        w["names"].add(r.funder_name)
        w["links"] += 1
    assert set(got) == set(want)
    for fid, w in want.items():
        g = got[fid]
        assert (g.n_projects, g.n_programs, g.n_institutions, g.n_spellings, g.n_links) == (
            len({p for p in w["projects"] if None not in p}),
            len({p for p in w["programs"] if p is not None}),
            len(w["inst"]),
            len(w["names"]),
            w["links"],
        )
    assert sum(g.n_links for g in got.values()) == len(links)
