"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant computes the same result as the job of the same name, written
independently as set-based SQL over views named like the source tables
(programs, productions, authors, funders, name_labels). Tests run both and
compare. Jobs whose result depends on the fitted name model have no entry.
"""

from __future__ import annotations


def _n(x: str) -> str:
    """Normalized text: accents stripped, upper case, white space collapsed and trimmed, empty to NULL."""
    return rf"nullif(trim(regexp_replace(upper(strip_accents({x})), '[\s\p{{Z}}]+', ' ', 'g')), '')"


def _trim_ws(x: str) -> str:
    return rf"regexp_replace({x}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def _first_name(x: str) -> str:
    n = _n(x)
    given = f"CASE WHEN contains({n}, ',') THEN trim(string_split({n}, ',')[-1]) ELSE {n} END"
    return f"nullif(regexp_extract({given}, '^([A-Z]{{2,}})', 1), '')"


STEM = "('ENGENHARIAS', 'CIENCIAS EXATAS E DA TERRA')"
YEARS = "(VALUES (2021), (2022), (2023)) AS y(year)"

_PROGRAM_COLS = ["program_name", "institution", "broad_area", "knowledge_area", "subarea", "municipality", "uf", "region", "modality"]

PROGS = f"""progs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY program_id, year
      ORDER BY capes_grade ASC NULLS LAST, {", ".join(c + " ASC NULLS LAST" for c in _PROGRAM_COLS)}) AS rn
    FROM (SELECT {_n("program_id")} AS program_id, year,
      {", ".join(f"{_n(c)} AS {c}" for c in _PROGRAM_COLS + ["capes_grade"])}
      FROM programs)
  ) WHERE rn = 1
)"""

_PRODUCTION_REST = ["year", "program_id", "institution", "title", "production_type", "subtype", "concentration_area", "research_line", "project_id", "issn", "thesis_linked"]

LATEST = f"""latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY production_id
      ORDER BY extracted_at DESC, {", ".join(c + " ASC NULLS LAST" for c in _PRODUCTION_REST)}) AS rn
    FROM productions
  ) WHERE rn = 1
)"""

_AUTHOR_REST = ["person_id", "year", "program_id", "author_name", "link_type", "degree_level", "author_area"]

AUTH = f"""auth AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY production_id, person_key
      ORDER BY author_order ASC NULLS LAST, extracted_at DESC NULLS LAST, {", ".join(c + " ASC NULLS LAST" for c in _AUTHOR_REST)}) AS rn
    FROM (SELECT *, coalesce(CAST(person_id AS VARCHAR), 'N:' || {_n("author_name")}) AS person_key FROM authors)
    WHERE person_key IS NOT NULL
  ) WHERE rn = 1
)"""

FUNDERS = f"""fk AS (
  SELECT DISTINCT {_n("project_id")} AS project_id, year, {_n("program_id")} AS program_id, {_n("institution")} AS institution,
    {_n("funder_name")} AS funder_name, {_n("funding_nature")} AS funding_nature, {_n("funding_program")} AS funding_program
  FROM funders WHERE year BETWEEN 2000 AND 2100
)"""

STEM_PY = f"""stem_py AS (SELECT * FROM progs WHERE year BETWEEN 2021 AND 2023 AND broad_area IN {STEM})"""

ARTS = f"""arts AS (
  SELECT l.production_id, l.year, p.program_id, p.uf, p.region, p.broad_area, p.knowledge_area, p.capes_grade, p.modality,
    l.project_id, l.title, l.issn
  FROM latest l JOIN stem_py p ON {_n("l.program_id")} = p.program_id AND l.year = p.year
  WHERE l.year BETWEEN 2021 AND 2023 AND {_n("l.subtype")} = 'ARTIGO EM PERIODICO'
)"""

STATES = """states AS (
  SELECT c.uf, r.region, CAST(c.n_programs AS BIGINT) AS n_programs
  FROM (SELECT uf, count(DISTINCT program_id) AS n_programs FROM stem_py GROUP BY uf) c
  JOIN (SELECT uf, region FROM (
          SELECT uf, region, row_number() OVER (PARTITION BY uf ORDER BY count(*) DESC, region IS NULL, region) AS rn
          FROM stem_py GROUP BY uf, region) WHERE rn = 1) r
  ON c.uf IS NOT DISTINCT FROM r.uf
)"""

ABS = """abs AS (
  SELECT coalesce(s.uf, a.uf) AS uf, coalesce(s.region, a.region) AS region, CAST(coalesce(a.n, 0) AS BIGINT) AS n_articles
  FROM states s FULL JOIN (SELECT uf, min(region) AS region, count(*) AS n FROM arts GROUP BY uf) a ON s.uf IS NOT DISTINCT FROM a.uf
)"""

ABSY = f"""absy AS (
  SELECT s.uf, CAST(y.year AS INT) AS year, CAST(coalesce(c.n, 0) AS BIGINT) AS n_articles
  FROM (SELECT DISTINCT uf FROM abs) s CROSS JOIN {YEARS}
  LEFT JOIN (SELECT uf, year, count(*) AS n FROM arts GROUP BY uf, year) c ON s.uf IS NOT DISTINCT FROM c.uf AND y.year = c.year
)"""

ABY = f"""aby AS (
  SELECT CAST(y.year AS INT) AS year, CAST(coalesce(c.n, 0) AS BIGINT) AS n_articles
  FROM {YEARS} LEFT JOIN (SELECT year, count(*) AS n FROM arts GROUP BY year) c ON y.year = c.year
)"""

PVA = """pva AS (
  SELECT coalesce(s.uf, a.uf) AS uf, CAST(coalesce(s.n_programs, 0) AS BIGINT) AS n_programs, CAST(coalesce(a.n_articles, 0) AS BIGINT) AS n_articles
  FROM states s FULL JOIN abs a ON s.uf IS NOT DISTINCT FROM a.uf
)"""

LAB = f"""lab AS (
  SELECT first_name, CAST(sum(n) AS BIGINT) AS n_total,
    CAST(sum(CASE WHEN g = 'F' THEN n ELSE 0 END) AS BIGINT) AS n_female
  FROM (SELECT {_first_name("first_name")} AS first_name, {_n("gender")} AS g, n FROM name_labels)
  WHERE first_name IS NOT NULL GROUP BY first_name
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


ARTICLE_BASE = (PROGS, LATEST, STEM_PY, ARTS)
STATE_BASE = ARTICLE_BASE + (STATES, ABS)

NORMALIZE_CATEGORIES = (
    "SELECT column_name, raw_value, "
    + _n("raw_value")
    + " AS normalized, CAST(count(*) AS BIGINT) AS n_rows FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {c} AS raw_value FROM programs" for c in ["broad_area", "knowledge_area", "subarea", "uf", "region", "capes_grade", "modality"]
    )
    + "\n) WHERE raw_value IS NOT NULL GROUP BY column_name, raw_value"
)

DEDUPLICATE_PROGRAMS = _with(PROGS) + "SELECT program_id, year, broad_area, uf, region, capes_grade, modality FROM progs"

LATEST_PRODUCTIONS = _with(LATEST) + "SELECT production_id, year, program_id, subtype, title, extracted_at FROM latest"

DEDUPLICATE_AUTHORS = _with(AUTH) + "SELECT production_id, person_key, author_order, author_name, link_type, extracted_at FROM auth"

_BLANK = r"regexp_matches(coalesce({c}, ''), '^[\s\p{{Z}}]*$')"

INVALID_PRODUCTION_ROWS = f"""SELECT production_id, year, extracted_at, reason FROM (
  SELECT *, CASE
    WHEN year IS NULL THEN 'null_year'
    WHEN year < 2000 OR year > year(extracted_at AT TIME ZONE 'UTC') THEN 'bad_year'
    WHEN {_BLANK.format(c="title")} THEN 'no_title'
    WHEN {_BLANK.format(c="subtype")} THEN 'no_subtype' END AS reason
  FROM productions) WHERE reason IS NOT NULL"""

_CHECK_SUM = " + ".join(f"TRY_CAST(substr(d, {i + 1}, 1) AS INT) * {8 - i}" for i in range(7))

INVALID_ISSN_REPORT = (
    _with(LATEST)
    + f""", x AS (SELECT production_id, issn, replace(upper({_trim_ws("issn")}), '-', '') AS d FROM latest WHERE issn IS NOT NULL),
y AS (SELECT *, CASE WHEN regexp_matches(d, '^[0-9]{{7}}[0-9X]$') THEN substr(d, 1, 4) || '-' || substr(d, 5, 4) END AS canonical,
        (11 - ({_CHECK_SUM}) % 11) % 11 AS r FROM x),
z AS (SELECT production_id, issn, canonical, CASE
        WHEN canonical IS NULL THEN 'malformed'
        WHEN substr(d, 8, 1) <> (CASE WHEN r = 10 THEN 'X' ELSE CAST(r AS VARCHAR) END) THEN 'bad_check'
        WHEN issn = canonical THEN 'ok' ELSE 'repairable' END AS status FROM y)
SELECT production_id, issn, canonical, status FROM z WHERE status <> 'ok'"""
)

ORPHAN_REPORT = (
    _with(PROGS, LATEST, AUTH, FUNDERS)
    + f"""SELECT 'production_program' AS relation, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE p.program_id IS NULL) AS BIGINT) AS n_orphans,
  CAST(min(l.production_id) FILTER (WHERE p.program_id IS NULL) AS VARCHAR) AS example_key
FROM latest l LEFT JOIN progs p ON {_n("l.program_id")} = p.program_id AND l.year = p.year
UNION ALL
SELECT 'author_production', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE p.production_id IS NULL) AS BIGINT),
  CAST(min(a.production_id) FILTER (WHERE p.production_id IS NULL) AS VARCHAR)
FROM auth a LEFT JOIN (SELECT DISTINCT production_id FROM productions) p ON a.production_id = p.production_id
UNION ALL
SELECT 'funder_program', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE p.program_id IS NULL) AS BIGINT),
  min(f.program_id) FILTER (WHERE p.program_id IS NULL)
FROM fk f LEFT JOIN progs p ON f.program_id = p.program_id AND f.year = p.year"""
)

STEM_ARTICLES = _with(*ARTICLE_BASE) + "SELECT production_id, year, program_id, uf, region, broad_area, knowledge_area, capes_grade, modality FROM arts"

CONSOLIDATE_AUTHORSHIPS = (
    _with(*ARTICLE_BASE, AUTH)
    + """SELECT a.production_id, a.person_key, r.year, r.program_id, r.uf, r.region, r.broad_area, r.capes_grade, a.link_type
FROM auth a JOIN arts r ON a.production_id = r.production_id"""
)

LINK_FUNDING = (
    _with(*ARTICLE_BASE, FUNDERS)
    + f"""SELECT r.production_id, r.year, r.program_id, r.project_id, CAST(coalesce(f.n, 0) AS BIGINT) AS n_funders, coalesce(f.n, 0) > 0 AS is_funded
FROM arts r LEFT JOIN (SELECT program_id, year, project_id, count(DISTINCT funder_name) AS n FROM fk GROUP BY program_id, year, project_id) f
  ON r.program_id = f.program_id AND r.year = f.year AND {_n("r.project_id")} = f.project_id"""
)

CROSS_PROGRAM_DUPLICATE_ARTICLES = (
    _with(*ARTICLE_BASE)
    + f"""SELECT title_key, issn_key, CAST(count(DISTINCT production_id) AS BIGINT) AS n_productions,
  CAST(count(DISTINCT program_id) AS BIGINT) AS n_programs, min(production_id) AS min_production_id
FROM (SELECT {_n("title")} AS title_key, replace(upper({_trim_ws("issn")}), '-', '') AS issn_key, production_id, program_id FROM arts)
WHERE title_key IS NOT NULL AND issn_key IS NOT NULL AND issn_key <> ''
GROUP BY title_key, issn_key HAVING count(DISTINCT production_id) >= 2"""
)

AUTHOR_FIRST_NAMES = (
    _with(AUTH, LAB)
    + f"""SELECT first_name, CAST(count(*) AS BIGINT) AS n_rows, first_name IN (SELECT first_name FROM lab) AS listed
FROM (SELECT {_first_name("author_name")} AS first_name FROM auth) WHERE first_name IS NOT NULL GROUP BY first_name"""
)

LABEL_NAMES = (
    _with(LAB)
    + """SELECT first_name, n_total, n_female, CAST(n_female / n_total AS DOUBLE) AS female_fraction,
  CASE WHEN n_female / n_total >= 0.9 THEN 'F' WHEN (n_total - n_female) / n_total >= 0.9 THEN 'M' ELSE 'U' END AS label
FROM lab"""
)

NAME_FEATURES = (
    _with(AUTH, LAB)
    + f""", names AS (SELECT first_name FROM lab UNION SELECT {_first_name("author_name")} FROM auth)
SELECT first_name, right(first_name, 1) AS s1, right(first_name, 2) AS s2, right(first_name, 3) AS s3,
  left(first_name, 1) AS p1, left(first_name, 2) AS p2, CAST(length(first_name) AS INT) AS n_letters
FROM names WHERE first_name IS NOT NULL"""
)

SPLIT_NAMES = (
    _with(LAB)
    + """SELECT first_name, label,
  CASE WHEN CAST('0x' || substr(md5(first_name), 1, 8) AS BIGINT) % 100 < 20 THEN 'test' ELSE 'train' END AS split
FROM (SELECT first_name, CASE WHEN n_female / n_total >= 0.9 THEN 'F' WHEN (n_total - n_female) / n_total >= 0.9 THEN 'M' ELSE 'U' END AS label FROM lab)
WHERE label IN ('F', 'M')"""
)

PROGRAMS_BY_STATE = _with(PROGS, STEM_PY, STATES) + "SELECT uf, region, n_programs FROM states"

ARTICLES_BY_STATE = _with(*STATE_BASE) + "SELECT uf, region, n_articles FROM abs"

ARTICLES_BY_STATE_YEAR = _with(*STATE_BASE, ABSY) + "SELECT uf, year, n_articles FROM absy"

ARTICLES_BY_YEAR = _with(*ARTICLE_BASE, ABY) + "SELECT year, n_articles FROM aby"

ARTICLES_IN_YEARS = _with(*ARTICLE_BASE) + "SELECT production_id, year, uf, region FROM arts WHERE year IN (2022)"

PERIOD_TREND = (
    _with(*STATE_BASE, ABSY)
    + """SELECT uf, slope, CASE WHEN round(slope, 6) > 0 THEN 'up' WHEN round(slope, 6) < 0 THEN 'down' ELSE 'flat' END AS trend, n_years
FROM (SELECT uf, CAST(regr_slope(n_articles, year) AS DOUBLE) AS slope, CAST(count(*) AS BIGINT) AS n_years FROM absy GROUP BY uf)"""
)

YEAR_OVER_YEAR = (
    _with(*STATE_BASE, ABSY, ABY)
    + """, series AS (SELECT TRUE AS national, CAST(NULL AS VARCHAR) AS uf, year, n_articles FROM aby UNION ALL SELECT FALSE, uf, year, n_articles FROM absy)
SELECT uf, year, n_articles, prev_articles, CAST(n_articles - prev_articles AS BIGINT) AS abs_change,
  CASE WHEN prev_articles <> 0 THEN CAST((n_articles - prev_articles) / prev_articles AS DOUBLE) END AS rel_change
FROM (SELECT *, CAST(lag(n_articles) OVER (PARTITION BY national, uf ORDER BY year) AS BIGINT) AS prev_articles FROM series)"""
)

REGION_GROUP_SHARE = (
    _with(*ARTICLE_BASE)
    + f"""SELECT n_group, n_total, CASE WHEN n_total > 0 THEN n_group / n_total END AS share FROM (
  SELECT CAST(count(*) FILTER (WHERE {_n("region")} IN ('CENTRO-OESTE', 'NORTE')) AS BIGINT) AS n_group, CAST(count(*) AS BIGINT) AS n_total FROM arts)"""
)

REGIONAL_SHARE = (
    _with(*STATE_BASE)
    + """SELECT region, n_articles, CASE WHEN sum(n_articles) OVER () > 0 THEN n_articles / sum(n_articles) OVER () END AS share,
  CAST(rank() OVER (ORDER BY n_articles DESC) AS INT) AS rank
FROM (SELECT region, CAST(sum(n_articles) AS BIGINT) AS n_articles FROM abs GROUP BY region)"""
)

MAP_INTENSITY = (
    _with(*STATE_BASE)
    + """SELECT uf, n_articles, CASE WHEN max(n_articles) OVER () > 0 THEN n_articles / max(n_articles) OVER () END AS intensity FROM abs"""
)

STATE_INEQUALITY = (
    _with(*STATE_BASE)
    + """, o AS (SELECT n_articles AS x, row_number() OVER (ORDER BY n_articles) AS i, count(*) OVER () AS n FROM abs)
SELECT CAST(count(*) AS BIGINT) AS n_states, CAST(max(x) AS BIGINT) AS max_articles, CAST(min(x) AS BIGINT) AS min_articles,
  CASE WHEN min(x) > 0 THEN max(x) / min(x) END AS max_min_ratio,
  CASE WHEN sum(x) > 0 THEN CAST(sum((2 * i - n - 1) * x) AS DOUBLE) / (count(*) * sum(x)) END AS gini
FROM o"""
)

PROGRAMS_VS_ARTICLES = (
    _with(*STATE_BASE, PVA)
    + "SELECT uf, n_programs, n_articles, CASE WHEN n_programs > 0 THEN n_articles / n_programs END AS articles_per_program FROM pva"
)

PROGRAMS_ARTICLES_FIT = (
    _with(*STATE_BASE, PVA)
    + """SELECT CAST(count(*) AS BIGINT) AS n_states,
  CASE WHEN stddev_pop(n_programs) > 0 AND stddev_pop(n_articles) > 0
       THEN covar_pop(n_programs, n_articles) / (stddev_pop(n_programs) * stddev_pop(n_articles)) END AS pearson_r,
  CASE WHEN var_pop(n_programs) > 0 THEN regr_slope(n_articles, n_programs) END AS slope,
  CASE WHEN var_pop(n_programs) > 0 THEN regr_intercept(n_articles, n_programs) END AS intercept
FROM pva"""
)

RANK_STATES = (
    _with(*STATE_BASE, PVA)
    + """SELECT uf, n_articles, n_programs, rank FROM (
  SELECT *, CAST(rank() OVER (ORDER BY n_articles DESC) AS INT) AS rank FROM pva) WHERE rank <= 10"""
)

OUTPUT_BY_GRADE = (
    _with(*ARTICLE_BASE)
    + """, pg AS (SELECT capes_grade, CAST(count(DISTINCT program_id) AS BIGINT) AS n_programs FROM stem_py GROUP BY capes_grade),
ag AS (SELECT capes_grade, count(*) AS n FROM arts GROUP BY capes_grade),
j AS (SELECT pg.capes_grade, pg.n_programs, CAST(coalesce(ag.n, 0) AS BIGINT) AS n_articles FROM pg LEFT JOIN ag ON pg.capes_grade IS NOT DISTINCT FROM ag.capes_grade)
SELECT capes_grade, n_programs, n_articles, CASE WHEN n_programs > 0 THEN n_articles / n_programs END AS articles_per_program,
  CASE WHEN sum(n_articles) OVER () > 0 THEN n_articles / sum(n_articles) OVER () END AS share
FROM j"""
)

OUTPUT_BY_PROGRAM_SIZE = (
    _with(*ARTICLE_BASE, AUTH)
    + f""", sizes AS (
  SELECT p.program_id, count(DISTINCT a.person_key) AS size
  FROM (SELECT DISTINCT program_id FROM stem_py) p
  LEFT JOIN (SELECT production_id, {_n("program_id")} AS program_id FROM latest WHERE year BETWEEN 2021 AND 2023) l ON l.program_id = p.program_id
  LEFT JOIN (SELECT production_id, person_key FROM auth WHERE {_n("link_type")} = 'DOCENTE') a ON a.production_id = l.production_id
  GROUP BY p.program_id),
banded AS (
  SELECT CASE WHEN size >= 6 THEN 3 WHEN size >= 3 THEN 2 WHEN size >= 1 THEN 1 ELSE 0 END AS band_index,
    coalesce((SELECT count(*) FROM arts r WHERE r.program_id = s.program_id), 0) AS n
  FROM sizes s),
bands AS (SELECT * FROM (VALUES (0, '0'), (1, '1-2'), (2, '3-5'), (3, '6+')) AS b(band_index, band)),
agg AS (SELECT b.band_index, b.band, CAST(count(x.band_index) AS BIGINT) AS n_programs, CAST(coalesce(sum(x.n), 0) AS BIGINT) AS n_articles
  FROM bands b LEFT JOIN banded x ON x.band_index = b.band_index GROUP BY b.band_index, b.band),
shared AS (SELECT *, CASE WHEN sum(n_articles) OVER () > 0 THEN n_articles / sum(n_articles) OVER () END AS share FROM agg)
SELECT band, n_programs, n_articles, share, sum(share) OVER (ORDER BY band_index DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_share
FROM shared"""
)

TEAM_SIZE_BY_AREA = (
    _with(*ARTICLE_BASE, AUTH)
    + """, teams AS (
  SELECT r.knowledge_area, coalesce(t.n, 0) AS team FROM arts r
  LEFT JOIN (SELECT production_id, count(*) AS n FROM auth GROUP BY production_id) t ON t.production_id = r.production_id)
SELECT knowledge_area, CAST(count(*) AS BIGINT) AS n_articles, CAST(avg(team) AS DOUBLE) AS mean_team,
  CAST(quantile_disc(team, 0.5) AS BIGINT) AS median_team, CAST(max(team) AS BIGINT) AS max_team
FROM teams GROUP BY knowledge_area"""
)

_FUNDERS_IN_SCOPE = "fs AS (SELECT f.* FROM fk f WHERE EXISTS (SELECT 1 FROM stem_py p WHERE p.program_id = f.program_id AND p.year = f.year))"

FUNDING_SUMMARY_BY_FUNDER = (
    _with(PROGS, STEM_PY, FUNDERS, _FUNDERS_IN_SCOPE)
    + """SELECT funder_name, CAST(count(DISTINCT (program_id, project_id)) AS BIGINT) AS n_projects,
  CAST(count(DISTINCT program_id) AS BIGINT) AS n_programs, CAST(count(DISTINCT institution) AS BIGINT) AS n_institutions,
  CAST(count(*) AS BIGINT) AS n_links
FROM fs GROUP BY funder_name"""
)

FUNDING_SUMMARY_BY_NATURE = (
    _with(PROGS, STEM_PY, FUNDERS, _FUNDERS_IN_SCOPE)
    + """SELECT funding_nature, CAST(count(DISTINCT (program_id, project_id)) AS BIGINT) AS n_projects,
  CAST(count(DISTINCT program_id) AS BIGINT) AS n_programs, CAST(count(DISTINCT funder_name) AS BIGINT) AS n_funders
FROM fs GROUP BY funding_nature"""
)


def all_queries() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "normalize_categories": NORMALIZE_CATEGORIES,
        "deduplicate_programs": DEDUPLICATE_PROGRAMS,
        "latest_productions": LATEST_PRODUCTIONS,
        "deduplicate_authors": DEDUPLICATE_AUTHORS,
        "invalid_production_rows": INVALID_PRODUCTION_ROWS,
        "invalid_issn_report": INVALID_ISSN_REPORT,
        "orphan_report": ORPHAN_REPORT,
        "stem_articles": STEM_ARTICLES,
        "consolidate_authorships": CONSOLIDATE_AUTHORSHIPS,
        "link_funding": LINK_FUNDING,
        "cross_program_duplicate_articles": CROSS_PROGRAM_DUPLICATE_ARTICLES,
        "author_first_names": AUTHOR_FIRST_NAMES,
        "label_names": LABEL_NAMES,
        "name_features": NAME_FEATURES,
        "split_names": SPLIT_NAMES,
        "programs_by_state": PROGRAMS_BY_STATE,
        "articles_by_state": ARTICLES_BY_STATE,
        "articles_by_state_year": ARTICLES_BY_STATE_YEAR,
        "articles_by_year": ARTICLES_BY_YEAR,
        "articles_in_years": ARTICLES_IN_YEARS,
        "period_trend": PERIOD_TREND,
        "year_over_year": YEAR_OVER_YEAR,
        "region_group_share": REGION_GROUP_SHARE,
        "regional_share": REGIONAL_SHARE,
        "map_intensity": MAP_INTENSITY,
        "state_inequality": STATE_INEQUALITY,
        "programs_vs_articles": PROGRAMS_VS_ARTICLES,
        "programs_articles_fit": PROGRAMS_ARTICLES_FIT,
        "rank_states": RANK_STATES,
        "output_by_grade": OUTPUT_BY_GRADE,
        "output_by_program_size": OUTPUT_BY_PROGRAM_SIZE,
        "team_size_by_area": TEAM_SIZE_BY_AREA,
        "funding_summary_by_funder": FUNDING_SUMMARY_BY_FUNDER,
        "funding_summary_by_nature": FUNDING_SUMMARY_BY_NATURE,
    }
