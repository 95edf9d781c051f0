"""Dashboard indicators over STEM articles and their authorships.

Every indicator aggregates base rows with partial (map-side) aggregation and
only then joins, so the joins run over a few rows per state, region, year or
band. Windows without a partition run only over such already-aggregated
rows (a few dozen states), never over base rows. Grids of groups (state x
year, bands) are built by exploding literal arrays, not by cross joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from participa.functions.text import normalize_text, normalize_value
from participa.operators.consolidate import Scope, stem_program_years

GENDER_COUNTS = ("n_female", "n_male", "n_unknown")


# --- shared measures -------------------------------------------------------


def gender_counts(gender: Column | str = "gender") -> list[Column]:
    """Counts of F, M and U rows."""
    g = F.col(gender) if isinstance(gender, str) else gender
    return [
        F.count_if(g == "F").cast("bigint").alias("n_female"),
        F.count_if(g == "M").cast("bigint").alias("n_male"),
        F.count_if(g == "U").cast("bigint").alias("n_unknown"),
    ]


def female_share(female: Column | str = "n_female", male: Column | str = "n_male") -> Column:
    """F / (F + M), NULL when F + M is 0."""
    f = F.col(female) if isinstance(female, str) else female
    m = F.col(male) if isinstance(male, str) else male
    return F.try_divide(f, f + m).cast("double")


def gender_gap(female: Column | str = "n_female", male: Column | str = "n_male") -> Column:
    """(M - F) / (F + M), NULL when F + M is 0."""
    f = F.col(female) if isinstance(female, str) else female
    m = F.col(male) if isinstance(male, str) else male
    return F.try_divide(m - f, f + m).cast("double")


def _zero_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c in columns else F.col(c) for c in df.columns])


def _key_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on `keys` with NULL-safe equality; one copy of each key, all other columns kept.

    Both sides are aliased, so frames derived from the same source (a
    self-join in the plan) resolve without ambiguity. For a full join the
    key is taken from whichever side has it.
    """
    keys = list(keys)
    l, r = left.alias("_l"), right.alias("_r")
    condition = None
    for k in keys:
        c = F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
        condition = c if condition is None else condition & c
    joined = l.join(r, condition, how)
    if how == "full":
        key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys]
    else:
        key_cols = [F.col(f"_l.{k}").alias(k) for k in keys]
    others = [F.col(f"_l.{c}").alias(c) for c in left.columns if c not in keys]
    others += [F.col(f"_r.{c}").alias(c) for c in right.columns if c not in keys and c not in left.columns]
    return joined.select(*key_cols, *others)


def _year_grid(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Each row of `df` once per year, by exploding a literal array."""
    return df.select("*", F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("year"))


def _values_frame(df: DataFrame, name: str, values: Sequence, type_: str) -> DataFrame:
    return df.sparkSession.createDataFrame([(v,) for v in values], f"{name} {type_}")


# --- state and year counts -------------------------------------------------


def programs_by_state(programs: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Distinct STEM programs of the period per state.

    A program active in several years counts once. A state's region is the
    most frequent region of its program-year rows, ties to the smallest.
    """
    rows = stem_program_years(programs, scope)
    counts = rows.groupBy("uf").agg(F.count_distinct("program_id").cast("bigint").alias("n_programs"))
    votes = rows.groupBy("uf", "region").agg(F.count(F.lit(1)).alias("_n"))
    region = votes.groupBy("uf").agg(
        F.min(F.struct((-F.col("_n")).alias("_k"), F.col("region").isNull().alias("_null"), F.col("region"))).getField("region").alias("region")
    )
    return _key_join(counts, region, ["uf"], "inner").select("uf", "region", "n_programs")


def articles_by_state(articles: DataFrame, states: DataFrame) -> DataFrame:
    """STEM articles per state; every state of `states` appears, with 0 when it has none."""
    counts = articles.groupBy("uf").agg(F.count(F.lit(1)).cast("bigint").alias("_n"), F.min("region").alias("_region"))
    joined = _key_join(states.select("uf", "region"), counts, ["uf"], "full")
    return joined.select(
        "uf",
        F.coalesce("region", "_region").alias("region"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_articles"),
    )


def articles_by_year(articles: DataFrame, years: Sequence[int] = Scope().years) -> DataFrame:
    """Articles per year of `years`; a year without articles has 0."""
    counts = articles.groupBy("year").agg(F.count(F.lit(1)).cast("bigint").alias("n_articles"))
    grid = _values_frame(articles, "year", [int(y) for y in years], "int")
    return _zero_fill(grid.join(counts, "year", "left"), ["n_articles"]).select("year", "n_articles")


def articles_by_state_year(articles: DataFrame, states: DataFrame, years: Sequence[int] = Scope().years) -> DataFrame:
    """Articles per (state, year) for every state of `states` and every year, gaps filled with 0."""
    counts = articles.groupBy("uf", "year").agg(F.count(F.lit(1)).cast("bigint").alias("n_articles"))
    grid = _year_grid(states.select("uf").distinct(), years)
    return _zero_fill(_key_join(grid, counts, ["uf", "year"]), ["n_articles"]).select("uf", "year", "n_articles")


def period_trend(series: DataFrame, value: str = "n_articles", by: Sequence[str] = ("uf",)) -> DataFrame:
    """Least-squares slope of `value` on year per group, labeled up, down or flat after rounding to 6 places."""
    agg = series.groupBy(*by).agg(
        F.regr_slope(F.col(value).cast("double"), F.col("year").cast("double")).alias("slope"),
        F.count(F.lit(1)).cast("bigint").alias("n_years"),
    )
    rounded = F.round("slope", 6)
    trend = F.when(rounded > 0, F.lit("up")).when(rounded < 0, F.lit("down")).when(rounded == 0, F.lit("flat"))
    return agg.select(*by, "slope", trend.alias("trend"), "n_years")


def year_over_year(by_year: DataFrame, by_state_year: DataFrame, value: str = "n_articles") -> DataFrame:
    """Change from the previous year, nationally (uf NULL) and per state, over gap-filled series."""
    # A state may be missing its code too; the flag keeps it apart from the national series.
    national = by_year.select(F.lit(True).alias("national"), F.lit(None).cast("string").alias("uf"), "year", value)
    series = national.unionByName(by_state_year.select(F.lit(False).alias("national"), "uf", "year", value))
    prev = F.lag(value).over(Window.partitionBy("national", "uf").orderBy("year"))
    with_prev = series.withColumn("prev_articles", prev.cast("bigint"))
    return with_prev.select(
        "uf",
        "year",
        F.col(value).alias("n_articles"),
        "prev_articles",
        (F.col(value) - F.col("prev_articles")).cast("bigint").alias("abs_change"),
        F.try_divide(F.col(value) - F.col("prev_articles"), F.col("prev_articles")).cast("double").alias("rel_change"),
    )


def region_group_share(articles: DataFrame, regions: Sequence[str] = ("CENTRO-OESTE", "NORTE")) -> DataFrame:
    """Combined share of articles of a set of regions, compared after normalization."""
    targets = [r for r in (normalize_value(r) for r in regions) if r is not None]
    in_group = normalize_text("region").isin(targets) if targets else F.lit(False)
    agg = articles.agg(F.count_if(in_group).cast("bigint").alias("n_group"), F.count(F.lit(1)).cast("bigint").alias("n_total"))
    return agg.select("n_group", "n_total", F.try_divide(F.col("n_group"), F.col("n_total")).cast("double").alias("share"))


def programs_vs_articles(programs_per_state: DataFrame, articles_per_state: DataFrame) -> DataFrame:
    """Programs, articles and articles per program for every state in either input."""
    joined = _key_join(programs_per_state.select("uf", "n_programs"), articles_per_state.select("uf", "n_articles"), ["uf"], "full")
    n_programs = F.coalesce("n_programs", F.lit(0)).cast("bigint")
    n_articles = F.coalesce("n_articles", F.lit(0)).cast("bigint")
    return joined.select(
        "uf",
        n_programs.alias("n_programs"),
        n_articles.alias("n_articles"),
        F.try_divide(n_articles, F.nullif(n_programs, F.lit(0))).cast("double").alias("articles_per_program"),
    )


def programs_articles_fit(table: DataFrame, x: str = "n_programs", y: str = "n_articles") -> DataFrame:
    """Pearson r, slope and intercept of y on x across states; NULL where x or y is constant."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    return table.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_states"),
        F.try_divide(F.covar_pop(xd, yd), F.stddev_pop(xd) * F.stddev_pop(yd)).alias("pearson_r"),
        F.when(F.var_pop(xd) > 0, F.regr_slope(yd, xd)).alias("slope"),
        F.when(F.var_pop(xd) > 0, F.regr_intercept(yd, xd)).alias("intercept"),
    )


def rank_states(table: DataFrame, measure: str = "n_articles", k: int | None = 10) -> DataFrame:
    """States ranked by a measure (1 + number of states strictly greater); the top k keeps ties."""
    if measure not in ("n_articles", "n_programs"):
        raise ValueError("measure must be n_articles or n_programs")
    ranked = table.withColumn("rank", F.rank().over(Window.orderBy(F.col(measure).desc())))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("uf", "n_articles", "n_programs", "rank")


def regional_share(articles_per_state: DataFrame) -> DataFrame:
    """Articles per region, share of the national total and rank by articles."""
    regions = articles_per_state.groupBy("region").agg(F.sum("n_articles").cast("bigint").alias("n_articles"))
    total = F.sum("n_articles").over(Window.partitionBy())
    return regions.select(
        "region",
        "n_articles",
        F.try_divide(F.col("n_articles"), F.nullif(total, F.lit(0))).cast("double").alias("share"),
        F.rank().over(Window.orderBy(F.col("n_articles").desc())).alias("rank"),
    )


def map_intensity(articles_per_state: DataFrame) -> DataFrame:
    """Each state's articles divided by the largest state's; NULL when that largest is 0."""
    largest = F.max("n_articles").over(Window.partitionBy())
    return articles_per_state.select("uf", "n_articles", F.try_divide(F.col("n_articles"), F.nullif(largest, F.lit(0))).cast("double").alias("intensity"))


def state_inequality(articles_per_state: DataFrame) -> DataFrame:
    """Max, min, their ratio and the Gini coefficient of article counts across states.

    Gini is sum((2i - n - 1) x_i) / (n sum x) with x ascending, computed as
    (2 sum(i x_i) - (n + 1) sum x) / (n sum x).
    """
    ordered = articles_per_state.select("n_articles", F.row_number().over(Window.orderBy("n_articles")).alias("i"))
    agg = ordered.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_states"),
        F.max("n_articles").cast("bigint").alias("max_articles"),
        F.min("n_articles").cast("bigint").alias("min_articles"),
        F.sum(2 * F.col("i") * F.col("n_articles")).alias("_weighted"),
        F.sum("n_articles").alias("_total"),
    )
    n = F.col("n_states")
    numerator = F.col("_weighted") - (n + 1) * F.col("_total")
    return agg.select(
        "n_states",
        "max_articles",
        "min_articles",
        F.try_divide(F.col("max_articles"), F.nullif(F.col("min_articles"), F.lit(0))).cast("double").alias("max_min_ratio"),
        F.try_divide(numerator.cast("double"), F.nullif(n * F.col("_total"), F.lit(0))).cast("double").alias("gini"),
    )


# --- gender participation --------------------------------------------------


def person_genders(authorships: DataFrame) -> DataFrame:
    """One gender per person: the more frequent of F and M among its rows, U when neither or tied."""
    counts = authorships.groupBy("person_key").agg(F.count_if(F.col("gender") == "F").alias("_f"), F.count_if(F.col("gender") == "M").alias("_m"))
    gender = F.when(F.col("_f") > F.col("_m"), F.lit("F")).when(F.col("_m") > F.col("_f"), F.lit("M")).otherwise(F.lit("U"))
    return counts.select("person_key", gender.alias("gender"))


def with_share_and_gap(df: DataFrame, gap: bool = True) -> DataFrame:
    cols = [female_share().alias("female_share")]
    if gap:
        cols.append(gender_gap().alias("gender_gap"))
    return df.select("*", *cols)


def gender_participation(authorships: DataFrame, unit: str = "authorship") -> DataFrame:
    """F, M and U counts with female share and gap, counted by authorship, person or article.

    For articles, an article counts under each gender present in its team,
    so the counts need not sum to the articles; articles without authors
    count nowhere.
    """
    if unit == "authorship":
        agg = authorships.agg(*gender_counts())
    elif unit == "person":
        agg = person_genders(authorships).agg(*gender_counts())
    elif unit == "article":
        agg = authorships.agg(
            *[
                F.count_distinct(F.when(F.col("gender") == g, F.col("production_id"))).cast("bigint").alias(name)
                for g, name in zip(("F", "M", "U"), GENDER_COUNTS)
            ]
        )
    else:
        raise ValueError("unit must be authorship, person or article")
    return with_share_and_gap(agg)


def female_share_by(authorships: DataFrame, keys: Sequence[str], grid: DataFrame | None = None, gap: bool = True) -> DataFrame:
    """Gender counts and female share per group of `keys`.

    With a `grid` (one row per group that must appear), groups without
    authorships appear with zeros and NULL ratios.
    """
    keys = list(keys)
    counts = authorships.groupBy(*keys).agg(*gender_counts())
    if grid is not None:
        counts = _zero_fill(_key_join(grid, counts, keys), GENDER_COUNTS)
    return with_share_and_gap(counts, gap)


def female_share_by_state(authorships: DataFrame, states: DataFrame) -> DataFrame:
    """Gender counts and shares per state of `states` (uf, region)."""
    return female_share_by(authorships, ["uf"], states.select("uf", "region")).select("uf", "region", *GENDER_COUNTS, "female_share", "gender_gap")


def with_state_region(rows: DataFrame, states: DataFrame) -> DataFrame:
    """Rows of programs that report a state but no region, with the region of that state in `states` (uf, region)."""
    regions = states.where("region is not null").select("uf", F.col("region").alias("_state_region"))
    filled = rows.join(regions, "uf", "left").withColumn("region", F.coalesce("region", "_state_region"))
    return filled.select(*rows.columns)


def female_share_by_region(authorships: DataFrame, states: DataFrame) -> DataFrame:
    """Gender counts and shares per region that has a state in `states`; they sum those of its states."""
    regions = states.select("region").distinct()
    return female_share_by(with_state_region(authorships, states), ["region"], regions).select("region", *GENDER_COUNTS, "female_share", "gender_gap")


def female_share_by_year(authorships: DataFrame, years: Sequence[int] = Scope().years) -> DataFrame:
    """Gender counts and shares per year of the period, by the article's year."""
    grid = _values_frame(authorships, "year", [int(y) for y in years], "int")
    return female_share_by(authorships, ["year"], grid).select("year", *GENDER_COUNTS, "female_share", "gender_gap")


def female_share_by_state_year(authorships: DataFrame, states: DataFrame, years: Sequence[int] = Scope().years) -> DataFrame:
    """Gender counts and female share per (state, year), every state of `states` and every year."""
    grid = _year_grid(states.select("uf").distinct(), years)
    return female_share_by(authorships, ["uf", "year"], grid, gap=False).select("uf", "year", *GENDER_COUNTS, "female_share")


PROFILE_DIMENSIONS = ("link_type", "degree_level", "author_area", "capes_grade", "modality")


def participation_profile(authorships: DataFrame, dimensions: Sequence[str] = PROFILE_DIMENSIONS) -> DataFrame:
    """Gender counts and female share per (dimension, normalized value); NULL values form their own group."""
    stacked = authorships.select(
        "gender",
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), normalize_text(d).alias("value")) for d in dimensions])).alias("d"),
    ).select("d.dimension", "d.value", "gender")
    return female_share_by(stacked, ["dimension", "value"], gap=False).select("dimension", "value", *GENDER_COUNTS, "female_share")


def female_share_extremes(shares: DataFrame, k: int = 3, min_known: int = 1, place: str = "uf") -> DataFrame:
    """The k places with the highest and the lowest female share, ties kept.

    Only places with at least `min_known` F or M authorships take part. A
    place can appear on both sides when few places qualify.
    """
    eligible = shares.where((F.col("n_female") + F.col("n_male")) >= min_known).select(place, "female_share")
    high = eligible.select(F.lit("high").alias("side"), place, "female_share", F.rank().over(Window.orderBy(F.col("female_share").desc())).alias("rank"))
    low = eligible.select(F.lit("low").alias("side"), place, "female_share", F.rank().over(Window.orderBy(F.col("female_share").asc())).alias("rank"))
    return high.unionByName(low).where(F.col("rank") <= k)


def female_share_trend(authorships: DataFrame, places: DataFrame, place: str = "region", years: Sequence[int] = Scope().years) -> DataFrame:
    """Direction of change of the female share per place over the years.

    The share is computed per place and year; years where it is NULL are
    left out. The slope needs at least two years.
    """
    grid = _year_grid(places.select(place).distinct(), years)
    rows = with_state_region(authorships, places) if place == "region" else authorships
    yearly = female_share_by(rows, [place, "year"], grid, gap=False)
    agg = yearly.groupBy(place).agg(
        F.count("female_share").cast("bigint").alias("n_years"),
        F.regr_slope(F.col("female_share"), F.col("year").cast("double")).alias("_slope"),
    )
    slope = F.when(F.col("n_years") >= 2, F.col("_slope"))
    rounded = F.round(slope, 6)
    trend = F.when(rounded > 0, F.lit("up")).when(rounded < 0, F.lit("down")).when(rounded == 0, F.lit("flat"))
    return agg.select(place, "n_years", slope.alias("slope"), trend.alias("trend"))


def articles_with_gender(articles: DataFrame, authorships: DataFrame, genders: Sequence[str] = ("F",)) -> DataFrame:
    """The dashboard's gender filter: articles with at least one author of a chosen gender."""
    matching = authorships.where(F.col("gender").isin(list(genders))).select("production_id")
    return articles.join(matching, "production_id", "left_semi")


def unknown_gender_by_state(authorships: DataFrame, states: DataFrame) -> DataFrame:
    """Authorships whose gender stays unknown per state, by cause: no name, ambiguous label, unscored."""
    u = F.col("gender") == "U"
    counts = authorships.groupBy("uf").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_authorships"),
        F.count_if(F.col("first_name").isNull()).cast("bigint").alias("n_no_name"),
        F.count_if((F.col("gender_source") == "label") & u).cast("bigint").alias("n_ambiguous"),
        F.count_if((F.col("gender_source") == "none") & F.col("first_name").isNotNull()).cast("bigint").alias("n_unscored"),
        F.count_if(u).cast("bigint").alias("_n_unknown"),
    )
    filled = _zero_fill(_key_join(states.select("uf"), counts, ["uf"]), ["n_authorships", "n_no_name", "n_ambiguous", "n_unscored", "_n_unknown"])
    return filled.select(
        "uf",
        "n_authorships",
        "n_no_name",
        "n_ambiguous",
        "n_unscored",
        F.try_divide(F.col("_n_unknown"), F.nullif(F.col("n_authorships"), F.lit(0))).cast("double").alias("unknown_share"),
    )


def funded_article_female_share(funding: DataFrame, articles: DataFrame, authorships: DataFrame, states: DataFrame) -> DataFrame:
    """Gender counts of authorships on funded and unfunded articles, per region.

    Authorships are first reduced to one row per article, then joined to the
    articles, so the join runs at article grain.
    """
    per_article = authorships.groupBy("production_id").agg(*gender_counts())
    placed = with_state_region(articles.select("production_id", "uf", "region"), states)
    arts = placed.select("production_id", "region").join(funding.select("production_id", "is_funded"), "production_id")
    joined = arts.join(per_article, "production_id", "left")
    agg = joined.groupBy("region", "is_funded").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_articles"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in GENDER_COUNTS],
    )
    return agg.select("region", "is_funded", "n_articles", *GENDER_COUNTS, female_share().alias("female_share"))


def state_panel(programs_per_state: DataFrame, articles_per_state: DataFrame, shares_per_state: DataFrame) -> DataFrame:
    """Per state with STEM programs: programs, articles, F/M/U authorships and female share."""
    joined = _key_join(programs_per_state.select("uf", "region", "n_programs"), articles_per_state.select("uf", "n_articles"), ["uf"])
    joined = _key_join(joined, shares_per_state.select("uf", *GENDER_COUNTS), ["uf"])
    filled = _zero_fill(joined, ["n_articles", *GENDER_COUNTS])
    return filled.select("uf", "region", "n_programs", "n_articles", *GENDER_COUNTS, female_share().alias("female_share"))


def dashboard_cube(articles: DataFrame, authorships: DataFrame) -> DataFrame:
    """Distinct articles, distinct persons and authorships for every filter combination.

    Places {state, region, all} x {year, all} x {gender, all}: 12 grouping
    sets computed from base rows in one aggregation, never by adding levels.
    An article without authors gives one row with NULL gender, marked by
    gender_missing where gender is grouped.
    """
    base = articles.select("production_id", "uf", "region", "year").join(
        authorships.select("production_id", "person_key", "gender"), "production_id", "left"
    )
    sets = []
    for place in (["uf"], ["region"], []):
        for year in (["year"], []):
            for gender in (["gender"], []):
                sets.append([F.col(c) for c in place + year + gender])
    grouped = base.groupingSets(sets, "uf", "region", "year", "gender").agg(
        F.count_distinct("production_id").cast("bigint").alias("n_articles"),
        F.count_distinct("person_key").cast("bigint").alias("n_persons"),
        F.count("person_key").cast("bigint").alias("n_authorships"),
        F.grouping("uf").alias("_g_uf"),
        F.grouping("region").alias("_g_region"),
        F.grouping("year").alias("_g_year"),
        F.grouping("gender").alias("_g_gender"),
    )
    level = F.when(F.col("_g_uf") == 0, F.lit("uf")).when(F.col("_g_region") == 0, F.lit("region")).otherwise(F.lit("all"))
    place = F.when(F.col("_g_uf") == 0, F.col("uf")).when(F.col("_g_region") == 0, F.col("region"))
    grouped_gender = F.col("_g_gender") == 0
    return grouped.select(
        level.alias("level_place"),
        place.alias("place"),
        "year",
        (F.col("_g_year") == 1).alias("all_years"),
        "gender",
        (~grouped_gender).alias("all_genders"),
        (grouped_gender & F.col("gender").isNull()).alias("gender_missing"),
        "n_articles",
        "n_persons",
        "n_authorships",
    )


# --- program structure -----------------------------------------------------


def band_labels(edges: Sequence[int]) -> list[str]:
    """Labels of the bands cut by `edges`: below the first edge, between edges, and from the last up."""
    edges = list(edges)
    labels = ["0" if edges[0] == 1 else f"0-{edges[0] - 1}"]
    for lo, hi in zip(edges, edges[1:]):
        labels.append(f"{lo}" if hi - lo == 1 else f"{lo}-{hi - 1}")
    labels.append(f"{edges[-1]}+")
    return labels


def program_sizes(programs: DataFrame, latest: DataFrame, authors: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Distinct faculty (DOCENTE) authors per STEM program of the period, over its productions of the period.

    Productions of any subtype count. A program without such authors has size 0.
    """
    program_ids = stem_program_years(programs, scope).select("program_id").distinct()
    prods = latest.where(F.col("year").between(scope.start, scope.end)).select("production_id", normalize_text("program_id").alias("program_id"))
    faculty = authors.where(normalize_text("link_type") == "DOCENTE").select("production_id", "person_key")
    sizes = prods.join(faculty, "production_id").groupBy("program_id").agg(F.count_distinct("person_key").alias("size"))
    return program_ids.join(sizes, "program_id", "left").select("program_id", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"))


def output_by_program_size(sizes: DataFrame, articles: DataFrame, edges: Sequence[int] = (1, 3, 6)) -> DataFrame:
    """Articles per program size band, with share and cumulative share from the largest band down.

    All bands appear, with zeros when empty.
    """
    labels = band_labels(edges)
    band = F.lit(labels[0])
    index = F.lit(0)
    for i, edge in enumerate(edges, start=1):
        band = F.when(F.col("size") >= edge, F.lit(labels[i])).otherwise(band)
        index = F.when(F.col("size") >= edge, F.lit(i)).otherwise(index)
    per_program = articles.groupBy("program_id").agg(F.count(F.lit(1)).alias("_n"))
    banded = sizes.join(per_program, "program_id", "left").select(index.alias("band_index"), F.coalesce("_n", F.lit(0)).alias("_n"))
    agg = banded.groupBy("band_index").agg(F.count(F.lit(1)).cast("bigint").alias("n_programs"), F.sum("_n").cast("bigint").alias("n_articles"))
    grid = articles.sparkSession.createDataFrame(list(enumerate(labels)), "band_index int, band string")
    joined = _zero_fill(grid.join(agg, "band_index", "left"), ["n_programs", "n_articles"])
    total = F.sum("n_articles").over(Window.partitionBy())
    share = F.try_divide(F.col("n_articles"), F.nullif(total, F.lit(0))).cast("double")
    with_share = joined.withColumn("share", share)
    downward = Window.orderBy(F.col("band_index").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return with_share.select("band", "n_programs", "n_articles", "share", F.sum("share").over(downward).alias("cum_share"))


def output_by_grade(programs: DataFrame, articles: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """STEM programs and articles per evaluation grade held in the article's year; NULL grade is one group."""
    rows = stem_program_years(programs, scope)
    programs_per_grade = rows.groupBy("capes_grade").agg(F.count_distinct("program_id").cast("bigint").alias("n_programs"))
    articles_per_grade = articles.groupBy("capes_grade").agg(F.count(F.lit(1)).cast("bigint").alias("n_articles"))
    filled = _zero_fill(_key_join(programs_per_grade, articles_per_grade, ["capes_grade"]), ["n_articles"])
    total = F.sum("n_articles").over(Window.partitionBy())
    return filled.select(
        "capes_grade",
        "n_programs",
        "n_articles",
        F.try_divide(F.col("n_articles"), F.nullif(F.col("n_programs"), F.lit(0))).cast("double").alias("articles_per_program"),
        F.try_divide(F.col("n_articles"), F.nullif(total, F.lit(0))).cast("double").alias("share"),
    )


# --- teams -----------------------------------------------------------------


def team_sizes(articles: DataFrame, authorships: DataFrame) -> DataFrame:
    """Author rows per article, 0 for an article without authors; article attributes kept."""
    per_article = authorships.groupBy("production_id").agg(F.count(F.lit(1)).alias("_team"))
    return articles.join(per_article, "production_id", "left").withColumn("team", F.coalesce("_team", F.lit(0)).cast("bigint")).drop("_team")


def team_size_by_area(teams: DataFrame, area: str = "knowledge_area") -> DataFrame:
    """Articles, mean, exact lower median and maximum team size per area.

    The median is `percentile_disc(0.5)`, whose buffer holds one count per
    distinct team size, so memory stays small whatever the number of articles.
    """
    return teams.groupBy(area).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_articles"),
        F.avg("team").cast("double").alias("mean_team"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY team)").cast("bigint").alias("median_team"),
        F.max("team").cast("bigint").alias("max_team"),
    )


def approx_team_size_quantiles(teams: DataFrame, area: str = "broad_area", accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of team size per area (rank error about 1/accuracy)."""
    q = F.percentile_approx("team", [0.5, 0.9], accuracy)
    agg = teams.groupBy(area).agg(F.count(F.lit(1)).cast("bigint").alias("n_articles"), q.alias("_q"))
    return agg.select(area, "n_articles", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"))


def approx_distinct_persons(authorships: DataFrame, place: str = "uf", lg_nominal_entries: int = 14) -> DataFrame:
    """Exact authorships and approximate distinct persons per place.

    Persons are counted with a mergeable theta sketch: exact while a place
    has fewer distinct persons than the sketch's 2^lg entries, and with a
    relative standard error near 1/sqrt(2^lg) beyond that.
    """
    agg = authorships.groupBy(place).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_authorships"),
        F.theta_sketch_agg("person_key", lg_nominal_entries).alias("_sketch"),
    )
    return agg.select(place, "n_authorships", F.theta_sketch_estimate("_sketch").cast("bigint").alias("approx_persons"))


# --- funding ---------------------------------------------------------------


def funders_in_scope(funders: DataFrame, programs: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Ingested funder rows of STEM program-years of the period (semi join, no fan-out)."""
    keys = stem_program_years(programs, scope).select("program_id", "year")
    return funders.join(keys, ["program_id", "year"], "left_semi")


def funding_summary(funders: DataFrame, by: str = "funder_name") -> DataFrame:
    """Distinct projects and programs, and funders or institutions, per funder or per nature of funding."""
    projects = F.count_distinct("program_id", "project_id").cast("bigint").alias("n_projects")
    programs = F.count_distinct("program_id").cast("bigint").alias("n_programs")
    if by == "funder_name":
        return funders.groupBy("funder_name").agg(
            projects, programs, F.count_distinct("institution").cast("bigint").alias("n_institutions"), F.count(F.lit(1)).cast("bigint").alias("n_links")
        )
    if by == "funding_nature":
        return funders.groupBy("funding_nature").agg(projects, programs, F.count_distinct("funder_name").cast("bigint").alias("n_funders"))
    raise ValueError("by must be funder_name or funding_nature")
