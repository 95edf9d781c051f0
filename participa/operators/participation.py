"""Statistics of women's participation: who stays, who leads, what changed and how sure it is.

All take gendered authorships, one row per author of a STEM article. Each first reduces them to
persons, articles or combinations of traits, so what is joined or compared afterwards is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from participa.functions.text import normalize_text
from participa.operators.consolidate import Scope

TRAITS = ("region", "knowledge_area", "capes_grade", "modality", "link_type", "degree_level")


def author_retention(authorships: DataFrame, years: Sequence[int] = Scope().years) -> DataFrame:
    """How many of the persons who begin to publish in a year still publish in each later one, by gender.

    A person has the more frequent of the genders F and M among its rows, else U. Every cohort, gender and year
    has a row, also without persons; who pauses and comes back counts again on return.
    """
    first = min(years)
    active = F.bit_or(F.expr(f"shiftleft(1, year - {first})"))
    women, men = F.count_if(F.col("gender") == "F"), F.count_if(F.col("gender") == "M")
    gender = F.when(women > men, "F").when(men > women, "M").otherwise("U")
    persons = authorships.where(F.col("year").isin(list(years))).groupBy("person_key").agg(gender.alias("gender"), active.alias("active"))
    patterns = persons.groupBy("gender", "active").agg(F.count(F.lit(1)).alias("n"))
    rows = []
    for cohort in years:
        begins = F.col("active").bitwiseAND((2 << cohort - first) - 1) == 1 << cohort - first
        for year in range(cohort, max(years) + 1):
            publishes = F.col("active").bitwiseAND(1 << year - first) != 0
            n = [F.sum(F.when(condition, F.col("n")).otherwise(0)) for condition in (begins, begins & publishes)]
            rows.append(F.struct(F.lit(cohort).alias("cohort"), F.lit(year).alias("year"), n[0].alias("n_persons"), n[1].alias("n_active")))
    genders = authorships.sparkSession.createDataFrame([("F",), ("M",), ("U",)], "gender string")
    counted = genders.join(patterns, "gender", "left").groupBy("gender").agg(F.array(*rows).alias("rows")).select("gender", F.inline("rows"))
    filled = counted.select("cohort", "gender", "year", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_persons", "n_active")])
    return filled.withColumn("retention", F.try_divide("n_active", "n_persons").cast("double"))


def trait_cells(authorships: DataFrame, traits: Sequence[str], *more: str) -> DataFrame:
    """Women, men and all authorships per combination of normalized traits (and of the columns `more`)."""
    levels = [F.col(t).cast("string").alias(t) if t == "year" else normalize_text(t).alias(t) for t in traits]
    return authorships.select(*levels, *more, "gender").groupBy(*traits, *more).agg(
        F.count_if(F.col("gender") == "F").alias("n_female"), F.count_if(F.col("gender") == "M").alias("n_male"), F.count(F.lit(1)).alias("n_authorships")
    )


def by_level(cells: DataFrame, traits: Sequence[str]) -> DataFrame:
    """Each cell once per trait, as `attribute` and `level`."""
    stacked = F.array(*[F.struct(F.lit(t).alias("attribute"), F.col(t).alias("level")) for t in traits])
    return cells.select(F.inline(stacked), *[c for c in cells.columns if c not in traits])


def share_change_causes(authorships: DataFrame, start: int, end: int, traits: Sequence[str] = TRAITS) -> DataFrame:
    """The change of the female share from `start` to `end`, split per trait into changes within levels and shifts between them.

    The effects of a trait's levels sum to the change. A level without women and men in one year takes its
    share from the other; without them in both it has no effect. Effects are missing if a year has neither.
    """
    cells = trait_cells(authorships.where(F.col("year").isin(start, end)), traits, "year")
    counts = by_level(cells, traits).groupBy("attribute", "level").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("year") == year, F.col(source))), F.lit(0)).alias(f"{name}_{when}")
            for when, year in (("start", start), ("end", end))
            for name, source in (("n", "n_authorships"), ("f", "n_female"), ("m", "n_male"))
        ]
    )
    every = Window.partitionBy("attribute")
    share, weight, total = {}, {}, {}
    for when in ("start", "end"):
        f, known = F.col(f"f_{when}"), F.col(f"f_{when}") + F.col(f"m_{when}")
        share[when] = F.try_divide(f, known)
        weight[when] = F.try_divide(known, F.sum(known).over(every))
        total[when] = F.try_divide(F.sum(f).over(every), F.sum(known).over(every))
    s = {"start": F.coalesce(share["start"], share["end"], F.lit(0)), "end": F.coalesce(share["end"], share["start"], F.lit(0))}
    within = (weight["start"] + weight["end"]) / 2 * (s["end"] - s["start"])
    shift = (weight["end"] - weight["start"]) * ((s["start"] + s["end"]) / 2 - (total["start"] + total["end"]) / 2)
    columns = ["attribute", "level", F.col("n_start").cast("bigint").alias("n_start"), F.col("n_end").cast("bigint").alias("n_end")]
    return counts.select(*columns, within.alias("within_effect"), shift.alias("shift_effect"))


def lead_authorship(authorships: DataFrame, area: str = "knowledge_area") -> DataFrame:
    """Women among first and last authors per area, beside the number to expect if order didn't depend on gender.

    Only articles with at least two authors count. `lead_ratio` is missing where no woman is to be expected.
    """
    author = F.struct("author_order", "person_key", "gender")
    teams = authorships.groupBy("production_id", area).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("gender") == "F").alias("f"),
        F.count_if(F.col("gender") == "M").alias("m"),
        F.array(*[F.struct(F.lit(p).alias("position"), end(author).alias("author")) for p, end in (("first", F.min), ("last", F.max))]).alias("leads"),
    )
    leads = teams.where("n >= 2").select(area, F.try_divide("f", F.col("f") + F.col("m")).alias("expected"), F.inline("leads"))
    known = F.col("author.gender").isin("F", "M")
    counts = leads.groupBy(area, "position").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count_if(known).alias("n_known"),
        F.count_if(F.col("author.gender") == "F").alias("n_female"),
        F.coalesce(F.sum(F.when(known, F.col("expected"))), F.lit(0.0)).alias("expected_female"),
    )
    return counts.withColumn("lead_ratio", F.try_divide("n_female", F.nullif("expected_female", F.lit(0.0))))


def female_share_uncertainty(authorships: DataFrame, states: DataFrame, labels: DataFrame, predictions: DataFrame, z: float = 1.645) -> DataFrame:
    """The expected female share of each state and its margin, as a name tells only the odds of being a woman.

    A listed name has the share of women among its bearers, another one the model's probability. A person's
    rows share one unknown gender, so a person counts with the square of its rows in the variance. The
    default `z` gives half of a 90 % interval.
    """
    listed = labels.select("first_name", F.col("female_fraction").alias("p"), F.lit(True).alias("listed"))
    odds = listed.unionAll(predictions.join(labels, "first_name", "left_anti").select("first_name", "p_female", F.lit(False)))
    persons = (
        authorships.select("uf", "person_key", "first_name")
        .join(odds, "first_name", "left")
        .groupBy("uf", "person_key")
        .agg(F.count(F.lit(1)).alias("n"), F.count("first_name").alias("k"), F.count_if(F.col("listed")).alias("listed"), F.avg("p").alias("q"))
    )
    k, q = F.col("k"), F.col("q")
    places = persons.groupBy("uf").agg(
        F.sum("n").alias("n_authorships"),
        F.sum("k").alias("n_named"),
        F.sum("listed").alias("n_listed"),
        F.sum(k * q).alias("women"),
        F.sum(k * k * q * (1 - q)).alias("variance"),
    )
    counts = ["n_authorships", "n_named", "n_listed"]
    joined = states.select("uf", "region").alias("s").join(places.alias("p"), F.col("s.uf").eqNullSafe(F.col("p.uf")), "left")
    return joined.select(
        "s.uf",
        "s.region",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.try_divide("women", "n_named").alias("expected_share"),
        F.try_divide(z * F.sqrt("variance"), "n_named").alias("margin"),
    )
