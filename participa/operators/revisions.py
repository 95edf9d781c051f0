"""How far published figures have changed since, through late and revised extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_figures(
    states: DataFrame, then: DataFrame, now: DataFrame, known: DataFrame, shares_then: DataFrame, shares_now: DataFrame
) -> DataFrame:
    """Articles, authorships and female share of each state of `states` (uf, region), as published and as of now.

    `then` and `now` are the articles (production_id, uf) of both times and `known` the productions that had any
    row when the figures were published. n_late counts articles unknown then, n_revised_in the other new articles
    of a state and n_revised_out those it lost, so that now = then + late + revised in - revised out.
    """
    t, n = then.select("production_id", F.struct("uf").alias("old")), now.select("production_id", F.struct("uf").alias("new"))
    both = n.join(t, "production_id", "full").join(known.select("production_id", F.lit(True).alias("known")).distinct(), "production_id", "left")
    same = F.coalesce(F.col("old.uf").eqNullSafe(F.col("new.uf")) & F.col("old").isNotNull() & F.col("new").isNotNull(), F.lit(False))
    late = F.col("known").isNull()
    one = lambda condition: condition.cast("int")
    places = F.array_compact(
        F.array(
            F.when(
                F.col("new").isNotNull(),
                F.struct(F.col("new.uf").alias("uf"), F.lit(0).alias("t"), F.lit(1).alias("n"), one(late).alias("late"), one(~late & ~same).alias("gained"), F.lit(0).alias("lost")),
            ),
            F.when(
                F.col("old").isNotNull(),
                F.struct(F.col("old.uf").alias("uf"), F.lit(1).alias("t"), F.lit(0).alias("n"), F.lit(0).alias("late"), F.lit(0).alias("gained"), one(~same).alias("lost")),
            ),
        )
    )
    names = {"t": "n_articles_then", "n": "n_articles_now", "late": "n_late", "gained": "n_revised_in", "lost": "n_revised_out"}
    counts = both.select(F.inline(places)).groupBy("uf").agg(*[F.sum(c).alias(name) for c, name in names.items()])
    result = states.select("uf", "region").alias("s").join(counts.alias("c"), F.col("s.uf").eqNullSafe(F.col("c.uf")), "left").drop(F.col("c.uf"))
    authorships = F.col("n_female") + F.col("n_male") + F.col("n_unknown")
    for time, shares in (("then", shares_then), ("now", shares_now)):
        figures = shares.select(F.col("uf").alias("place"), authorships.alias(f"n_authorships_{time}"), F.col("female_share").alias(f"female_share_{time}"))
        result = result.join(figures, F.col("uf").eqNullSafe(F.col("place")), "left").drop("place")
    filled = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (*names.values(), "n_authorships_then", "n_authorships_now")]
    return result.select("uf", "region", *filled, "female_share_then", "female_share_now")
