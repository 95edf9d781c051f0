"""Communities of the co-authorship network by modularity.

The modularity Q of a division compares the weight of the edges inside its communities with what their
persons' total weights would give by chance. Communities begin as single persons and merge while that raises Q. In each
round they may join the neighbour that gains most; of those who would join the same
neighbour, only so many do that each still raises Q. Merged communities are neighbours, so every community
is connected by its own edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from participa.operators.network import star_components
from participa.session import written


def main_programs(authorships: DataFrame) -> DataFrame:
    """The program with most of each person's articles, the least one among equals."""
    counts = authorships.groupBy("person_key", "program_id").agg(F.count_distinct("production_id").alias("n"))
    return counts.groupBy("person_key").agg(F.min(F.struct(-F.col("n"), "program_id")).getField("program_id").alias("program"))


def coauthor_communities(nodes: DataFrame, edges: DataFrame, groups: DataFrame, least_gain: float = 5e-7) -> DataFrame:
    """A division of the persons of `nodes` that no merge of two communities improves by more than `least_gain`.

    `edges` are weighted by common articles. `groups` (person_key, program) is a division known beforehand: should
    the one found have a lower modularity, the search begins again from the connected parts of these groups, and so ends
    at least as high. Returns community (its least person) and community_size for each person.
    """
    persons = written(nodes.select("person_key").distinct())
    links = written(edges.select(F.col("person_a").alias("u"), F.col("person_b").alias("v"), F.col("n_articles").alias("w")))
    found = _merged(persons.select("person_key", F.col("person_key").alias("community")), links, least_gain)
    known = groups.select("person_key", F.col("program").alias("community"))
    if modularity(found, links) < modularity(known, links):
        inside = _renamed(links, known, keep=True).where(F.col("cu") == F.col("cv"))
        parts = star_components(inside.select("u", "v")).toDF("person_key", "root")
        start = persons.join(parts, "person_key", "left").select("person_key", F.coalesce("root", "person_key").alias("community"))
        found = _merged(start, links, least_gain)
    named = found.groupBy("community").agg(F.min("person_key").alias("least"), F.count(F.lit(1)).alias("community_size"))
    return found.join(named, "community").select("person_key", F.col("least").alias("community"), "community_size")


def modularity(division: DataFrame, links: DataFrame) -> float:
    """Q of a division (person_key, community) over weighted links (u, v, w); 0 without links."""
    total = links.agg(F.sum("w")).first()[0]
    if not total:
        return 0.0
    inside = F.when(F.col("cu") == F.col("cv"), F.col("w")).otherwise(0) / 2
    ends = _renamed(links, division).select("w", inside.alias("inside"), F.explode(F.array("cu", "cv")).alias("c"))
    sums = ends.groupBy("c").agg(F.sum("w").alias("s"), F.sum("inside").alias("inside"))
    return sums.agg(F.sum(F.col("inside") / total - F.pow(F.col("s") / (2 * total), 2))).first()[0]


def _renamed(links: DataFrame, names: DataFrame, keep: bool = False) -> DataFrame:
    """Links with their ends' communities as cu and cv, and with the ends themselves if asked to `keep` them."""
    u, v = names.toDF("u", "cu"), names.toDF("v", "cv")
    joined = links.join(u, "u").join(v, "v")
    return joined if keep else joined.select("cu", "cv", "w")


def _contracted(links: DataFrame) -> DataFrame:
    """One link (u < v) per pair of different communities."""
    pair = [F.least("cu", "cv").alias("u"), F.greatest("cu", "cv").alias("v")]
    return links.where(F.col("cu") != F.col("cv")).groupBy(*pair).agg(F.sum("w").alias("w"))


def _merged(division: DataFrame, links: DataFrame, least_gain: float) -> DataFrame:
    """Merge the communities of a division until no merge gains more than `least_gain`."""
    total = links.agg(F.sum("w")).first()[0]
    if not total:
        return division
    weights = links.select(F.col("u").alias("person_key"), "w").unionAll(links.select("v", "w")).join(division, "person_key")
    sums = written(weights.groupBy("community").agg(F.sum("w").alias("s")))
    between = written(_contracted(_renamed(links, division)))
    division, turn = written(division), 0
    while True:
        left, right = sums.toDF("u", "su"), sums.toDF("v", "sv")
        both = between.join(left, "u").join(right, "v")
        both = both.unionByName(both.select(F.col("v").alias("u"), F.col("u").alias("v"), "w", F.col("sv").alias("su"), F.col("su").alias("sv")))
        gain = F.col("w") / total - F.col("su") * F.col("sv") / (2.0 * total * total)
        choice = F.struct(gain.alias("gain"), F.xxhash64("v", F.lit(turn)).alias("lot"), "v", "w", "su", "sv")
        best = written(both.where(gain > least_gain).groupBy("u").agg(F.max(choice).alias("to")).select("u", "to.*"))
        if best.isEmpty():
            return division
        # Who comes later in this round's order asks, unless the one to ask is asking as well.
        asks = best.where(F.xxhash64("u", F.lit(turn)) > F.xxhash64("v", F.lit(turn)))
        asked = asks.join(asks.select(F.col("u").alias("v")), "v", "left_anti")
        queue = Window.partitionBy("v").orderBy(F.desc("gain"), "u").rowsBetween(Window.unboundedPreceding, -1)
        ahead = F.col("sv") + F.coalesce(F.sum("su").over(queue), F.lit(0))
        joint = asked.select("u", "v", (F.col("w") / total - F.col("su") * ahead / (2.0 * total * total)).alias("gain"))
        merges = written(joint.where("gain > 0").select(F.col("u").alias("community"), F.col("v").alias("into")))
        turn += 1
        into = F.coalesce("into", "community")
        names = sums.join(merges, "community", "left").select("community", into.alias("new"), "s")
        between = written(_contracted(_renamed(between, names.select("community", "new"))))
        sums = written(names.groupBy(F.col("new").alias("community")).agg(F.sum("s").alias("s")))
        division = written(division.join(merges, "community", "left").select("person_key", into.alias("community")))
