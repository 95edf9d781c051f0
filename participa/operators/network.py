"""Co-authorship network of persons who share STEM articles.

Pairs are produced by a self-join of authorships on the article. A team of
m authors has m(m-1)/2 pairs, and a few articles have hundreds of authors,
so a team is cut into blocks of at most `block_size` members by a hash of
the person: the join key is (article, lower block, upper block), and each
key holds two blocks at most. The pairs of one large team are thus spread
over many tasks, and every pair is still produced exactly once.

Iterative algorithms (PageRank, connected components) keep their state in
DataFrames that are checkpointed each round to the session's checkpoint
directory, so lineage stays short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from participa.session import checkpoint_root, only_result, written


def coauthor_pairs(authorships: DataFrame, block_size: int = 128) -> DataFrame:
    """One row per (article, unordered pair of distinct persons), person_a < person_b, with the article's year."""
    rows = authorships.select("production_id", "person_key", "year").where(F.col("person_key").isNotNull()).distinct()
    teams = rows.groupBy("production_id").agg(F.count(F.lit(1)).alias("_m"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_m") / F.lit(block_size))).cast("int")
    sized = rows.join(teams, "production_id").withColumn("_blocks", blocks)
    placed = sized.withColumn("_block", F.pmod(F.xxhash64("person_key"), F.col("_blocks")).cast("int"))
    replicated = placed.select(
        "production_id",
        "person_key",
        "year",
        "_block",
        F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other"),
    ).select(
        "production_id",
        "person_key",
        "year",
        "_block",
        F.least("_block", "_other").alias("_lo"),
        F.greatest("_block", "_other").alias("_hi"),
    )
    low = replicated.where(F.col("_block") == F.col("_lo")).select(
        "production_id", "_lo", "_hi", F.col("person_key").alias("_left"), "year"
    )
    high = replicated.where(F.col("_block") == F.col("_hi")).select(
        F.col("production_id").alias("_pid"), F.col("_lo").alias("_lo2"), F.col("_hi").alias("_hi2"), F.col("person_key").alias("_right")
    )
    same_block = F.col("_lo") == F.col("_hi")
    joined = low.join(
        high,
        (F.col("production_id") == F.col("_pid"))
        & (F.col("_lo") == F.col("_lo2"))
        & (F.col("_hi") == F.col("_hi2"))
        & (~same_block | (F.col("_left") < F.col("_right"))),
    )
    return joined.select(
        "production_id",
        "year",
        F.least("_left", "_right").alias("person_a"),
        F.greatest("_left", "_right").alias("person_b"),
    )


def coauthor_edges(authorships: DataFrame, block_size: int = 128) -> DataFrame:
    """Persons who share at least one article: number of common articles and the first year."""
    pairs = coauthor_pairs(authorships, block_size)
    return pairs.groupBy("person_a", "person_b").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_articles"), F.min("year").cast("int").alias("first_year")
    )


def coauthor_degree(authorships: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct co-authors and distinct articles of every person of `authorships`."""
    persons = authorships.groupBy("person_key").agg(F.count_distinct("production_id").cast("bigint").alias("n_articles"))
    ends = edges.select(F.col("person_a").alias("person_key")).unionAll(edges.select(F.col("person_b").alias("person_key")))
    degree = ends.groupBy("person_key").agg(F.count(F.lit(1)).alias("_deg"))
    return persons.join(degree, "person_key", "left").select(
        "person_key", F.coalesce("_deg", F.lit(0)).cast("bigint").alias("n_coauthors"), "n_articles"
    )


def coauthor_gender_mix(edges: DataFrame, person_genders: DataFrame) -> DataFrame:
    """Edges per gender pair (letters in the order F, M, U), their shared articles and share of all edges."""
    ga = person_genders.select(F.col("person_key").alias("person_a"), F.col("gender").alias("_ga"))
    gb = person_genders.select(F.col("person_key").alias("person_b"), F.col("gender").alias("_gb"))
    tagged = edges.join(ga, "person_a", "left").join(gb, "person_b", "left")
    a, b = F.coalesce("_ga", F.lit("U")), F.coalesce("_gb", F.lit("U"))
    pair = F.concat(F.least(a, b), F.greatest(a, b))
    agg = tagged.groupBy(pair.alias("gender_pair")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_edges"), F.sum("n_articles").cast("bigint").alias("n_shared_articles")
    )
    total = F.sum("n_edges").over(Window.partitionBy())
    return agg.select("gender_pair", "n_edges", "n_shared_articles", F.try_divide(F.col("n_edges"), total).cast("double").alias("edge_share"))


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-5,
    partitions: int | None = None,
) -> DataFrame:
    """Stationary PageRank of an undirected, unweighted graph (each edge links both ways).

    rank(v) = (1 - d)/N + d * (sum over neighbours u of rank(u)/deg(u) + D/N),
    with D the total rank of nodes without edges. These all have the same rank, which
    is known beforehand. The others iterate until passing on their ranks changes none by
    more than `tolerance` (relative); the distance to the fixed point is then at
    most about 1/(1 - d) times that.

    As links go both ways, each round can also use the ranks of the round before (Chebyshev
    iteration): with d = 0.85 the distance shrinks to 0.56 per round, not to 0.85.

    Links are hash-partitioned by source once and the ranks by node with
    the same partition count, so each round joins without moving the links.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    spark = nodes.sparkSession
    checkpoint_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Numbers in place of keys, since every round sends them over all links.
    ids = written(nodes.select("person_key").distinct().withColumn("node", F.monotonically_increasing_id()), "nodes")
    n = ids.count()
    if n == 0:
        return spark.createDataFrame([], "person_key string, rank double")
    a, b = ids.toDF("person_a", "a"), ids.toDF("person_b", "b")
    pairs = edges.select("person_a", "person_b").join(a, "person_a").join(b, "person_b")
    ways = [F.struct(F.col(x).alias("src"), F.col(y).alias("dst")) for x, y in (("a", "b"), ("b", "a"))]
    links = pairs.select(F.inline(F.array(*ways))).repartition(parts, "src").checkpoint()
    degree = links.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("deg")).repartition(parts, "node").checkpoint()
    linked, ends = degree.agg(F.count(F.lit(1)), F.coalesce(F.sum("deg"), F.lit(0))).first()
    base = (1.0 - damping) / (n - damping * (n - linked))
    # Ranks of the linked nodes sum to 1 from the start.
    start = F.lit(base) + damping * (1.0 - base * (n - linked)) * F.col("deg") / F.lit(max(ends, 1))
    ranks = degree.select("node", "deg", start.alias("rank"), F.lit(0.0).alias("before"))
    weight, change = 1.0, None
    while linked and (change is None or change >= tolerance):
        shares = ranks.select(F.col("node").alias("src"), (F.col("rank") / F.col("deg")).alias("share"))
        received = links.join(shares, "src").groupBy(F.col("dst").alias("node")).agg(F.sum("share").alias("received"))
        passed = F.lit(base) + damping * F.col("received")
        ranks = (
            ranks.join(received, "node")
            .select(
                "node",
                "deg",
                (weight * (passed - F.col("before")) + F.col("before")).alias("rank"),
                F.col("rank").alias("before"),
                F.abs(passed / F.col("rank") - 1).alias("change"),
            )
            .checkpoint()
        )
        change = ranks.agg(F.max("change")).first()[0]
        weight = 1 / (1 - damping**2 / 2) if weight == 1.0 else 1 / (1 - damping**2 * weight / 4)
    return ids.join(ranks.select("node", F.col("before").alias("rank")), "node", "left").select("person_key", F.coalesce("rank", F.lit(base)).alias("rank"))


def star_components(links: DataFrame) -> DataFrame:
    """Root of every linked node: from pairs (u, v) of any orderable ids to rows (node, root).

    The root is the least node reachable. The result is written; the tables of the rounds are removed.
    """
    return only_result(lambda: _star_rounds(links), "components")


def _star_rounds(links: DataFrame) -> DataFrame:
    """The rows (node, root) of `star_components`.

    Alternates the large-star and
    small-star rounds of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (SoCC 2014), until a round leaves the edge set as it was; it
    then is a star from each node to the root of its component. Every step is
    a grouped minimum and a join, so no neighbour list is collected into one
    task. Links of a node with itself are ignored.
    """

    def settled(edges: DataFrame) -> tuple[DataFrame, tuple]:
        """The edges, cut from their lineage, with a count and an order-free digest to compare rounds by."""
        kept = written(edges.distinct(), "components")
        digest = kept.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        return kept, tuple(digest)

    current, digest = settled(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v")))
    while digest[0]:
        both = current.unionAll(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        hung = both.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = hung.groupBy("hi").agg(F.min("lo").alias("m"))
        spokes = hung.join(least, "hi").select(F.col("lo").alias("a"), F.col("m").alias("b")).where(F.col("a") != F.col("b"))
        stars = spokes.unionAll(least.select(F.col("hi").alias("a"), F.col("m").alias("b")))
        before = digest
        current, digest = settled(stars.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
        if digest == before:
            break
    spokes = current.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return spokes.unionAll(current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every node: the least node (string order) reachable from it, and the component's size."""
    ids = nodes.select(F.col("person_key").alias("node")).distinct()
    parent = star_components(edges.select(F.col("person_a").alias("u"), F.col("person_b").alias("v")))
    labeled = ids.join(parent, "node", "left").select(F.col("node").alias("person_key"), F.coalesce("root", "node").alias("component"))
    sizes = labeled.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return labeled.join(sizes, "component").select("person_key", "component", "component_size")
