"""Connected components of a link table, by alternating large-star and small-star steps.

Every step attaches a vertex's neighbours to the smallest id it knows, until
each component is a star around its smallest member. A step is a grouped
minimum joined back to the links, so a vertex with very many links costs one
aggregated row on one side of a join whose other side Spark can split.
"""

from pyspark.sql import DataFrame, functions as F

from soundstage.session import materialize


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Columns (id, component) for every id in ``links``; component is the smallest id reached.

    ``links`` has two id columns in any order and direction; repeated links and
    links of an id to itself are harmless, and links with a null end are
    ignored. Ids without links do not appear. Raises if ``max_rounds`` do not
    suffice (the number of rounds grows with the logarithm of the ids).
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    stars = materialize(
        links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "stars"
    )
    for _ in range(max_rounds):
        if _settled(stars):
            roots = stars.select(F.col("v").alias("id")).distinct()
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                roots.withColumn("component", F.col("id"))
            )
        stars = materialize(_small_star(_large_star(stars)).distinct(), "stars")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def tree_roots(parents: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Columns (id, component) for a table of (id, parent), in which every id stands once.

    The root of a tree is its own parent. Each round replaces an id's parent by
    that one's parent, so the rounds grow with the logarithm of the depth.
    """
    at = materialize(parents.toDF("id", "component"), "trees")
    for _ in range(max_rounds):
        above = at.select(F.col("id").alias("component"), F.col("component").alias("next"))
        at = materialize(at.join(above, "component").select(
            "id", F.col("next").alias("component"), (F.col("next") != F.col("component")).alias("moved")
        ), "trees")
        if at.where("moved").isEmpty():
            return at.select("id", "component")
        at = at.select("id", "component")
    raise RuntimeError(f"trees are deeper than {max_rounds} rounds can follow")


def merge_components(known: DataFrame, links: DataFrame) -> DataFrame:
    """(id, component) of ``known`` after joining the components that ``links`` connect.

    Only links between different components take part in the search, one per
    pair of components. Both ends of every link must stand in ``known``.
    """
    ends = links.toDF("a", "b")
    for end in ("a", "b"):
        ends = ends.join(known.select(F.col("id").alias(end), F.col("component").alias(f"{end}_in")), end)
    reached = connected_components(ends.select("a_in", "b_in"))
    moved = reached.where("id != component").select(F.col("id").alias("component"), F.col("component").alias("now"))
    return materialize(
        known.join(moved, "component", "left").select("id", F.coalesce("now", "component").alias("component")), "merged"
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Attach every larger neighbour of each vertex to the vertex's smallest neighbour or itself."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Attach each vertex and its smaller neighbours to the smallest of them."""
    low = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(low, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(low.select("u", F.col("m").alias("v")))


def _settled(links: DataFrame) -> bool:
    """Whether every vertex either has one smaller neighbour or is the centre of others."""
    ends = links.select(F.col("u").alias("id"), F.lit(1).alias("below"), F.lit(0).alias("centre")).unionByName(
        links.select(F.col("v").alias("id"), F.lit(0).alias("below"), F.lit(1).alias("centre"))
    )
    uses = ends.groupBy("id").agg(F.sum("below").alias("below"), F.max("centre").alias("centre"))
    return uses.where("below + centre > 1").agg(F.count(F.lit(1))).first()[0] == 0
