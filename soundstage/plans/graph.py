"""The artist collaboration graph: shared-track pairs, connected clusters and centrality.

Vertices are non-empty credited ArtistIds; two different artists credited on
one TrackId share an edge weighted by their number of common tracks.

* Pairs come from a self-join of the distinct (TrackId, ArtistId) credits on
  TrackId. A track credits few artists, so the join emits the pairs of each
  track's own short credit list; no key is hot on this join.
* Components use min-label propagation with pointer jumping (each vertex
  takes the smallest label among its neighbours, then the label of its
  label), iterated until no label changes. Labels only decrease and stay
  inside the component, so the fixpoint gives every vertex its component's
  smallest id. Each round's labels are written to the shared folder to cut
  lineage.
* Centrality is PageRank by an accelerated iteration over the weighted edges,
  with the same lineage cut in each round.

Both iterations run on numbers that ascend with the artist ids.

Hub artists with very many collaborators make some join keys hot; the
edge-side joins of both iterations spread those keys over several tasks
(:func:`soundstage.operators.skew.salted_join`).
"""

from pyspark.sql import DataFrame, functions as F

from soundstage.operators.numbering import ordered_row_number
from soundstage.operators.skew import SALTS, hot_keys, salted_join
from soundstage.session import materialize

DAMPING = 0.85


def collaboration_pairs(track_artists: DataFrame) -> DataFrame:
    """Unordered pairs of different artists with their number of common tracks."""
    # Dealt by track once, for finding repeated credits and for both sides of the join.
    credits = (
        track_artists.where(F.col("ArtistId").cast("string") != "").select("TrackId", "ArtistId").repartition("TrackId").distinct()
    )
    a = credits.select("TrackId", F.col("ArtistId").alias("artist_a"))
    b = credits.select("TrackId", F.col("ArtistId").alias("artist_b"))
    return (
        a.join(b, "TrackId")
        .where(F.col("artist_a") < F.col("artist_b"))
        .groupBy("artist_a", "artist_b")
        .agg(F.count(F.lit(1)).alias("tracks"))
    )


def _numbered_artists(track_artists: DataFrame) -> DataFrame:
    """(ArtistId, v): every non-empty credited artist with a number; numbers ascend with the ids."""
    artists = track_artists.where(F.col("ArtistId") != "").select("ArtistId").distinct().orderBy("ArtistId")
    return materialize(artists.withColumn("v", F.monotonically_increasing_id()), "collab-artists")


def _edges(track_artists: DataFrame, artists: DataFrame) -> DataFrame:
    """(src, dst, w): the collaborations of numbered artists, in both directions."""
    numbered = salted_join(track_artists.select("TrackId", "ArtistId"), artists, "ArtistId", spread_by="TrackId")
    pairs = materialize(collaboration_pairs(numbered.select("TrackId", F.col("v").alias("ArtistId"))), "collab-pairs")
    return pairs.select(F.col("artist_a").alias("src"), F.col("artist_b").alias("dst"), F.col("tracks").alias("w")).unionAll(
        pairs.select("artist_b", "artist_a", "tracks")
    )


def connected_components(track_artists: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Every non-empty credited artist with its component (smallest member id) and size."""
    artists = _numbered_artists(track_artists)
    edges = _edges(track_artists, artists).select("src", "dst")
    labels = artists.select("v", F.col("v").alias("label"))
    hubs = materialize(hot_keys(edges, "src"), "collab-hubs")
    for _ in range(max_rounds):
        offered = salted_join(edges, labels.withColumnRenamed("v", "src"), "src", spread_by="dst", hot=hubs).select(
            F.col("dst").alias("v"), "label"
        )
        spread_labels = materialize(
            labels.select("v", "label", F.col("label").alias("old")).unionAll(offered.select("v", "label", F.lit(None)))
            .groupBy("v").agg(F.min("label").alias("label"), F.max("old").alias("old")), "labels"
        )
        # An artist that is its own label has nothing further to follow.
        ends = spread_labels.where("v != label").select(F.col("v").alias("label"), F.col("label").alias("next"))
        new_labels = materialize(
            spread_labels.join(ends, "label", "left").select("v", F.coalesce("next", "label").alias("label"), "old"), "labels"
        )
        labels = new_labels.select("v", "label")
        if new_labels.where("label != old").isEmpty():
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    named = sizes.join(artists.withColumnRenamed("v", "label"), "label").select("label", F.col("ArtistId").alias("component"), "size")
    return artists.join(labels, "v").join(named, "label").select("ArtistId", "component", "size")


def collaboration_rank(track_artists: DataFrame, damping: float = DAMPING, tol: float = 1e-7,
                       max_rounds: int = 300, check_every: int = 5) -> DataFrame:
    """PageRank score and rank of every artist with at least one collaboration.

    Solves score(v) = (1 - d)/N + d * sum_u score(u) * w(u, v) / W(u). As weights are
    the same in both directions, each round can also use the scores of the round before
    the last (Chebyshev's iteration), which takes about a quarter of the rounds of plain
    iteration. It ends when putting the scores into the equation changes none by more
    than ``tol`` relative to itself; the remaining error is then at most about
    tol * d / (1 - d) relative. Raises if ``max_rounds`` do not suffice.
    """
    artists = _numbered_artists(track_artists)
    edges = _edges(track_artists, artists)
    out_weight = materialize(edges.groupBy("src").agg(F.sum("w").alias("total")), "collab-weights")
    n = out_weight.count()
    if n == 0:
        spark = track_artists.sparkSession
        return spark.createDataFrame([], "ArtistId string, score double, rank bigint")
    hubs = F.broadcast(materialize(hot_keys(edges, "src"), "collab-hubs").withColumn("hub", F.lit(True)))
    # The edges stay where they are for all rounds; those of hubs are spread over several tasks.
    salt = F.when(F.col("hub"), F.pmod(F.hash("dst"), F.lit(SALTS))).otherwise(0).alias("salt")
    tasks = int(track_artists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = edges.join(hubs, "src", "left").select("src", salt, "dst", "w").repartition(tasks, "src", "salt").persist()
    salts = F.when(F.col("hub"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    scores = out_weight.select(F.col("src").alias("v"), "total", F.lit(1.0 / n).alias("score"), F.lit(0.0).alias("before"))
    omega = 1.0
    for i in range(1, max_rounds + 1):
        sent = scores.withColumnRenamed("v", "src").join(hubs, "src", "left").select(
            "src", F.explode(salts).alias("salt"), (F.col("score") / F.col("total")).alias("share")
        )
        received = placed.join(sent, ["src", "salt"]).groupBy(F.col("dst").alias("v")).agg(F.sum(F.col("share") * F.col("w")).alias("in"))
        plain = F.lit((1.0 - damping) / n) + F.lit(damping) * F.col("in")
        scores = materialize(scores.join(received, "v").select(
            "v", "total", (F.lit(omega) * (plain - F.col("before")) + F.col("before")).alias("score"),
            F.col("score").alias("before"), (F.abs(plain - F.col("score")) / F.abs("score")).alias("change"),
        ), "ranks")
        omega = 1 / (1 - damping ** 2 / 2) if i == 1 else 1 / (1 - damping ** 2 * omega / 4)
        if i % check_every == 0 and scores.agg(F.max("change")).first()[0] < tol:
            break
    else:
        placed.unpersist()
        raise RuntimeError(f"scores did not converge in {max_rounds} rounds")
    placed.unpersist()
    total = scores.agg(F.sum("score")).first()[0]
    normalised = artists.join(scores, "v").select("ArtistId", (F.col("score") / F.lit(total)).alias("score"))
    # rank: 1 + the number of higher scores; equal scores share the smallest position.
    numbered = ordered_row_number(normalised, [], [F.desc("score"), F.asc("ArtistId")], "_pos")
    first = numbered.groupBy("score").agg(F.min("_pos").alias("rank"))
    return numbered.join(first, "score").select("ArtistId", "score", F.col("rank").cast("bigint"))
