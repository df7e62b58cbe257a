"""The three catalogue reports and the joins and ranking they are built from.

Reports read the stored tables (or the lazy tables of a load). They are
written to keep row counts and shuffles down at scale:

* follower totals pre-aggregate artists per id and credits per (track,
  artist) before joining, so a track repeated k times never materialises its
  k x k joined rows, and a prolific artist's credits are combined map-side;
* followed tracks are two semi joins and a distinct instead of a fan-out join;
* the top track per year is a grouped ``min`` over a struct (partial
  aggregation, so the few year keys never funnel all rows into a few tasks).
"""

from pyspark.sql import DataFrame, Window, functions as F

from soundstage.functions.parsing import edge_trim
from soundstage.operators.asof import asof_join
from soundstage.operators.numbering import ordered_row_number
from soundstage.operators.skew import hot_keys, salted_join
from soundstage.schemas import TRACK_COLUMNS

REPORT_KEY = ["TrackId", "TrackName", "Popularity", "Energy", "Danceability"]


def left_join_credits(tracks: DataFrame, track_artists: DataFrame, artists: DataFrame) -> DataFrame:
    """Every track joined to its credits and their artists, keeping tracks and credits without match."""
    credits = track_artists.select("TrackId", "ArtistId")
    followers = artists.select("ArtistId", "Followers")
    credited = tracks.select(*REPORT_KEY).join(credits, "TrackId", "left")
    return (
        salted_join(credited, followers, "ArtistId", spread_by="TrackId", how="left", hot=hot_keys(credits, "ArtistId"))
        .select(*REPORT_KEY, "ArtistId", "Followers")
    )


def inner_join_followed_credits(tracks: DataFrame, track_artists: DataFrame, artists: DataFrame) -> DataFrame:
    """Track, credit and artist combinations whose artist has more than zero followers."""
    followed = artists.where(F.col("Followers") > 0).select("ArtistId", "Followers")
    credits = track_artists.select("TrackId", "ArtistId")
    credited = tracks.select("TrackId", "TrackName").join(credits, "TrackId")
    return (
        salted_join(credited, followed, "ArtistId", spread_by="TrackId", hot=hot_keys(credits, "ArtistId"))
        .select("TrackId", "TrackName", "ArtistId", "Followers")
    )


def credit_followers(track_artists: DataFrame, artists: DataFrame) -> DataFrame:
    """Per TrackId, the followers summed over all its credit-artist combinations.

    Each credit row joins every artist row with its id, so the artist side is
    first reduced to one summed row per id and the credit side to one counted
    row per (TrackId, ArtistId); the join is then many-to-one, with the credits
    of very frequently credited artists spread over several tasks
    (:func:`soundstage.operators.skew.salted_join`).
    """
    per_artist = artists.groupBy("ArtistId").agg(
        F.sum(F.coalesce(F.col("Followers").cast("bigint"), F.lit(0))).alias("_followers")
    )
    per_credit = track_artists.groupBy("TrackId", "ArtistId").agg(F.count(F.lit(1)).alias("_credits"))
    return (
        salted_join(per_credit, per_artist, "ArtistId", spread_by="TrackId")
        .groupBy("TrackId")
        .agg(F.sum(F.col("_credits") * F.col("_followers")).alias("_track_followers"))
    )


def track_follower_totals(tracks: DataFrame, track_artists: DataFrame, artists: DataFrame) -> DataFrame:
    """Every track with its credited artists' summed followers, 0 when none are known.

    Equal to grouping the left join of tracks, credits and artists by the five
    report columns and summing followers (null as 0): repeated credits, artist
    rows and track rows all multiply, exactly as the joined rows would.
    """
    return (
        tracks.select(*REPORT_KEY)
        .join(credit_followers(track_artists, artists), "TrackId", "left")
        .groupBy(*REPORT_KEY)
        .agg(F.sum(F.coalesce(F.col("_track_followers"), F.lit(0))).cast("bigint").alias("Followers"))
    )


def followers_at_landing(staged_tracks: DataFrame, artist_versions: DataFrame) -> DataFrame:
    """Every staged track record with the followers that its artists had when it landed.

    ``artist_versions`` holds each artist record's Followers, null for an invalid
    one, which counts 0 until the next record. Repeated credits count repeatedly.
    """
    record = ["file_name", "line_no", "id", "landed_at"]
    credits = staged_tracks.select(*record, F.explode_outer("id_artists").alias("_id")).select(
        *record, edge_trim("_id").alias("ArtistId")
    )
    return asof_join(credits, artist_versions, "ArtistId", "landed_at", ["file_name", "line_no"], "Followers").groupBy(
        *record
    ).agg(F.coalesce(F.sum("Followers"), F.lit(0)).cast("bigint").alias("Followers")).withColumnRenamed("id", "TrackId")


def followed_tracks(tracks: DataFrame, track_artists: DataFrame, artists: DataFrame) -> DataFrame:
    """Distinct track rows crediting at least one artist with more than zero followers."""
    followed_artists = artists.where(F.col("Followers") > 0).select("ArtistId").distinct()
    followed_ids = salted_join(
        track_artists.select("TrackId", "ArtistId"), followed_artists, "ArtistId",
        spread_by="TrackId", how="left_semi",
    ).select("TrackId")
    return tracks.select(*TRACK_COLUMNS).join(followed_ids, "TrackId", "left_semi").distinct()


def energy_order() -> list:
    """Most energetic first (a missing energy first), then TrackId, then TrackName."""
    return [F.desc_nulls_first("Energy"), F.asc("TrackId"), F.asc("TrackName")]


def rank_tracks_by_energy(tracks: DataFrame) -> DataFrame:
    """Tracks numbered within each release year by energy, then TrackId, then TrackName.

    Release years are few, so a window per year would sort a year's tracks in
    one task; the numbering runs over a global range-partitioned sort instead
    (see :func:`soundstage.operators.numbering.ordered_row_number`).
    """
    ranked = ordered_row_number(
        tracks.select("TrackId", "TrackName", "ReleaseYear", "Energy"),
        ["ReleaseYear"], energy_order(), "PosId",
    )
    return ranked.select("TrackId", "TrackName", "ReleaseYear", "Energy", F.col("PosId").cast("int"))


def annual_top_energy_k(tracks: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most energetic tracks of each release year.

    The rank filter sits right on the window, so Spark plans a per-partition
    group limit before the shuffle and each year sends at most ``k`` rows per
    map partition.
    """
    w = Window.partitionBy("ReleaseYear").orderBy(*energy_order())
    return (
        tracks.select("TrackId", "TrackName", "ReleaseYear", "Energy",
                      F.row_number().over(w).cast("int").alias("PosId"))
        .where(F.col("PosId") <= k)
        .select("ReleaseYear", "PosId", "TrackId", "TrackName", "Energy")
    )


def annual_top_energy(tracks: DataFrame) -> DataFrame:
    """The most energetic track of each release year, newest year first (null year first).

    Ties go to the smallest TrackId, then TrackName. Computed as a grouped
    minimum of (-Energy, TrackId, TrackName), which aggregates partially on
    every map partition.
    """
    best = F.min(F.struct(
        F.col("Energy").isNotNull().alias("has_energy"),  # a missing energy sorts first
        (-F.col("Energy")).alias("neg_energy"), F.col("TrackId"), F.col("TrackName"),
    )).alias("best")
    return (
        tracks.groupBy("ReleaseYear").agg(best)
        .select(
            F.col("best.TrackName").alias("TrackName"), "ReleaseYear",
            (-F.col("best.neg_energy")).cast("decimal(18,10)").alias("Energy"),
        )
        .orderBy(F.desc_nulls_first("ReleaseYear"))
    )


def danceability_band_by_year(tracks: DataFrame) -> DataFrame:
    """Track rows and distinct TrackIds per release year and danceability band."""
    return tracks.groupBy("ReleaseYear", "Danceability").agg(
        F.count(F.lit(1)).alias("tracks"), F.countDistinct("TrackId").alias("distinct_tracks")
    )
