"""Catalogue analytics over the stored tables and the raw landed records.

All of these are grouped aggregations or equi-joins on unique keys. Distinct
counts are planned by Spark as a two-level aggregation (first on the key plus
the counted value, then on the key), so a prolific artist's credits are never
gathered into a single task.
"""

from pyspark.sql import DataFrame, Window, functions as F

from soundstage.functions.parsing import empty_if_null, leading_float, leading_int
from soundstage.operators.skew import salted_join
from soundstage.schemas import (
    ARTIST_FIELDS,
    ARTIST_INT_FIELDS,
    AUDIO_FIELDS,
    TRACK_COLUMNS,
    TRACK_FIELDS,
    TRACK_INT_FIELDS,
)

# First yyyy-MM-dd date written in a landed file's path.
PATH_DATE = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"


# Size of a sketch of distinct ids, as a power of two: exact to some 1,500 ids, then within about 1 %.
SKETCH_BITS = 14


def orphan_credits(track_artists: DataFrame, artists: DataFrame) -> DataFrame:
    """Credited ids matching no stored artist, with their credit and distinct track counts."""
    # Counted first, so that the join has one row per id however often an artist is credited.
    counts = track_artists.groupBy("ArtistId").agg(
        F.count(F.lit(1)).alias("credits"), F.countDistinct("TrackId").alias("tracks")
    )
    return counts.join(artists.select("ArtistId"), "ArtistId", "left_anti")


def artist_credit_counts(track_artists: DataFrame, artists: DataFrame) -> DataFrame:
    """Credits and distinct tracks of every credited id, flagged when the artist is stored."""
    counts = track_artists.groupBy("ArtistId").agg(
        F.count(F.lit(1)).alias("credits"), F.countDistinct("TrackId").alias("tracks")
    )
    stored = artists.select("ArtistId").distinct().withColumn("known", F.lit(True))
    return counts.join(stored, "ArtistId", "left").select(
        "ArtistId", "credits", "tracks", F.coalesce("known", F.lit(False)).alias("known")
    )


def duplicate_track_ids(tracks: DataFrame) -> DataFrame:
    """TrackIds with two or more Tracks rows, with their row and distinct-row counts."""
    per_row = tracks.groupBy(*TRACK_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy("TrackId")
        .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("rows") >= 2)
    )


def track_version_history(raw_tracks: DataFrame) -> DataFrame:
    """Per raw track id delivered more than once: records, versions, files and landing span."""
    version = F.struct(*[empty_if_null(c).alias(c) for c in TRACK_FIELDS])
    return (
        raw_tracks.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.countDistinct(version).alias("versions"),
            F.countDistinct("file_name").alias("files"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("records") >= 2)
        .select("id", "records", "versions", "files", "first_landed_at", "last_landed_at")
    )


def genre_track_counts(artist_genres: DataFrame, track_artists: DataFrame) -> DataFrame:
    """Per genre: distinct artists carrying it and distinct tracks crediting such an artist."""
    genre_artists = artist_genres.select("GenreName", "ArtistId").distinct()
    artist_tracks = track_artists.select("ArtistId", "TrackId").distinct()
    track_counts = (
        salted_join(artist_tracks, genre_artists, "ArtistId", spread_by="TrackId")
        .select("GenreName", "TrackId").distinct()
        .groupBy("GenreName").agg(F.count(F.lit(1)).alias("tracks"))
    )
    artist_counts = genre_artists.groupBy("GenreName").agg(F.count(F.lit(1)).alias("artists"))
    return artist_counts.join(track_counts, "GenreName", "left").select(
        "GenreName", "artists", F.coalesce("tracks", F.lit(0)).cast("bigint").alias("tracks")
    )


def artist_follower_tiers(tracks: DataFrame, track_artists: DataFrame, artists: DataFrame) -> DataFrame:
    """Stored artists and their credited tracks per power of ten of followers, with the share of all tracks.

    An artist counts once, with its greatest follower count; tier 0 holds those
    without followers. A track counts once in each tier that it credits.
    """
    followers = F.coalesce(F.max("Followers"), F.lit(0)).cast("bigint")
    tier = F.when(F.col("f") < 1, F.lit(0)).otherwise(F.rpad(F.lit("1"), F.length(F.col("f").cast("string")), "0"))
    tiers = artists.groupBy("ArtistId").agg(followers.alias("f")).select("ArtistId", tier.cast("bigint").alias("tier_from"))
    credits = track_artists.select("ArtistId", "TrackId").distinct()
    covered = salted_join(credits, tiers, "ArtistId", spread_by="TrackId").select("tier_from", "TrackId").distinct()
    every = tracks.agg(F.countDistinct("TrackId")).scalar()
    return tiers.groupBy("tier_from").agg(F.count(F.lit(1)).alias("artists")).join(
        covered.groupBy("tier_from").agg(F.count(F.lit(1)).alias("found")), "tier_from", "left"
    ).select("tier_from", "artists", F.coalesce("found", F.lit(0)).alias("tracks")).withColumn(
        "track_share", F.try_divide(F.col("tracks").cast("double"), every)
    )


def track_genres(track_artists: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Distinct (GenreName, TrackId): the genres of the artists that each track credits."""
    genres = artist_genres.select("GenreName", "ArtistId").distinct()
    credits = track_artists.select("ArtistId", "TrackId").distinct()
    return salted_join(credits, genres, "ArtistId", spread_by="TrackId").select("GenreName", "TrackId").distinct()


def catalog_cube(tracks: DataFrame, track_artists: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Tracks by release year, danceability band and genre, with all subtotals.

    ``by_year``, ``by_band`` and ``by_genre`` tell what a row is broken down by.
    ``tracks`` counts stored rows; ``distinct_tracks`` estimates distinct ids from
    sketches, which are exact for small numbers and within a few per cent for large
    ones. Each row is read once for the finest cells; subtotals merge their sketches,
    so they cost no more for a larger table. A track counts once in each of its genres.
    """
    columns = ["ReleaseYear", "Danceability", "GenreName"]
    rows = tracks.select("TrackId", "ReleaseYear", "Danceability")
    with_genres = rows.join(track_genres(track_artists, artist_genres), "TrackId", "left")
    parts = []
    # A track with several genres would count repeatedly if totals over genres were made from cells by genre.
    for source, genre in ((with_genres, ["GenreName"]), (rows, [])):
        cells = source.groupBy("ReleaseYear", "Danceability", *genre).agg(
            F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("TrackId", SKETCH_BITS).alias("ids")
        )
        choices = [[F.col(c) for c in [*kept, *genre]] for kept in ([], columns[:1], columns[1:2], columns[:2])]
        parts.append(cells.groupingSets(choices, "ReleaseYear", "Danceability", *genre).agg(
            (F.grouping("ReleaseYear") == 0).alias("by_year"), (F.grouping("Danceability") == 0).alias("by_band"),
            F.sum("n").alias("tracks"), F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("distinct_tracks"),
        ).withColumns({"by_genre": F.lit(bool(genre))} | ({} if genre else {"GenreName": F.lit(None).cast("string")})))
    return parts[0].unionByName(parts[1]).where("tracks > 0").select(
        "by_year", "by_band", "by_genre", *columns, "tracks", "distinct_tracks"
    )


def genre_energy_profile(tracks: DataFrame, track_artists: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Mean and exact quartiles of the energy of the stored tracks crediting artists of each genre.

    A stored row counts once per genre. A quartile is the value at place
    ceil(p * n) of the sorted energies, found from counts per distinct value.
    """
    genres = artist_genres.select("GenreName", "ArtistId").distinct()
    members = track_genres(track_artists, artist_genres)
    values = members.join(tracks.select("TrackId", "Energy"), "TrackId").groupBy("GenreName", "Energy").agg(
        F.count(F.lit(1)).alias("rows")
    )
    totals = values.groupBy("GenreName").agg(
        F.sum("rows").alias("tracks"), F.sum(F.when(F.col("Energy").isNotNull(), F.col("rows"))).alias("n"),
        # 18 digits leave the product room for all ten digits of an energy.
        F.sum(F.col("Energy") * F.col("rows").cast("decimal(18,0)")).cast("double").alias("energy_sum"),
    )
    upto = Window.partitionBy("GenreName").orderBy("Energy").rowsBetween(Window.unboundedPreceding, 0)
    placed = values.where("Energy IS NOT NULL").withColumn("place", F.sum("rows").over(upto)).join(totals, "GenreName")
    quartiles = placed.groupBy("GenreName").agg(*[
        F.min(F.when(F.col("place") * 4 >= F.col("n") * k, F.col("Energy"))).alias(name)
        for k, name in ((1, "q1"), (2, "median"), (3, "q3"))
    ])
    return genres.select("GenreName").distinct().join(totals, "GenreName", "left").join(
        quartiles, "GenreName", "left"
    ).select(
        "GenreName", F.coalesce("tracks", F.lit(0)).alias("tracks"), (F.col("energy_sum") / F.col("n")).alias("avg_energy"),
        "q1", "median", "q3",
    )


def _profile(raw: DataFrame, table: str, fields, int_fields, float_fields) -> DataFrame:
    long = raw.select(*[empty_if_null(c).alias(c) for c in fields]).unpivot(
        ids=[], values=list(fields), variableColumnName="column_name", valueColumnName="value"
    )
    v = F.col("value")
    empty = v == ""
    unparseable = (
        F.when(F.col("column_name").isin(*int_fields), (~empty & leading_int(v).isNull()).cast("int"))
        .when(F.col("column_name").isin(*float_fields), (~empty & leading_float(v).isNull()).cast("int"))
    )
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(empty.cast("int")).cast("bigint").alias("empty"),
        F.sum(unparseable).cast("bigint").alias("unparseable"),
        F.countDistinct(F.when(~empty, v)).alias("distinct_values"),
    ).select(F.lit(table).alias("table_name"), "column_name", "rows", "empty", "unparseable", "distinct_values")


def profile_raw_columns(raw_tracks: DataFrame, raw_artists: DataFrame) -> DataFrame:
    """Rows, empty values, unparseable numbers and distinct values of every raw column."""
    tracks = _profile(raw_tracks, "track_rows", TRACK_FIELDS, TRACK_INT_FIELDS,
                      ["danceability", *AUDIO_FIELDS])
    artists = _profile(raw_artists, "artist_rows", ARTIST_FIELDS, ARTIST_INT_FIELDS, [])
    return tracks.unionByName(artists)


def artist_coverage(raw_artists: DataFrame, credited_ids: DataFrame) -> DataFrame:
    """How many raw artist ids are credited, and how many credited ids have no artist record."""
    raw_ids = raw_artists.select(F.col("id").alias("ArtistId")).distinct().withColumn("_raw", F.lit(1))
    credited = credited_ids.select("ArtistId").withColumn("_credited", F.lit(1))
    both = raw_ids.join(credited, "ArtistId", "full")
    is_raw = F.col("_raw").isNotNull()
    is_credited = F.col("_credited").isNotNull()

    def count(cond):
        return F.coalesce(F.sum(F.when(cond, 1)), F.lit(0)).cast("bigint")

    return both.groupBy().agg(
        count(is_raw).alias("artist_ids"),
        count(is_raw & is_credited).alias("credited_artist_ids"),
        count(is_raw & ~is_credited).alias("uncredited_artist_ids"),
        count(is_credited).alias("credited_ids"),
        count(is_credited & ~is_raw).alias("unknown_credited_ids"),
    )


def late_landed_files(files: DataFrame, max_days: int = 1) -> DataFrame:
    """Files that landed at least ``max_days`` days after midnight of the date in their path.

    ``files`` holds file_name and landed_at (repeats allowed).
    """
    distinct_files = files.select("file_name", "landed_at").distinct()
    path_date = F.try_to_date(F.regexp_extract("file_name", PATH_DATE, 1), "yyyy-MM-dd")
    midnight = F.col("path_date").cast("timestamp_ntz")
    late_us = F.timestamp_diff("MICROSECOND", midnight, F.col("landed_at"))
    return (
        distinct_files.withColumn("path_date", path_date)
        .where(F.col("path_date").isNotNull())
        .withColumn("_late_us", late_us)
        .where(F.col("_late_us") >= F.lit(max_days * 86400 * 1_000_000))
        .select("file_name", "path_date", "landed_at", (F.col("_late_us") / 3.6e9).alias("hours_late"))
    )


def genre_cooccurrence(artist_genres: DataFrame) -> DataFrame:
    """Pairs of different genres with the number of distinct artists carrying both."""
    carried = artist_genres.select("ArtistId", "GenreName").distinct()
    a = carried.select("ArtistId", F.col("GenreName").alias("genre_a"))
    b = carried.select("ArtistId", F.col("GenreName").alias("genre_b"))
    return (
        a.join(b, "ArtistId")
        .where(F.col("genre_a") < F.col("genre_b"))
        .groupBy("genre_a", "genre_b")
        .agg(F.count(F.lit(1)).alias("artists"))
    )


def rejected_file_summary(rejects: DataFrame) -> DataFrame:
    """Rejected records per landed file, entity and broken rule, to find failing deliveries."""
    return (
        rejects.select("entity", "file_name", F.explode("reasons").alias("reason"))
        .groupBy("entity", "file_name", "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def explicit_share_by_year(tracks: DataFrame) -> DataFrame:
    """Stored tracks per release year with how many are explicit and their share."""
    return tracks.groupBy("ReleaseYear").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.sum(F.when(F.col("Explicit") == 1, 1).otherwise(0)).cast("bigint").alias("explicit_tracks"),
    ).withColumn("explicit_share", F.col("explicit_tracks") / F.col("tracks"))
