"""Shape staged records into the stored table columns and types."""

from pyspark.sql import DataFrame, functions as F

from soundstage.functions.parsing import to_decimal10


def track_projection() -> list:
    """Column expressions of the twenty typed track columns over staged columns.

    A value that does not fit its column type (an integer beyond 32 bits, a
    decimal of 10^8 or more, an infinity) becomes null.
    """
    dec = to_decimal10
    return [
        F.col("id").alias("TrackId"),
        F.col("name").alias("TrackName"),
        F.col("popularity").try_cast("int").alias("Popularity"),
        F.col("duration_ms").alias("DurationMS"),
        F.col("explicit").try_cast("int").alias("Explicit"),
        F.col("release_year").alias("ReleaseYear"),
        F.col("release_month").alias("ReleaseMonth"),
        F.col("release_day").alias("ReleaseDay"),
        F.col("danceability").alias("Danceability"),
        dec("energy").alias("Energy"),
        F.col("key").try_cast("int").alias("Key"),
        dec("loudness").alias("Loudness"),
        F.col("mode").try_cast("int").alias("Mode"),
        dec("speechiness").alias("Speechiness"),
        dec("acousticness").alias("Acousticness"),
        dec("instrumentalness").alias("Instrumentalness"),
        dec("liveness").alias("Liveness"),
        dec("valence").alias("Valence"),
        dec("tempo").alias("Tempo"),
        F.col("time_signature").try_cast("int").alias("TimeSignature"),
    ]


def artist_projection() -> list:
    """Column expressions of the four typed artist columns over staged columns."""
    return [
        F.col("id").alias("ArtistId"),
        F.col("name").alias("ArtistName"),
        F.col("followers").try_cast("int").alias("Followers"),
        F.col("popularity").try_cast("int").alias("Popularity"),
    ]


def project_tracks(staged_tracks: DataFrame) -> DataFrame:
    """The twenty typed columns of the track table; the artist lists are left out."""
    return staged_tracks.select(*track_projection())


def project_artists(staged_artists: DataFrame) -> DataFrame:
    """The four typed columns of the artist table; genres are left out."""
    return staged_artists.select(*artist_projection())
