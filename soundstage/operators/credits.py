"""Unnesting list columns into bridge rows, the credited-artist set and the semi join.

The credited-id set is a distributed ``distinct`` (partial aggregation on each
map partition, so a prolific artist's many credits collapse before the
shuffle). Artists are reduced with a ``left_semi`` join against that set;
adaptive execution broadcasts the set only when its measured size is under the
broadcast threshold and otherwise keeps a shuffle join.
"""

from pyspark.sql import DataFrame, functions as F

from soundstage.functions.parsing import edge_trim


def unnest(df: DataFrame, keep, list_col: str, value_name: str, trim: bool = True) -> DataFrame:
    """One row per list element: the ``keep`` columns, 1-based ``position`` and the value.

    Repeated elements and repeated parent rows are all kept; an empty list
    gives no row.
    """
    value = edge_trim("_value") if trim else F.col("_value")
    return (
        df.select(*keep, F.posexplode(list_col).alias("_pos", "_value"))
        .select(*keep, (F.col("_pos") + 1).cast("int").alias("position"), value.alias(value_name))
    )


def bridge_track_artists(staged_tracks: DataFrame) -> DataFrame:
    """Track-artist credit rows: one per trimmed element of each staged track's id list."""
    return unnest(
        staged_tracks.withColumnRenamed("id", "TrackId"),
        ["file_name", "line_no", "TrackId"], "id_artists", "ArtistId",
    ).select("file_name", "line_no", "TrackId", "position", "ArtistId")


def distinct_track_artists(staged_tracks: DataFrame) -> DataFrame:
    """Distinct trimmed artist ids credited by staged tracks (the empty id included)."""
    return (
        staged_tracks.select(F.explode("id_artists").alias("_value"))
        .select(edge_trim("_value").alias("ArtistId"))
        .distinct()
    )


def semi_join_artists(staged_artists: DataFrame, credited_ids: DataFrame) -> DataFrame:
    """Staged artists whose untrimmed id equals some credited id exactly."""
    return staged_artists.join(
        credited_ids.withColumnRenamed("ArtistId", "id"), on="id", how="left_semi"
    ).select(*staged_artists.columns)


def bridge_artist_genres(artists: DataFrame) -> DataFrame:
    """Artist-genre rows: one per whole genre of each artist (malformed lists give none)."""
    return unnest(
        artists.withColumnRenamed("id", "ArtistId"),
        ["file_name", "line_no", "ArtistId"], "genres", "GenreName", trim=False,
    ).select("file_name", "line_no", "ArtistId", "position", "GenreName")
