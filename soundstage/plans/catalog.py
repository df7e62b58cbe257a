"""The catalogue load: raw records to the four catalogue tables, rejects and counts.

``build_catalog`` declares the whole load as lazy DataFrames; nothing runs
until a table is written or a report is read. The plan per input is:

* tracks: scan -> parse/check/filter (one narrow stage) -> Tracks, and the
  credit bridge numbered in source order;
* credited ids: explode -> distinct (partial aggregation before the shuffle);
* artists: scan -> parse -> semi join with the credited ids -> check ->
  Artists, and the genre bridge numbered in source order;
* rejects: the records with broken rules, with their raw text.

The credited-id set comes from every staged track, valid or not, and the
counts are taken before validation, as the loader does.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, functions as F

from soundstage.functions.parsing import edge_trim, genre_tokens
from soundstage.operators.credits import (
    bridge_track_artists,
    distinct_track_artists,
    semi_join_artists,
)
from soundstage.operators.numbering import numbered_bridge
from soundstage.operators.projection import project_artists, project_tracks
from soundstage.operators.staging import (
    stage_artists_checked,
    stage_tracks_checked,
    with_artist_reasons,
)
from soundstage.operators.validation import quarantine_rejects, validate_rows

GENRE_MODES = ("list", "tokens")


@dataclass
class Catalog:
    """Lazy DataFrames of one catalogue load.

    Artists are checked when something first asks for them: what needs tracks and
    credits alone neither joins nor writes any.
    """

    checked_tracks: DataFrame   # staged tracks with reasons and record
    credited_ids: DataFrame     # distinct trimmed credited ids (ArtistId)
    tracks: DataFrame
    track_artists: DataFrame
    track_credits: DataFrame    # TrackArtists rows without relation ids (no numbering work)
    check_artists: Callable[[], DataFrame]
    genre_mode: str = "list"

    @cached_property
    def checked_artists(self) -> DataFrame:
        """Credited staged artists with reasons and record."""
        return self.check_artists()

    @property
    def artists(self) -> DataFrame:
        return project_artists(valid(self.checked_artists))

    @property
    def artist_genres(self) -> DataFrame:
        parents, trim = valid(self.checked_artists), None
        if self.genre_mode == "tokens":
            parents, trim = parents.withColumn("genres", genre_tokens("genres_text")), edge_trim
        return numbered_bridge(parents, "id", "genres", "ArtistGenreRelId", "ArtistId", "GenreName", trim=trim)

    @property
    def rejects(self) -> DataFrame:
        return quarantine_rejects(self.checked_tracks, self.checked_artists)

    @property
    def validation(self) -> DataFrame:
        return validate_rows(self.checked_tracks, self.checked_artists)

    def tables(self) -> dict:
        """The four catalogue tables by stored name."""
        return {
            "Tracks": self.tracks,
            "TrackArtists": self.track_artists,
            "Artists": self.artists,
            "ArtistGenres": self.artist_genres,
        }

    def load_counts(self) -> DataFrame:
        """One row: staged tracks, distinct credited ids and credited artist rows."""
        return load_counts(self.checked_tracks, self.credited_ids, self.checked_artists)


def load_counts(staged_tracks: DataFrame, credited_ids: DataFrame, credited_artists: DataFrame) -> DataFrame:
    """The loader's three counts in one row, computed in one job without a cross join."""
    tagged = (
        staged_tracks.select(F.lit(0).alias("_k"))
        .unionAll(credited_ids.select(F.lit(1).alias("_k")))
        .unionAll(credited_artists.select(F.lit(2).alias("_k")))
    )
    return tagged.groupBy().agg(
        *[
            F.coalesce(F.sum(F.when(F.col("_k") == i, 1)), F.lit(0)).cast("bigint").alias(name)
            for i, name in enumerate(["tracks", "distinct_artist_ids", "artists"])
        ]
    )


def valid(df: DataFrame) -> DataFrame:
    return df.where(F.size("reasons") == 0)


def build_catalog(raw_tracks: DataFrame, raw_artists: DataFrame, genre_mode: str = "list",
                  cut=None) -> Catalog:
    """Declare the whole load over raw track and artist records.

    ``genre_mode`` 'list' stores whole genre names; 'tokens' reproduces the
    loader's literal split of the genre field on spaces (quotes kept).
    ``cut(df, name)``, when given, cuts lineage after the checked tracks and
    the checked credited artists (for example by writing them to the shared
    folder), because each feeds several outputs.
    """
    if genre_mode not in GENRE_MODES:
        raise ValueError(f"genre_mode must be one of {GENRE_MODES}")
    cut = cut or (lambda df, name: df)
    # The artist-name lists feed no catalogue output, so they are not carried.
    checked = cut(stage_tracks_checked(raw_tracks).drop("artists"), "checked-tracks")
    credited_ids = distinct_track_artists(checked)

    def check_artists():
        credited = semi_join_artists(stage_artists_checked(raw_artists), credited_ids)
        return cut(with_artist_reasons(credited), "checked-artists")

    good_tracks = valid(checked)
    tracks = project_tracks(good_tracks)
    track_artists = numbered_bridge(
        good_tracks, "id", "id_artists", "TrackArtistRelId", "TrackId", "ArtistId", trim=edge_trim
    )

    track_credits = bridge_track_artists(good_tracks).select("TrackId", "ArtistId")

    return Catalog(
        checked_tracks=checked,
        credited_ids=credited_ids,
        tracks=tracks,
        track_artists=track_artists,
        track_credits=track_credits,
        check_artists=check_artists,
        genre_mode=genre_mode,
    )
