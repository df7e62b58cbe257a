"""Recordings that the catalogue lists under several track ids."""

from pyspark.sql import Column, DataFrame, functions as F


def folded_title(title) -> Column:
    """A title in Unicode lower case, with single spaces and none at the edges."""
    lower = F.translate(F.lower(title), "ς", "σ")  # the Greek letter's form depends on its place in the word
    return F.trim(F.regexp_replace(lower, r"\p{IsWhite_Space}+", " "))


def repeated_recordings(tracks: DataFrame, track_artists: DataFrame) -> DataFrame:
    """Tracks that share title and credited artists with others: TrackId, group_id, tracks.

    Titles are compared as ``folded_title`` gives them, artists as a set of ids.
    ``group_id`` is the smallest TrackId of the group and ``tracks`` its size. Tracks
    with a blank title or without a credited id are left out. TrackId must be unique.
    """
    credited = track_artists.where("ArtistId != ''").groupBy("TrackId").agg(
        F.sort_array(F.collect_set("ArtistId")).alias("artists")
    )
    keyed = tracks.select("TrackId", folded_title("TrackName").alias("title")).where("title != ''").join(credited, "TrackId")
    # A digest of the whole key, so that long titles and lists are not carried through the next steps.
    keyed = keyed.select("TrackId", F.sha2(F.to_json(F.struct("title", "artists")), 256).alias("key"))
    groups = keyed.groupBy("key").agg(F.min("TrackId").alias("group_id"), F.count(F.lit(1)).alias("tracks"))
    return keyed.join(groups.where("tracks > 1"), "key").select("TrackId", "group_id", "tracks")
