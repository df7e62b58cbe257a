"""Invariants of the load over random raw records (Hypothesis).

Records are made up by the strategies below: small id pools force repeats,
and fields mix valid numbers with junk, blanks and boundary values.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from soundstage.plans import reports
from soundstage.plans.catalog import build_catalog
from soundstage.schemas import RAW_ARTISTS_SCHEMA, RAW_TRACKS_SCHEMA, TRACK_FIELDS
from tests.compare import assert_same_bag, rows_of

ARTIST_IDS = ["A1", "A2", "A3", " A1", "A4 ", ""]
numbers = st.sampled_from(["", "0", "1", "59999", "60000", "180000.9", "x", "2147483648", " 7"])
floats = st.sampled_from(["", "0.5", "0.6", "0.61", "1.5e-05", "n/a", "0.12345678905", "100000000"])
id_lists = st.lists(st.sampled_from(ARTIST_IDS), max_size=3).map(
    lambda xs: "[" + ", ".join(f"'{x}'" for x in xs) + "]")

track = st.fixed_dictionaries({
    "id": st.sampled_from(["T1", "T2", "T3", "T4"]),
    "name": st.sampled_from(["", " ", "Song", "Song, two"]),
    "duration_ms": numbers, "popularity": numbers, "explicit": st.sampled_from(["0", "1"]),
    "id_artists": id_lists, "artists": id_lists,
    "release_date": st.sampled_from(["1999", "1999-07", "2001-13-45", "", "1999-"]),
    "danceability": floats, "energy": floats, "key": numbers, "loudness": floats,
    "mode": st.sampled_from(["0", "1"]), "speechiness": floats, "acousticness": floats,
    "instrumentalness": floats, "liveness": floats, "valence": floats, "tempo": floats,
    "time_signature": st.sampled_from(["3", "4"]),
})
artist = st.tuples(
    st.sampled_from(["A1", "A2", "A3", "A4", "A1 "]), st.sampled_from(["", "10.0", "0", "x", "5"]),
    st.sampled_from(["[]", "['pop']", "['a'", "['x', \"y's\"]"]), st.sampled_from(["", "N"]),
    st.sampled_from(["", "1"]),
)


def _frames(spark, tracks, artists):
    t_rows = [tuple(r[f] for f in TRACK_FIELDS) + ("f.csv", 2 + i, None) for i, r in enumerate(tracks)]
    t_rows.append(t_rows[0])  # an exact copy of one source record
    a_rows = [a + ("a.csv", 2 + i, None) for i, a in enumerate(artists)]
    return (spark.createDataFrame(t_rows, RAW_TRACKS_SCHEMA),
            spark.createDataFrame(a_rows, RAW_ARTISTS_SCHEMA))


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(tracks=st.lists(track, min_size=1, max_size=8), artists=st.lists(artist, max_size=5))
def test_load_invariants(spark, tracks, artists):
    raw_t, raw_a = _frames(spark, tracks, artists)
    cat = build_catalog(raw_t, raw_a)
    valid = cat.checked_tracks.where(F.size("reasons") == 0)
    # Bridge size equals the total list length of the valid tracks, ids run 1..N.
    total = valid.select(F.sum(F.size("id_artists"))).collect()[0][0] or 0
    ids = sorted(r[0] for r in cat.track_artists.select("TrackArtistRelId").collect())
    assert ids == list(range(1, total + 1))
    # Every stored artist is credited by some staged track.
    credited = {r.ArtistId for r in cat.credited_ids.collect()}
    assert {r.ArtistId for r in cat.artists.collect()} <= credited
    # Semi-join form of the followed tracks equals join plus distinct.
    followed = cat.tracks.join(cat.track_artists.select("TrackId", "ArtistId"), "TrackId").join(
        cat.artists.select("ArtistId", "Followers"), "ArtistId").where(
        F.col("Followers") > 0).select(*cat.tracks.columns).distinct()
    assert_same_bag(rows_of(reports.followed_tracks(cat.tracks, cat.track_artists, cat.artists)),
                    rows_of(followed))
    # Pre-aggregated follower totals equal the plain left-join-and-sum form.
    joined = (
        cat.tracks.join(cat.track_artists.select("TrackId", "ArtistId"), "TrackId", "left")
        .join(cat.artists.select("ArtistId", "Followers"), "ArtistId", "left")
        .groupBy(*reports.REPORT_KEY)
        .agg(F.sum(F.coalesce(F.col("Followers").cast("bigint"), F.lit(0))).alias("Followers"))
    )
    assert_same_bag(rows_of(reports.track_follower_totals(cat.tracks, cat.track_artists, cat.artists)),
                    rows_of(joined))
