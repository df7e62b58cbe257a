"""Hand-built track and artist records covering the loader's edge semantics.

All ids, names and values below are made up for the tests.
"""

import csv
import io
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from soundstage import jobs
from soundstage.operators.staging import stage_tracks
from soundstage.plans import reports
from soundstage.plans.catalog import build_catalog
from soundstage.schemas import RAW_ARTISTS_SCHEMA, RAW_TRACKS_SCHEMA, TRACK_FIELDS

TRACK_DEFAULTS = {
    "popularity": "41", "explicit": "0", "artists": "['One', 'Two']", "key": "7",
    "loudness": "-13.25", "mode": "1", "speechiness": "0.045", "acousticness": "0.674",
    "instrumentalness": "1.5e-05", "liveness": "0.151", "valence": "0.127", "tempo": "104.125",
    "time_signature": "4",
}

# id, name, duration_ms, id_artists, release_date, danceability, energy
TRACKS = [
    ("T1", 'Say "hi", now', "60000", "['A1', 'A2']", "1999-07-04", "0.6", "0.9"),
    ("T2", "Too short", "59999", "['A5']", "1999", "0.7", "0.99"),
    ("T3", "", "120000", "['A5']", "1999", "0.7", "0.99"),
    ("T4", " ", "120000", "['A3']", "1999-07", "0.5", "0.9"),
    ("T5", "Twice", "180000.9", "['A1', 'A1']", "2001", "0.601", "0.12345678905"),
    ("T6", "two\nlines", "200000", "[]", "2001-13-45", "", "1.5e-05"),
    ("T7", "Orphan", "200000", "['A9']", "2002", "0.499", "0.3"),
    ("T8", "Dup", "200000", "['A2']", "2003", "0.7", "0.4"),
    ("T8", "Dup", "200000", "['A2']", "2003", "0.7", "0.4"),
]

ARTISTS = [
    ("A1", "100.0", "['dance pop', 'pop']", "One", "80"),
    ("A2", "50", '["children\'s music"]', "Two", ""),
    ("A3", "", "[]", "", "5"),
    ("A5", "999", "['jazz']", "Five", "9"),
]


def track_record(t, **changes):
    rec = dict(TRACK_DEFAULTS)
    rec.update(dict(zip(["id", "name", "duration_ms", "id_artists", "release_date", "danceability", "energy"], t)))
    rec.update(changes)
    return rec


def raw_tracks(spark, rows=None):
    rows = rows or [track_record(t) for t in TRACKS]
    data = []
    for i, rec in enumerate(rows):
        line = 2 + min(i, 7)  # the two T8 rows are copies of one source record
        data.append(tuple(rec[f] for f in TRACK_FIELDS) + ("tracks.csv", line, None))
    return spark.createDataFrame(data, RAW_TRACKS_SCHEMA)


def raw_artists(spark, rows=ARTISTS):
    data = [tuple(r) + ("artists.csv", 2 + i, None) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, RAW_ARTISTS_SCHEMA)


@pytest.fixture(scope="module")
def catalog(spark):
    return build_catalog(raw_tracks(spark), raw_artists(spark))


def test_load_counts(catalog):
    row = catalog.load_counts().collect()[0]
    assert (row.tracks, row.distinct_artist_ids, row.artists) == (7, 5, 3)
    ids = {r.ArtistId for r in catalog.credited_ids.collect()}
    assert ids == {"A1", "A2", "A3", "A9", ""}


def test_danceability_bands(catalog):
    bands = sorted((r.TrackId, r.Danceability) for r in catalog.tracks.collect())
    assert bands == [("T1", "Medium"), ("T4", "Medium"), ("T5", "High"), ("T6", "Low"),
                     ("T7", "Low"), ("T8", "High"), ("T8", "High")]


def test_track_artist_ids_follow_source_order(catalog):
    rows = sorted((r.TrackArtistRelId, r.TrackId, r.ArtistId) for r in catalog.track_artists.collect())
    assert [r[0] for r in rows] == list(range(1, 10))
    assert [(t, a) for _, t, a in rows] == [
        ("T1", "A1"), ("T1", "A2"), ("T4", "A3"), ("T5", "A1"), ("T5", "A1"),
        ("T6", ""), ("T7", "A9"), ("T8", "A2"), ("T8", "A2"),
    ]


def test_genres_list_and_token_modes(spark, catalog):
    listed = sorted((r.ArtistGenreRelId, r.ArtistId, r.GenreName) for r in catalog.artist_genres.collect())
    assert listed == [(1, "A1", "dance pop"), (2, "A1", "pop"), (3, "A2", "children's music")]
    tokens = build_catalog(raw_tracks(spark), raw_artists(spark), genre_mode="tokens").artist_genres
    got = sorted((r.ArtistGenreRelId, r.ArtistId, r.GenreName) for r in tokens.collect())
    assert got == [(1, "A1", "'dance"), (2, "A1", "pop',"), (3, "A1", "'pop'"),
                   (4, "A2", '"children\'s'), (5, "A2", 'music"'), (6, "A3", "")]


def test_artist_defaults(catalog):
    got = sorted(tuple(r) for r in catalog.artists.collect())
    assert got == [("A1", "One", 100, 80), ("A2", "Two", 50, 0), ("A3", "", 0, 5)]


def test_follower_totals_multiply_repeats(catalog):
    totals = reports.track_follower_totals(catalog.tracks, catalog.track_artists, catalog.artists)
    got = sorted((r.TrackId, r.Followers) for r in totals.collect())
    assert got == [("T1", 150), ("T4", 0), ("T5", 200), ("T6", 0), ("T7", 0), ("T8", 200)]


def test_followed_tracks_distinct(catalog):
    got = sorted(r.TrackId for r in reports.followed_tracks(
        catalog.tracks, catalog.track_artists, catalog.artists).collect())
    assert got == ["T1", "T5", "T8"]


def test_annual_top_energy_order_and_ties(catalog):
    got = [tuple(r) for r in reports.annual_top_energy(catalog.tracks).collect()]
    assert got == [
        ("Dup", 2003, Decimal("0.4")), ("Orphan", 2002, Decimal("0.3")),
        ("Twice", 2001, Decimal("0.1234567891")), ('Say "hi", now', 1999, Decimal("0.9")),
    ]


def test_rank_and_top_k_agree(catalog):
    top1 = reports.annual_top_energy_k(catalog.tracks, 1)
    got = sorted((r.ReleaseYear, r.TrackName) for r in top1.collect())
    assert got == [(1999, 'Say "hi", now'), (2001, "Twice"), (2002, "Orphan"), (2003, "Dup")]
    ranked = reports.rank_tracks_by_energy(catalog.tracks).where("ReleaseYear = 2003")
    assert sorted(r.PosId for r in ranked.collect()) == [1, 2]


INVALID = [
    ({"duration_ms": ""}, ["duration_ms"]),
    ({"release_date": ""}, ["release_date"]),
    ({"release_date": "1999-"}, ["release_date"]),
    ({"energy": ""}, ["energy"]),
    ({"tempo": "100000000"}, ["tempo"]),
    ({"id": "T" * 23}, ["id"]),
    ({"name": "n" * 2001}, ["name"]),
    ({"id": "T" * 22 + "  "}, []),
    ({"popularity": "2147483648"}, ["popularity"]),
    ({"id_artists": "['" + "A" * 23 + "']"}, ["id_artists"]),
    ({"energy": "Infinity", "key": "x"}, ["energy", "key"]),
]


@pytest.mark.parametrize("changes,reasons", INVALID)
def test_track_rules(spark, changes, reasons):
    rec = track_record(TRACKS[0], **changes)
    cat = build_catalog(raw_tracks(spark, [rec]), raw_artists(spark))
    rows = cat.validation.where("entity = 'track'").collect()
    assert len(rows) == 1 and list(rows[0].reasons) == reasons
    assert rows[0].valid == (not reasons)
    if reasons:
        assert cat.track_artists.count() == 0 and cat.tracks.count() == 0
        rejected = cat.rejects.collect()
        assert rejected[0].record.split("\t") == [rec[f] for f in TRACK_FIELDS]


@pytest.mark.parametrize("artist,reasons", [
    (("A1", "2147483648", "[]", "One", "1"), ["followers"]),
    (("A1", "1", "['a'", "One", "1"), ["genres"]),
    (("A1", "1", "['" + "g" * 256 + "']", "One", "1"), ["genres"]),
    (("A1", "1", "[]", "n" * 501, "1"), ["name"]),
])
def test_artist_rules(spark, artist, reasons):
    cat = build_catalog(raw_tracks(spark), raw_artists(spark, [artist]))
    rows = cat.validation.where("entity = 'artist'").collect()
    assert [list(r.reasons) for r in rows] == [reasons]
    assert cat.artists.count() == 0


def test_unvalidated_parse_values(spark):
    rec = track_record(TRACKS[0], popularity=" 12.9x", explicit="-0", key="0x1A",
                       danceability="n/a", release_date="2001-13-45-9")
    staged = stage_tracks(raw_tracks(spark, [rec])).collect()[0]
    assert (staged.popularity, staged.explicit, staged.key) == (12, 0, 0)
    assert staged.danceability == "Low"
    assert (staged.release_year, staged.release_month, staged.release_day) == (2001, 13, 45)
    assert list(staged.id_artists) == ["A1", " A2"]


def _write_csv(path, header, rows, line_end="\n"):
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator=line_end)
    w.writerow(header)
    for r in rows:
        w.writerow(r)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(buf.getvalue())
    return buf.getvalue()


def _expected_records(text):
    """Records of a CSV text with the 1-based line each starts on (Python's csv module)."""
    reader = csv.reader(io.StringIO(text, newline=""))
    out, line = [], 1
    for rec in reader:
        out.append((line, rec))
        line = reader.line_num + 1
    return out


def test_duplicate_track_ids_plan_does_not_parse_records(spark, tmp_path):
    """Rows are grouped by all columns of written tracks, so that planning stays quick for inputs of many files."""
    # Made-up records: ids 0 to 9 come three times, of which two are exact copies.
    fields = {
        "name": "Song", "popularity": "17", "duration_ms": "266242", "explicit": "0", "artists": "['A']", "id_artists": "['a1']",
        "release_date": "2018-04-26", "danceability": "0.476", "key": "1", "mode": "1", "time_signature": "4",
        **dict.fromkeys(["energy", "loudness", "speechiness", "acousticness", "instrumentalness", "liveness", "valence"], "0.5"),
    }
    n = F.col("id")
    spark.range(0, 50, 1, 16).select(
        F.when(n < 30, n % 10).otherwise(n).cast("string").alias("id"), *[F.lit(v).alias(c) for c, v in fields.items()],
        F.when(n < 20, "100.5").otherwise("99.5").alias("tempo"), F.lit("tracks.csv").alias("file_name"),
        (n + 2).cast("int").alias("line_no"), F.lit("2026-01-20 12:00:00").cast("timestamp_ntz").alias("landed_at"),
    ).write.parquet(str(tmp_path / "track_rows.parquet"))
    found = jobs.duplicate_track_ids(spark, str(tmp_path))
    assert "regexp" not in found._jdf.queryExecution().analyzed().toString().lower()
    assert sorted(map(tuple, found.collect())) == [(str(i), 3, 2) for i in range(10)]
