"""Loading local CSV files by plain paths. The records are made up for the test."""

import pytest

from soundstage.operators.validation import InvalidRecordsError
from soundstage.plans.ingest import ingest_catalog_files
from soundstage.schemas import ARTIST_FIELDS, TRACK_FIELDS
from soundstage.session import work_path

TRACK = {"popularity": 5, "duration_ms": 200000, "explicit": 0, "release_date": "1999", "key": 1, "mode": 1, "time_signature": 4,
         "id_artists": "\"['a1', 'a2']\"", "artists": "\"['A', 'B']\""}


def csv_text(fields, rows):
    return "\n".join([",".join(fields), *(",".join(str(r.get(f, "0.5")) for f in fields) for r in rows)]) + "\n"


@pytest.fixture()
def files(tmp_path):
    tracks, artists = tmp_path / "_tracks one+1.csv", tmp_path / "artists.csv"
    tracks.write_text(csv_text(TRACK_FIELDS, [TRACK | {"id": f"t{i}", "name": f"Song {i}"} for i in range(3)]))
    artists.write_text(csv_text(ARTIST_FIELDS, [
        {"id": i, "followers": "7.0", "genres": "\"['pop', 'folk']\"", "name": "N", "popularity": 1} for i in ("a1", "a9")
    ]))
    return str(tracks), str(artists)


def test_two_paths_are_enough(spark, files):
    result = ingest_catalog_files(spark, *files, work_path(spark, "from-paths"))
    assert {r.table_name: r.row_count for r in result.table_counts.collect()} == {
        "Tracks": 3, "TrackArtists": 6, "Artists": 1, "ArtistGenres": 2, "Rejects": 0
    }
    assert result.load_counts == {"tracks": 3, "distinct_artist_ids": 2, "artists": 1}


def test_a_malformed_file_stops_the_load(spark, files, tmp_path):
    (tmp_path / "bad.csv").write_text("id,name\n1,2\n")
    with pytest.raises(InvalidRecordsError, match="bad.csv"):
        ingest_catalog_files(spark, [files[0], str(tmp_path / "bad.csv")], files[1], work_path(spark, "from-bad-paths"))
