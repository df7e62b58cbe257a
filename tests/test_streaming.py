"""Streaming jobs: files landing in several micro-batches and restarts match the batch load."""

import datetime as dt
import os
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window, functions as F

from soundstage.plans import reports
from soundstage.plans.catalog import build_catalog
from soundstage.schemas import ARTIST_FIELDS, TRACK_FIELDS
from soundstage.session import work_path
from soundstage.sources.records import read_artist_rows, read_track_rows
from soundstage.streaming import deliveries, jobs as streams
from tests.compare import assert_same_bag, rows_of
from tests.conftest import data_dir


def _arrow_schema(fields):
    return pa.schema([(f, pa.string()) for f in fields]
                     + [("file_name", pa.string()), ("line_no", pa.int64()), ("landed_at", pa.timestamp("us"))])


def _land(df, folder, name, fields):
    """Write rows as one landed Parquet file (a new file in the landing folder)."""
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pandas(df.toPandas(), schema=_arrow_schema(fields), preserve_index=False)
    pq.write_table(table, os.path.join(folder, name))


def _parts(df, n):
    """Split raw rows into n landings in landed_at order."""
    ranked = df.withColumn("_p", F.ntile(n).over(Window.orderBy("landed_at", "file_name", "line_no")))
    return [ranked.where(F.col("_p") == i + 1).drop("_p") for i in range(n)]


@pytest.fixture(scope="module")
def raw(spark):
    folder = data_dir("sf0.001")
    return read_track_rows(spark, folder), read_artist_rows(spark, folder)


def test_track_ingest_in_batches_with_restarts(spark, raw, tmp_path):
    tracks, artists = raw
    landing = str(tmp_path / "landing")
    out = work_path(spark, "test-stream")
    ck = out + "/_checkpoints/tracks"
    for i, part in enumerate(_parts(tracks, 3)):
        _land(part, landing, f"part-{i}.parquet", TRACK_FIELDS)
        q = streams.start_track_ingest(streams.raw_track_stream(spark, landing), out, ck)
        q.awaitTermination()
    # A restart with nothing new must not write anything twice.
    streams.start_track_ingest(streams.raw_track_stream(spark, landing), out, ck).awaitTermination()
    cat = build_catalog(tracks, artists)
    assert_same_bag(rows_of(streams.read_output(spark, out, "Tracks")), rows_of(cat.tracks))
    got_credits = streams.read_output(spark, out, "TrackArtists")
    assert got_credits.select("TrackArtistRelId").distinct().count() == got_credits.count()
    assert_same_bag(rows_of(got_credits.select("TrackId", "ArtistId")), rows_of(cat.track_credits))
    rejects = streams.read_output(spark, out, "Rejects")
    expected = cat.rejects.where("entity = 'track'").drop("entity")
    assert_same_bag(rows_of(rejects), rows_of(expected))


def test_late_artists_revise_follower_totals_and_counts(spark, raw, tmp_path):
    tracks, artists = raw
    out = work_path(spark, "test-stream-both")
    t_land, a_land = str(tmp_path / "tracks"), str(tmp_path / "artists")
    # Tracks land first; the artists they credit arrive afterwards in two files.
    _land(tracks, t_land, "t.parquet", TRACK_FIELDS)
    streams.start_track_ingest(streams.raw_track_stream(spark, t_land), out, out + "/_ck/t").awaitTermination()
    for i, part in enumerate(_parts(artists, 2)):
        _land(part, a_land, f"a-{i}.parquet", ARTIST_FIELDS)
        streams.start_artist_ingest(streams.raw_artist_stream(spark, a_land), out, out + "/_ck/a").awaitTermination()
    cat = build_catalog(tracks, artists)
    expected = reports.track_follower_totals(cat.tracks, cat.track_artists, cat.artists)
    assert_same_bag(rows_of(streams.streamed_follower_totals(spark, out)), rows_of(expected))
    assert rows_of(streams.streamed_load_counts(spark, out)) == rows_of(cat.load_counts())


def test_streamed_top_energy_and_daily_counts(spark, raw, tmp_path):
    tracks, artists = raw
    out = work_path(spark, "test-stream-agg")
    t_land, a_land = str(tmp_path / "t"), str(tmp_path / "a")
    t_parts, a_parts = _parts(tracks, 3), _parts(artists, 2)
    for i in range(3):
        _land(t_parts[i], t_land, f"t-{i}.parquet", TRACK_FIELDS)
        if i < 2:
            _land(a_parts[i], a_land, f"a-{i}.parquet", ARTIST_FIELDS)
        streams.start_annual_top_energy(
            streams.raw_track_stream(spark, t_land), out + "/top", out + "/_ck/top"
        ).awaitTermination()
        deliveries.start_landings(
            streams.raw_track_stream(spark, t_land), streams.raw_artist_stream(spark, a_land), out, out + "/_ck/daily", "24 hours"
        ).awaitTermination()
    cat = build_catalog(tracks, artists)
    assert_same_bag(rows_of(spark.read.parquet(out + "/top")), rows_of(reports.annual_top_energy(cat.tracks)))
    landed = deliveries.read_landings(spark, out)
    files = Counter((t, r.file_name) for t, df in (("track_rows", tracks), ("artist_rows", artists)) for r in df.collect())
    days = {}
    for (table, name), records in files.items():
        day = re.search(r"\d{4}-\d\d-\d\d", name)
        count = days.setdefault((table, day and day[0]), [0, 0])
        count[0] += records
        count[1] += 1
    found = {(r.table_name, r.path_date and str(r.path_date)): [r.records, r.files] for r in deliveries.daily_counts(landed).collect()}
    assert found == days
    moments = [(r.landed_at, r.file_name, k) for k, df in enumerate((tracks, artists)) for r in df.collect()]
    for gap in (6, 24):
        found = deliveries.delivery_sessions(landed, f"{gap} hours").collect()
        assert sorted(map(tuple, found)) == sessions_in_order(moments, dt.timedelta(hours=gap))


def sessions_in_order(moments, gap):
    """Sessions from all records in order of landing."""
    sessions = []
    for at, name, kind in sorted(moments):
        if not sessions or at - sessions[-1][1] > gap:
            sessions.append([at, at, set(), 0, 0])
        sessions[-1][1] = at
        sessions[-1][2].add(name)
        sessions[-1][3 + kind] += 1
    return [(start, end, len(names), *counts) for start, end, names, *counts in sessions]


def test_records_of_sessions_that_are_over(spark):
    # Made-up landings: two sessions a week apart; only the first one is over.
    day = dt.datetime(2026, 5, 1, 22)
    earlier = [day, day + dt.timedelta(hours=20), day + dt.timedelta(days=7)]
    hours = [-25, -24, 5, 44, 45, 80, 7 * 24 + 1]
    earlier = spark.createDataFrame([(t,) for t in earlier], "landed_at timestamp_ntz")
    records = spark.createDataFrame([(h, day + dt.timedelta(hours=h)) for h in hours + [5]], "n int, landed_at timestamp_ntz")
    assert sorted(r.n for r in deliveries.late_records(records, earlier).collect()) == [-24, 5, 5, 44]


def test_load_counts_in_the_state_store_any_arrival_order(spark, raw, tmp_path):
    tracks, artists = raw
    out = work_path(spark, "test-stream-state")
    t_land, a_land = str(tmp_path / "t"), str(tmp_path / "a")
    # Artists land before the tracks that credit them, then the rest in turns; restarts between.
    a_parts, t_parts = _parts(artists, 2), _parts(tracks, 2)
    steps = [(a_land, a_parts[0], ARTIST_FIELDS), (t_land, t_parts[0], TRACK_FIELDS),
             (a_land, a_parts[1], ARTIST_FIELDS), (t_land, t_parts[1], TRACK_FIELDS)]
    os.makedirs(t_land, exist_ok=True)
    os.makedirs(a_land, exist_ok=True)
    _land(tracks.limit(0), t_land, "empty-t.parquet", TRACK_FIELDS)
    for i, (folder, part, fields) in enumerate(steps):
        _land(part, folder, f"step-{i}.parquet", fields)
        for q in streams.start_load_counts(streams.raw_track_stream(spark, t_land),
                                           streams.raw_artist_stream(spark, a_land), out, out + "/_ck"):
            q.awaitTermination()
    expected = build_catalog(tracks, artists).load_counts()
    assert rows_of(streams.current_load_counts(spark, out)) == rows_of(expected)
