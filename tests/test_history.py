"""Dated history, lead tracks and withdrawn deliveries, each held against the catalogue built anew."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from soundstage.plans import history, merged_catalog
from soundstage.plans.merged_catalog import changed_rows, merge_batch, track_records, withdraw_files
from soundstage.session import work_path
from soundstage.sinks.versions import VersionedTables
from soundstage.sources.records import read_artist_rows, read_track_rows
from tests.conftest import data_dir
from tests.test_catalogue_versions import contents


@pytest.fixture(scope="module", params=["odd"])
def raw(spark, request):
    folder = data_dir(request.param)
    return read_track_rows(spark, folder), read_artist_rows(spark, folder)


def test_a_merge_writes_versions_once(spark, raw, monkeypatch):
    dealt = []
    repartition = type(raw[0]).repartition
    monkeypatch.setattr(type(raw[0]), "repartition", lambda df, *to: dealt.append(to) or repartition(df, *to))
    root = work_path(spark, "history")
    history.merge_history(spark, root, *raw, parts=3)
    assert len(dealt) == 2  # once for tracks and once for artists
    assert not {"_begins", "_until"} & set(VersionedTables(spark, root).read("TrackVersions").columns)


def leads_by_trying_every_moment(versions):
    """(artist, from, to, track, popularity) from the whole catalogue at each moment of landing."""
    found, current, open_leads = [], {}, {}
    for moment in sorted({v.landed_at for v in versions}):
        for v in versions:
            if v.landed_at == moment:
                current[v.TrackId] = v
        leads = {}
        for v in current.values():
            for artist in set(v.credits) - {""} if v._valid else ():
                popularity = v._values.Popularity
                rank = (popularity is None, -(popularity or 0), v.TrackId, popularity)
                leads[artist] = min(leads.get(artist, rank), rank)
        for artist in leads.keys() | open_leads.keys():
            lead = leads[artist][2:] if artist in leads else None
            since, before = open_leads.get(artist, (None, None))
            if lead != before:
                if before:
                    found.append((artist, since, moment, *before))
                open_leads[artist] = (moment, lead)
    return found + [(a, since, None, *lead) for a, (since, lead) in open_leads.items() if lead]


def test_lead_tracks(spark, raw):
    tracks = raw[0]
    wanted = leads_by_trying_every_moment(track_records(tracks, ["id", "landed_at"]).collect())
    found = [tuple(r) for r in history.artist_lead_tracks(tracks).collect()]
    assert len(wanted) > 100 and sorted(found, key=repr) == sorted(wanted, key=repr)
    assert history.artist_lead_tracks(tracks.limit(0)).collect() == []


def test_moments_that_change_no_lead_are_left_out(spark):
    # Made-up credits: 50 tracks, each less popular than the one before; one credit ends at moment 30.
    spans = spark.range(1, 51).selectExpr(
        "'x' AS ArtistId", "id AS a", "if(id = 29, 30L, null) AS b", "struct(false AS unknown, id AS below, string(id) AS TrackId) AS track"
    )
    points = history._turning_points(spans, spans.where("b IS NOT NULL")).orderBy("moment").collect()
    assert [(p.moment, p.track.below, p.open) for p in points] == [(1, 1, 0), (29, 1, 1), (30, 1, 0)]


def test_withdrawn_files_leave_no_trace(spark, raw):
    tracks, artists = raw
    names = [r[0] for r in tracks.select("file_name").unionAll(artists.select("file_name")).distinct().orderBy("file_name").collect()]
    gone = names[::3]
    root, fresh = work_path(spark, "withdrawn"), work_path(spark, "never-landed")
    before = merge_batch(spark, root, tracks, artists, parts=3)
    for some in (gone[1:], [*gone[:2], "no such file"]):
        files = spark.createDataFrame([(f,) for f in some], "file_name string")
        after = withdraw_files(spark, root, tracks, artists, files, parts=3)
    merge_batch(spark, fresh, *(r.where(~F.col("file_name").isin(gone)) for r in raw), parts=3)
    wanted = contents(spark, fresh)
    assert contents(spark, root) == wanted
    store, changes = VersionedTables(spark, root), set()
    for entity, name, key in (("track", "Tracks", "TrackId"), ("artist", "Artists", "ArtistId")):
        was, now = ({r[key]: r for r in store.read(name, version=v).collect()} for v in (before, after))
        changes |= {(entity, i, "removed" if i not in now else "restored" if i not in was else "reverted")
                    for i in was.keys() | now.keys() if was.get(i) != now.get(i)}
    found = [tuple(r) for r in changed_rows(spark, root, before, after).collect()]
    assert changes and len(found) == len(changes) and set(found) == changes


def test_withdrawing_joins_no_records_by_id(spark, raw, monkeypatch):
    tracks, artists = raw
    root, joined = work_path(spark, "withdrawn"), []
    merge_batch(spark, root, tracks, artists, parts=3)
    join = type(tracks).join
    monkeypatch.setattr(type(tracks), "join", lambda df, other, on=None, how=None: joined.append(on) or join(df, other, on, how))
    merged_catalog.withdraw_files(spark, root, tracks, artists, tracks.select("file_name").limit(1), parts=3)
    assert set(joined) == {"file_name"}
