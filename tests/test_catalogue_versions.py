"""Merged, versioned and reloaded catalogues, as-of joins and similar tracks. Rows in this file are made up for the test."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from soundstage.operators.asof import asof_join
from soundstage.plans.changes import changed_totals, follower_total_changes
from soundstage.plans.merged_catalog import merge_batch
from soundstage.plans.recordings import repeated_recordings
from soundstage.plans.reports import track_follower_totals
from soundstage.schemas import TABLE_NAMES
from soundstage.session import work_path
from soundstage.sinks.versions import VersionedTables, version_counts
from soundstage.sources.records import read_artist_rows, read_track_rows
from tests.compare import assert_same_bag, rows_of
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def raw(spark):
    folder = data_dir("sf0.001")
    return read_track_rows(spark, folder), read_artist_rows(spark, folder)


def stored(spark, root, name):
    return VersionedTables(spark, root).read(name)


def contents(spark, root):
    """All four tables without their relation ids, which must be unique."""
    tables = {n: stored(spark, root, n) for n in TABLE_NAMES}
    for name, rel_id in (("TrackArtists", "TrackArtistRelId"), ("ArtistGenres", "ArtistGenreRelId")):
        assert tables[name].count() == tables[name].select(rel_id).distinct().count()
        tables[name] = tables[name].drop(rel_id)
    return {n: sorted(rows_of(t), key=repr) for n, t in tables.items()}


def test_batches_in_any_order_build_one_catalogue(spark, raw):
    tracks, artists = raw
    roots = [work_path(spark, f"merged-{i}") for i in range(2)]
    merge_batch(spark, roots[0], tracks, artists, parts=3)
    halves = [(t, a) for t, a in zip(tracks.randomSplit([1.0, 1.0], seed=2), artists.randomSplit([1.0, 2.0], seed=2))]
    for t, a in [halves[1], halves[0], halves[1]]:
        merge_batch(spark, roots[1], t, a, parts=3)
    assert contents(spark, roots[1]) == contents(spark, roots[0])


def test_a_small_batch_leaves_other_parts_unwritten(spark, raw):
    tracks, artists = raw
    root = work_path(spark, "merged-small")
    merge_batch(spark, root, tracks, artists, parts=16)
    store = VersionedTables(spark, root)
    before = store.tables()
    one = tracks.where(F.col("id") == tracks.orderBy("id").first().id)
    later = one.withColumn("landed_at", F.lit(dt.datetime(2027, 1, 1)).cast("timestamp_ntz")).withColumn("name", F.lit("renamed"))
    merge_batch(spark, root, later.limit(1), artists.limit(0), parts=16)
    after = store.tables()
    changed = {n: sum(before[n]["parts"].get(p) != f for p, f in t["parts"].items()) for n, t in after.items()}
    assert changed["Tracks"] == changed["TrackArtists"] == 1 and changed["Artists"] == changed["ArtistGenres"] == 0
    assert stored(spark, root, "Tracks").where("TrackName = 'renamed'").count() == 1


def test_readers_see_whole_versions(spark):
    store = VersionedTables(spark, work_path(spark, "versions"))
    assert store.versions() == [] and store.read("a") is None
    store.publish({"a": spark.range(3), "b": spark.range(1)})
    reader = store.read("a")
    broken = spark.range(5).select(F.raise_error(F.lit("stopped")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.publish({"a": spark.range(9), "b": broken})
    assert store.versions() == [1] and store.read("a").count() == 3
    store.publish({"a": spark.range(9), "b": spark.range(0)})
    assert reader.count() == 3 and store.read("a", version=1).count() == 3
    assert sorted(map(tuple, version_counts(store, ["a", "b"]).collect())) == [
        (1, "a", 3, False), (1, "b", 1, False), (2, "a", 9, True), (2, "b", 0, True)
    ]


def test_changed_totals_by_cutoff(spark, raw):
    tracks, artists = raw
    totals = "TrackId string, TrackName string, Popularity int, Energy int, Danceability string, Followers bigint"
    old = spark.createDataFrame([("a", "x", 1, None, "Low", 0), ("b", "x", 1, 2, "Low", 5), ("c", "C", 1, 2, "Low", 5)], totals)
    new = spark.createDataFrame([("a", "x", 1, None, "Low", 0), ("b", "x", 1, 2, "Low", 6), ("c", "c", 1, 2, "Low", 5)], totals)
    found = {(r.TrackId, r.TrackName, r.followers_before, r.followers_after) for r in changed_totals(old, new).collect()}
    assert found == {("b", "x", 5, 6), ("c", "C", 5, None), ("c", "c", None, 5)}

    last = tracks.agg(F.max("landed_at")).first()[0] + dt.timedelta(days=400)
    late = follower_total_changes(spark, tracks, artists, work_path(spark, "late"), last)
    assert late.count() == 0
    early = follower_total_changes(spark, tracks, artists, work_path(spark, "early"), dt.datetime(2000, 1, 1)).collect()
    assert early and all(r.followers_before is None and r.followers_after is not None for r in early)


def test_asof_join_with_a_hot_key(spark):
    rng = random.Random(4)
    day = dt.datetime(2026, 1, 1)
    events = [(i, "hot" if i % 3 else rng.choice(["a", "b", None]), day + dt.timedelta(hours=rng.randrange(40))) for i in range(900)]
    values = [(rng.choice(["hot", "a", "c"]), day + dt.timedelta(hours=rng.randrange(40)), n, rng.choice([None, n])) for n in range(60)]
    found = asof_join(
        spark.createDataFrame(events, "i int, k string, t timestamp_ntz").repartition(7),
        spark.createDataFrame(values, "k string, t timestamp_ntz, n int, v int"), "k", "t", ["n"], "v",
    )
    expected = {}
    for i, k, t in events:
        known = [(u, n, v) for key, u, n, v in values if key == k and u <= t]
        expected[i] = max(known, key=lambda x: x[:2])[2] if known else None
    assert {r.i: r.v for r in found.collect()} == expected


def test_repeated_recordings_ignore_case_spacing_and_order(spark):
    tracks = spark.createDataFrame([
        ("t1", "Über  Allem "), ("t2", " über allem"), ("t3", "ÜBER\tALLEM"), ("t4", "uber allem"), ("t5", "über allem (Demo)"),
        ("t6", " "), ("t7", " "), ("t8", "ΟΔΟΣ"), ("t9", "οδος"), ("u1", "Same"), ("u2", "same"),
    ], "TrackId string, TrackName string")
    credits = [("t1", "a"), ("t1", "b"), ("t2", "b"), ("t2", "a"), ("t2", "a"), ("t3", "a"), ("t4", "a"), ("t5", "a"),
               ("t6", "a"), ("t7", "a"), ("t8", "g"), ("t9", "g"), ("t9", ""), ("u1", ""), ("u2", "")]
    found = repeated_recordings(tracks, spark.createDataFrame(credits, "TrackId string, ArtistId string"))
    assert sorted(map(tuple, found.collect())) == [("t1", "t1", 2), ("t2", "t1", 2), ("t8", "t8", 2), ("t9", "t8", 2)]


def k_means(points, k, rng):
    """Plain k-means from random tracks until nothing changes; the sum of squared distances."""
    centres = points[rng.choice(len(points), k, replace=False)]
    while True:
        group = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        new = np.array([points[group == g].mean(axis=0) if (group == g).any() else centres[g] for g in range(k)])
        if np.array_equal(new, centres):
            return ((points - centres[group]) ** 2).sum()
        centres = new
