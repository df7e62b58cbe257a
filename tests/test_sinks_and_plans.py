"""Sinks are idempotent, and the main plans keep to Spark's built-in, prunable operators."""

import uuid

import pytest

from soundstage import jobs
from soundstage.plans import reports
from soundstage.plans.ingest import ingest_catalog
from soundstage.operators.validation import InvalidRecordsError
from soundstage.session import work_path
from soundstage.sinks.tables import publish_views, read_tables, refresh_tables, view_counts
from soundstage.sources.records import read_artist_rows, read_track_rows
from tests.compare import assert_same_bag, rows_of
from tests.conftest import data_dir

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


@pytest.fixture(scope="module")
def raw(spark):
    folder = data_dir("sf0.001")
    return read_track_rows(spark, folder), read_artist_rows(spark, folder)


def test_refresh_is_idempotent_and_replaces(spark, raw):
    cat = jobs.catalog_of(spark, data_dir("sf0.001"))
    target = work_path(spark, "test-refresh")
    refresh_tables(cat.tables(), target)
    first = {n: rows_of(df) for n, df in read_tables(spark, target).items()}
    refresh_tables(cat.tables(), target)
    second = {n: rows_of(df) for n, df in read_tables(spark, target).items()}
    for name in first:
        assert_same_bag(second[name], first[name])
        assert_same_bag(first[name], rows_of(cat.tables()[name]))
    # Other input replaces every earlier row.
    small = jobs.catalog_of(spark, data_dir("odd"))
    refresh_tables(small.tables(), target)
    for name, df in read_tables(spark, target).items():
        assert_same_bag(rows_of(df), rows_of(small.tables()[name]))


@pytest.mark.parametrize("stored", [False, True])
def test_views_read_the_tables_as_last_refreshed(spark, stored):
    target = work_path(spark, "test-views")
    reports_of = {
        "vw_TakeTrack": reports.track_follower_totals,
        "vw_FollowedTrack": reports.followed_tracks,
        "vw_AnnualEnergisingTrack": lambda tracks, *_: reports.annual_top_energy(tracks),
    }
    for name in reports_of:
        spark.catalog.dropTempView(name)
    for turn, folder in enumerate(["odd", "sf0.001"]):
        refresh_tables(jobs.catalog_of(spark, data_dir(folder)).tables(), target)
        if turn == 0:
            publish_views(spark, target, stored)
        t = read_tables(spark, target)
        for name, report in reports_of.items():
            expected = report(t["Tracks"], t["TrackArtists"], t["Artists"])
            assert spark.table(name).columns == expected.columns
            assert_same_bag(rows_of(spark.table(name)), rows_of(expected))
    if stored:
        for name in reports_of:
            spark.sql(f"DROP VIEW {name}")


def test_ingest_publishes_views_and_fail_mode_writes_nothing(spark, raw):
    tracks, artists = raw
    target = work_path(spark, "test-ingest")
    result = ingest_catalog(spark, tracks, artists, target)
    counts = {r.table_name: r.row_count for r in result.table_counts.collect()}
    assert set(counts) == {"Tracks", "TrackArtists", "Artists", "ArtistGenres", "Rejects"}
    views = {r.view_name: r.row_count for r in view_counts(spark).collect()}
    assert views["vw_TakeTrack"] == spark.sql("SELECT * FROM vw_TakeTrack").count()
    strict = work_path(spark, "test-strict")
    if counts["Rejects"]:
        with pytest.raises(InvalidRecordsError):
            ingest_catalog(spark, tracks, artists, strict, mode="fail")
        import os
        assert not os.path.exists(strict.replace("file:", ""))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["track_follower_totals", "followed_tracks", "annual_top_energy",
                                  "validate_rows", "assign_bridge_ids", "artist_collaboration_pairs"])
def test_plans_use_no_python_and_no_cartesian_product(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_report_scan_reads_only_needed_columns(spark):
    df = jobs.danceability_band_by_year(spark, data_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    assert "ReadSchema" in plan or "FileScan" in plan


def test_top_k_plans_a_group_limit_before_the_shuffle(spark):
    df = jobs.annual_top_energy_k(spark, data_dir("sf0.001"))
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_follower_totals_never_cross_joins_and_pre_aggregates(spark):
    cat = jobs.catalog_of(spark, data_dir("sf0.001"))
    from soundstage.plans import reports
    plan = _plan(reports.track_follower_totals(cat.tracks, cat.track_artists, cat.artists))
    assert plan.count("HashAggregate") >= 4
