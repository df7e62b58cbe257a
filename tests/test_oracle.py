"""Each job against its oracle SQL, over the small and the odd data folders."""

import pytest

from soundstage import jobs
from soundstage.plans import catalog_sql as sql
from tests.compare import assert_same_bag, rows_of, sql_rows
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]

CASES = {
    "stage_tracks": (jobs.stage_tracks, sql.STAGED_TRACKS_SQL),
    "stage_artists": (jobs.stage_artists, sql.STAGED_ARTISTS_SQL),
    "distinct_track_artists": (jobs.distinct_track_artists, sql.CREDITED_IDS_SQL),
    "semi_join_artists": (jobs.semi_join_artists, sql.CREDITED_ARTISTS_SQL),
    "validate_rows": (jobs.validate_rows, sql.VALIDATION_SQL),
    "quarantine_rejects": (jobs.quarantine_rejects, sql.REJECTS_SQL),
    "load_counts": (jobs.load_counts, sql.LOAD_COUNTS_SQL),
    "assign_bridge_ids": (jobs.assign_bridge_ids, sql.BRIDGE_IDS_SQL),
    "track_follower_totals": (jobs.track_follower_totals, sql.TRACK_FOLLOWER_TOTALS_SQL),
    "followed_tracks": (jobs.followed_tracks, sql.FOLLOWED_TRACKS_SQL),
    "rank_tracks_by_energy": (jobs.rank_tracks_by_energy, sql.RANK_TRACKS_BY_ENERGY_SQL),
    "annual_top_energy_k": (jobs.annual_top_energy_k, sql.ANNUAL_TOP_ENERGY_K_SQL),
    "left_join_credits": (jobs.left_join_credits, sql.LEFT_JOIN_CREDITS_SQL),
    "inner_join_followed_credits": (jobs.inner_join_followed_credits, sql.INNER_JOIN_FOLLOWED_CREDITS_SQL),
    "coerce_integers": (jobs.coerce_integers, sql.COERCE_INTEGERS_SQL),
    "coerce_floats": (jobs.coerce_floats, sql.COERCE_FLOATS_SQL),
    "band_danceability": (jobs.band_danceability, sql.BAND_DANCEABILITY_SQL),
    "split_artist_lists": (jobs.split_artist_lists, sql.SPLIT_ARTIST_LISTS_SQL),
    "split_release_date": (jobs.split_release_date, sql.SPLIT_RELEASE_DATE_SQL),
    "split_genres_tokens": (jobs.split_genres_tokens, sql.SPLIT_GENRES_TOKENS_SQL),
    "split_genres": (jobs.split_genres, sql.SPLIT_GENRES_SQL),
    "default_artist_metrics": (jobs.default_artist_metrics, sql.DEFAULT_ARTIST_METRICS_SQL),
    "round_audio_features": (jobs.round_audio_features, sql.ROUND_AUDIO_FEATURES_SQL),
    "filter_named_tracks": (jobs.filter_named_tracks, sql.FILTER_NAMED_TRACKS_SQL),
    "filter_min_duration": (jobs.filter_min_duration, sql.FILTER_MIN_DURATION_SQL),
    "project_tracks": (jobs.project_tracks_job, sql.PROJECT_TRACKS_SQL),
    "project_artists": (jobs.project_artists_job, sql.PROJECT_ARTISTS_SQL),
    "bridge_track_artists": (jobs.bridge_track_artists, sql.BRIDGE_TRACK_ARTISTS_SQL),
    "bridge_artist_genres": (jobs.bridge_artist_genres, sql.BRIDGE_ARTIST_GENRES_SQL),
    "credit_list_mismatch": (jobs.credit_list_mismatch, sql.CREDIT_LIST_MISMATCH_SQL),
    "reject_reason_counts": (jobs.reject_reason_counts, sql.REJECT_REASON_COUNTS_SQL),
    "follower_totals_unvalidated": (jobs.follower_totals_unvalidated, sql.FOLLOWER_TOTALS_UNVALIDATED_SQL),
    "orphan_credits": (jobs.orphan_credits, sql.ORPHAN_CREDITS_SQL),
    "artist_credit_counts": (jobs.artist_credit_counts, sql.ARTIST_CREDIT_COUNTS_SQL),
    "duplicate_track_ids": (jobs.duplicate_track_ids, sql.DUPLICATE_TRACK_IDS_SQL),
    "danceability_band_by_year": (jobs.danceability_band_by_year, sql.DANCEABILITY_BAND_BY_YEAR_SQL),
    "genre_track_counts": (jobs.genre_track_counts, sql.GENRE_TRACK_COUNTS_SQL),
    "artist_follower_tiers": (jobs.artist_follower_tiers, sql.ARTIST_FOLLOWER_TIERS_SQL),
    "genre_energy_profile": (jobs.genre_energy_profile, sql.GENRE_ENERGY_PROFILE_SQL),
    "genre_cooccurrence": (jobs.genre_cooccurrence, sql.GENRE_COOCCURRENCE_SQL),
    "artist_collaboration_pairs": (jobs.artist_collaboration_pairs, sql.ARTIST_COLLABORATION_PAIRS_SQL),
    "track_version_history": (jobs.track_version_history, sql.TRACK_VERSION_HISTORY_SQL),
    "artist_coverage": (jobs.artist_coverage, sql.ARTIST_COVERAGE_SQL),
    "late_landed_files": (jobs.late_landed_files, sql.LATE_LANDED_FILES_SQL),
    "profile_raw_columns": (jobs.profile_raw_columns, sql.PROFILE_RAW_COLUMNS_SQL),
    "ingest_catalog": (jobs.ingest_catalog, sql.TABLE_COUNTS_SQL),
    "rejected_file_summary": (jobs.rejected_file_summary, sql.REJECTED_FILE_SUMMARY_SQL),
    "explicit_share_by_year": (jobs.explicit_share_by_year, sql.EXPLICIT_SHARE_BY_YEAR_SQL),
    "stream_ingest_tracks": (jobs.stream_ingest_tracks, sql.STREAM_TRACKS_SQL),
    "stream_quarantine_rejects": (jobs.stream_quarantine_rejects, sql.STREAM_REJECTS_SQL),
    "stream_load_counts": (jobs.stream_load_counts, sql.LOAD_COUNTS_SQL),
    "stream_track_follower_totals": (jobs.stream_track_follower_totals, sql.TRACK_FOLLOWER_TOTALS_SQL),
    "stream_annual_top_energy": (jobs.stream_annual_top_energy, sql.ANNUAL_TOP_ENERGY_SQL),
    "stream_daily_landed_counts": (jobs.stream_daily_landed_counts, sql.DAILY_LANDED_COUNTS_SQL),
    "upsert_tracks_latest": (jobs.upsert_tracks_latest, sql.UPSERT_TRACKS_LATEST_SQL),
    "upsert_artists_latest": (jobs.upsert_artists_latest, sql.UPSERT_ARTISTS_LATEST_SQL),
    "merge_catalog": (jobs.merge_catalog, sql.MERGED_FOLLOWER_TOTALS_SQL),
    "repeated_recordings": (jobs.repeated_recordings, sql.REPEATED_RECORDINGS_SQL),
    "followers_at_landing": (jobs.followers_at_landing, sql.FOLLOWERS_AT_LANDING_SQL),
    "refresh_tables": (jobs.refresh_tables, sql.STORED_TABLE_COUNTS_SQL),
    "publish_views": (jobs.publish_views, sql.VIEW_COUNTS_SQL),
    "artist_collaboration_components": (jobs.artist_collaboration_components, sql.COLLABORATION_COMPONENTS_SQL),
    "approx_top_credited_artists": (jobs.approx_top_credited_artists, sql.TOP_CREDITED_ARTISTS_SQL),
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle_sql(spark, oracle_factory, name, folder):
    job, query = CASES[name]
    actual = rows_of(job(spark, data_dir(folder)))
    expected = sql_rows(oracle_factory(folder), query)
    assert_same_bag(actual, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalog_cube(spark, oracle_factory, folder):
    """All counts are exact but those of distinct ids beyond 1,000, which are estimates."""
    found = {r[:7]: r[7] for r in rows_of(jobs.catalog_cube(spark, data_dir(folder)))}
    expected = {r[:7]: r[7] for r in sql_rows(oracle_factory(folder), sql.CATALOG_CUBE_SQL)}
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - n) <= (0.05 * n if n >= 1000 else 0) for k, n in expected.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_annual_top_energy_in_order(spark, oracle_factory, folder):
    actual = rows_of(jobs.annual_top_energy(spark, data_dir(folder)))
    expected = sql_rows(oracle_factory(folder), sql.ANNUAL_TOP_ENERGY_SQL)
    assert actual == expected
