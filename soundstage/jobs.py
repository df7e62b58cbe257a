"""Named jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

A data folder holds the landed record tables ``track_rows``, ``artist_rows``
and ``csv_files`` as Parquet. Every job reads whole tables. Jobs over the
catalogue tables first write the checked tracks and credited artists once
below the session's shared checkpoint folder (a lineage cut: every output
reads them instead of re-parsing), and jobs whose purpose is to write
(loads, sinks, merges and streams) write there too and return a DataFrame
read back from what they wrote. Everything else is a lazy DataFrame.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from soundstage.operators import credits, staging, validation
from soundstage.operators.projection import project_artists, project_tracks
from soundstage.plans import analytics, approx, changes, graph, history, merge, merged_catalog, model, recordings, reports, similar
from soundstage.plans import sound_groups as groups
from soundstage.plans.catalog import build_catalog, load_counts as counts_of_load
from soundstage.plans.ingest import ingest_catalog as run_ingest
from soundstage.session import materialize, spread, work_path
from soundstage.sinks.tables import TABLE_NAMES, publish_views as publish
from soundstage.sinks.tables import refresh_tables as write_tables, table_counts, view_counts
from soundstage.sinks.versions import VersionedTables, version_counts
from soundstage.sources.records import read_artist_rows, read_csv_files, read_track_rows, table_path
from soundstage.streaming import deliveries, jobs as streams


def _raw_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_track_rows(spark, data_dir))


def _raw_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_artist_rows(spark, data_dir))


def catalog_of(spark: SparkSession, data_dir: str):
    """The load's tables, with the parsed tracks and credited artists written once."""
    return build_catalog(_raw_tracks(spark, data_dir), _raw_artists(spark, data_dir), cut=materialize)


def stored_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Tracks table of a load, lazily and in one scan (no artist side is needed for it)."""
    return project_tracks(staging.stage_tracks_checked(_raw_tracks(spark, data_dir)).where("size(reasons) = 0"))


# --- staging and single-field operators -------------------------------------

def stage_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned and filtered track records."""
    return staging.stage_tracks(_raw_tracks(spark, data_dir))


def stage_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed and cleaned artist records, before filtering by credited tracks."""
    return staging.stage_artists(_raw_artists(spark, data_dir))


def coerce_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading integers of the integer fields of raw tracks and artists."""
    return staging.coerce_integers(_raw_tracks(spark, data_dir), _raw_artists(spark, data_dir))


def coerce_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading decimal numbers of the eight audio measures of raw tracks."""
    return staging.coerce_floats(_raw_tracks(spark, data_dir))


def band_danceability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Danceability band of every raw track."""
    return staging.band_danceability(_raw_tracks(spark, data_dir))


def split_artist_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist-name and artist-id lists of raw tracks, split as the loader splits them."""
    return staging.split_artist_lists(_raw_tracks(spark, data_dir))


def split_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year, month and day of raw tracks."""
    return staging.split_release_date(_raw_tracks(spark, data_dir))


def split_genres_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loader's literal space-split genre tokens of raw artists."""
    return staging.split_genres_tokens(_raw_artists(spark, data_dir))


def split_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole genre names of raw artists."""
    return staging.split_genres(_raw_artists(spark, data_dir))


def default_artist_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist followers and popularity, 0 where unparseable."""
    return staging.default_artist_metrics(_raw_artists(spark, data_dir))


def round_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audio measures of raw tracks as decimal(18,10)."""
    return staging.round_audio_features(_raw_tracks(spark, data_dir))


def filter_named_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tracks with a non-empty name."""
    return staging.filter_named_tracks(_raw_tracks(spark, data_dir))


def filter_min_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tracks at least one minute long (or of unparseable duration)."""
    return staging.filter_min_duration(_raw_tracks(spark, data_dir))


def project_tracks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged tracks in the twenty typed columns of the track table (no validation)."""
    return project_tracks(stage_tracks(spark, data_dir))


def project_artists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited artists in the four typed columns of the artist table (no validation)."""
    return project_artists(semi_join_artists(spark, data_dir))


def credit_list_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged tracks whose name and id lists differ in length."""
    return staging.credit_list_mismatch(stage_tracks(spark, data_dir))


# --- credits, numbering and validation ---------------------------------------

def distinct_track_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed artist ids credited by staged tracks."""
    return credits.distinct_track_artists(stage_tracks(spark, data_dir))


def bridge_track_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track-artist credit rows of all staged tracks."""
    return credits.bridge_track_artists(stage_tracks(spark, data_dir))


def semi_join_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged artists credited by at least one staged track."""
    return credits.semi_join_artists(
        stage_artists(spark, data_dir), distinct_track_artists(spark, data_dir)
    )


def bridge_artist_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist-genre rows of credited artists."""
    return credits.bridge_artist_genres(semi_join_artists(spark, data_dir))


def assign_bridge_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both bridge tables of a load with their dense source-order relation ids."""
    cat = catalog_of(spark, data_dir)
    ta = cat.track_artists.selectExpr(
        "'TrackArtists' AS bridge", "TrackArtistRelId AS RelId", "TrackId AS ParentId", "ArtistId AS Value"
    )
    ag = cat.artist_genres.selectExpr(
        "'ArtistGenres' AS bridge", "ArtistGenreRelId AS RelId", "ArtistId AS ParentId", "GenreName AS Value"
    )
    return ta.unionByName(ag)


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation outcome of every staged track and credited artist."""
    return catalog_of(spark, data_dir).validation


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records failing validation, with reasons and raw text."""
    return catalog_of(spark, data_dir).rejects


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid records per entity and broken rule."""
    return validation.reject_reason_counts(catalog_of(spark, data_dir).validation)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loader's three counts, from the few columns that decide them."""
    staged = stage_tracks(spark, data_dir)
    credited = credits.distinct_track_artists(staged)
    return counts_of_load(staged, credited, credits.semi_join_artists(stage_artists(spark, data_dir), credited))


# --- reports -----------------------------------------------------------------

def track_follower_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored track with its artists' summed followers."""
    cat = catalog_of(spark, data_dir)
    return reports.track_follower_totals(cat.tracks, cat.track_credits, cat.artists)


def followed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored tracks with at least one followed artist."""
    cat = catalog_of(spark, data_dir)
    return reports.followed_tracks(cat.tracks, cat.track_credits, cat.artists)


def annual_top_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most energetic stored track of each release year, newest first."""
    return reports.annual_top_energy(stored_tracks(spark, data_dir))


def annual_top_energy_k(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most energetic stored tracks of each release year."""
    return reports.annual_top_energy_k(stored_tracks(spark, data_dir), k)


def rank_tracks_by_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tracks numbered by energy within their release year."""
    return reports.rank_tracks_by_energy(stored_tracks(spark, data_dir))


def left_join_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tracks left-joined to credits and artists."""
    cat = catalog_of(spark, data_dir)
    return reports.left_join_credits(cat.tracks, cat.track_credits, cat.artists)


def inner_join_followed_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored credits whose artist has followers."""
    cat = catalog_of(spark, data_dir)
    return reports.inner_join_followed_credits(cat.tracks, cat.track_credits, cat.artists)


def follower_totals_unvalidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follower totals straight from all staged records, without validation."""
    staged = stage_tracks(spark, data_dir)
    bridge = credits.bridge_track_artists(staged)
    artists = project_artists(
        credits.semi_join_artists(stage_artists(spark, data_dir), credits.distinct_track_artists(staged))
    )
    return reports.track_follower_totals(project_tracks(staged), bridge, artists)


def danceability_band_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tracks per release year and danceability band."""
    return reports.danceability_band_by_year(stored_tracks(spark, data_dir))


# --- analytics -----------------------------------------------------------------

def orphan_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited ids with no stored artist."""
    cat = catalog_of(spark, data_dir)
    return analytics.orphan_credits(cat.track_credits, cat.artists)


def artist_credit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits and distinct tracks per credited id."""
    cat = catalog_of(spark, data_dir)
    return analytics.artist_credit_counts(cat.track_credits, cat.artists)


def duplicate_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored TrackIds present in more than one row."""
    # Written first: planning a grouping by all columns together with their parsing takes minutes and much memory.
    return analytics.duplicate_track_ids(materialize(stored_tracks(spark, data_dir), "stored-tracks"))


def track_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of raw track ids delivered more than once."""
    return analytics.track_version_history(_raw_tracks(spark, data_dir))


def genre_track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists and tracks per stored genre."""
    cat = catalog_of(spark, data_dir)
    return analytics.genre_track_counts(cat.artist_genres, cat.track_credits)


def artist_follower_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored artists and covered tracks per follower tier."""
    cat = catalog_of(spark, data_dir)
    return analytics.artist_follower_tiers(cat.tracks, cat.track_credits, cat.artists)


def genre_energy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and quartile energy of the tracks of each stored genre."""
    cat = catalog_of(spark, data_dir)
    return analytics.genre_energy_profile(cat.tracks, cat.track_credits, cat.artist_genres)


def catalog_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tracks by release year, danceability band and genre, with all subtotals."""
    cat = catalog_of(spark, data_dir)
    return analytics.catalog_cube(cat.tracks, cat.track_credits, cat.artist_genres)


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emptiness, unparseable values and distinct values of every raw column."""
    return analytics.profile_raw_columns(_raw_tracks(spark, data_dir), _raw_artists(spark, data_dir))


def artist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited and uncredited raw artists, and credited ids without a record."""
    return analytics.artist_coverage(_raw_artists(spark, data_dir), distinct_track_artists(spark, data_dir))


def rejected_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per landed file, entity and broken rule."""
    return analytics.rejected_file_summary(catalog_of(spark, data_dir).rejects)


def explicit_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit tracks and their share per release year."""
    return analytics.explicit_share_by_year(stored_tracks(spark, data_dir))


def late_landed_files(spark: SparkSession, data_dir: str, max_days: int = 1) -> DataFrame:
    """Landed files that arrived days after the date in their path."""
    files = (
        _raw_tracks(spark, data_dir).select("file_name", "landed_at")
        .unionByName(_raw_artists(spark, data_dir).select("file_name", "landed_at"))
        .unionByName(read_csv_files(spark, data_dir).select("file_name", "landed_at"))
    )
    return analytics.late_landed_files(files, max_days)


# --- loads and sinks -----------------------------------------------------------

def ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole load in quarantine mode into a fresh folder below the shared folder.

    Returns one row per written table (Tracks, TrackArtists, Artists,
    ArtistGenres, Rejects) with its row count read back from storage.
    """
    result = run_ingest(
        spark, read_track_rows(spark, data_dir), read_artist_rows(spark, data_dir),
        work_path(spark, "catalog"), mode="quarantine",
    )
    return result.table_counts


def refresh_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four catalogue tables to a fresh target and read their counts back."""
    target = work_path(spark, "tables")
    write_tables(catalog_of(spark, data_dir).tables(), target)
    return table_counts(spark, target, TABLE_NAMES)


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue, publish the three report views and count their rows."""
    target = work_path(spark, "views")
    write_tables(catalog_of(spark, data_dir).tables(), target)
    publish(spark, target)
    return view_counts(spark)


# --- merges into current tables -------------------------------------------------

def upsert_tracks_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landed track records into a new current-track table."""
    return merge.upsert(spark, None, read_track_rows(spark, data_dir), "tracks", work_path(spark, "current-tracks"))


def upsert_artists_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landed artist records into a new current-artist table."""
    return merge.upsert(spark, None, read_artist_rows(spark, data_dir), "artists", work_path(spark, "current-artists"))


# Deliveries up to here form the first of two loads, where a job shows what the later ones change.
CUTOFF = datetime.datetime(2026, 7, 1)


def _merged_catalog(spark: SparkSession, data_dir: str, cutoff: datetime.datetime = CUTOFF) -> dict:
    """The catalogue tables after merging what landed before ``cutoff`` and then the rest."""
    root = work_path(spark, "merged-catalog")
    early = F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz")
    tracks, artists = _raw_tracks(spark, data_dir), _raw_artists(spark, data_dir)
    for batch in (early, ~early):
        merged_catalog.merge_batch(spark, root, tracks.where(batch), artists.where(batch))
    store = VersionedTables(spark, root)
    current = store.tables()
    return {name: store.read(name, tables=current) for name in TABLE_NAMES}


def merge_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed records into the catalogue in two batches; follower totals of the result."""
    tables = _merged_catalog(spark, data_dir)
    return reports.track_follower_totals(tables["Tracks"], tables["TrackArtists"], tables["Artists"])


def withdraw_deliveries(spark: SparkSession, data_dir: str, file_names: list[str] | None = None) -> DataFrame:
    """Take files back out of the merged catalogue, by default all with records of April 2026; the rows that changed."""
    tracks, artists = _raw_tracks(spark, data_dir), _raw_artists(spark, data_dir)
    root = work_path(spark, "withdrawn")
    before = merged_catalog.merge_batch(spark, root, tracks, artists)
    if file_names is None:
        month = F.expr("landed_at >= TIMESTAMP_NTZ'2026-04-01' AND landed_at < TIMESTAMP_NTZ'2026-05-01'")
        files = tracks.where(month).select("file_name").unionAll(artists.where(month).select("file_name")).distinct()
    else:
        files = spark.createDataFrame([(f,) for f in file_names], "file_name string")
    after = merged_catalog.withdraw_files(spark, root, tracks, artists, files)
    return merged_catalog.changed_rows(spark, root, before, after)


def catalog_history(spark: SparkSession, data_dir: str, cutoff: datetime.datetime = CUTOFF) -> DataFrame:
    """Every track's rows with the periods in which they stood, from a history written in two batches."""
    tracks, artists, root = _raw_tracks(spark, data_dir), _raw_artists(spark, data_dir), work_path(spark, "history")
    early = F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz")
    for batch in (early, ~early):
        history.merge_history(spark, root, tracks.where(batch), artists.where(batch))
    return VersionedTables(spark, root).read("TrackHistory")


def artist_lead_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every artist the most popular current track, and from when until when it was."""
    return history.artist_lead_tracks(_raw_tracks(spark, data_dir))


def repeated_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current tracks listed under several ids with one title and the same artists."""
    latest = staging.stage_tracks_checked(merge.merge_state(None, _raw_tracks(spark, data_dir), "id")).where("size(reasons) = 0")
    return recordings.repeated_recordings(project_tracks(latest), credits.bridge_track_artists(latest))


def similar_tracks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k current tracks that sound most like each current track."""
    return similar.similar_tracks(merge.latest_values(_raw_tracks(spark, data_dir), similar.MEASURES), k)


def sound_groups(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Current tracks divided into k groups of similar sound."""
    return groups.sound_groups(merge.latest_values(_raw_tracks(spark, data_dir), similar.MEASURES), k)


def publish_catalog_versions(spark: SparkSession, data_dir: str, cutoff: datetime.datetime = CUTOFF) -> DataFrame:
    """Load the catalogue twice into one target, each load a whole new version; rows per version and table."""
    store = VersionedTables(spark, work_path(spark, "catalog-versions"))
    tracks, artists = _raw_tracks(spark, data_dir), _raw_artists(spark, data_dir)
    early = F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz")
    for batch in (early, F.lit(True)):
        store.publish(build_catalog(tracks.where(batch), artists.where(batch), cut=materialize).tables())
    return version_counts(store, TABLE_NAMES)


def follower_total_changes(spark: SparkSession, data_dir: str, cutoff: datetime.datetime = CUTOFF) -> DataFrame:
    """Follower totals that appeared or changed through what landed from ``cutoff`` on."""
    return changes.follower_total_changes(
        spark, read_track_rows(spark, data_dir), read_artist_rows(spark, data_dir), work_path(spark, "reloaded"), cutoff
    )


def followers_at_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid track record with its artists' followers as known when it landed."""
    tracks = _raw_tracks(spark, data_dir).dropDuplicates(["file_name", "line_no"])
    staged = staging.keep_staged(staging.parse_tracks(tracks, keep=["landed_at"])).where("size(reasons) = 0")
    return reports.followers_at_landing(staged, staging.artist_versions(_raw_artists(spark, data_dir)))


# --- streams ----------------------------------------------------------------------

def _run_track_stream(spark: SparkSession, data_dir: str) -> str:
    out = work_path(spark, "stream")
    q = streams.start_track_ingest(
        streams.raw_track_stream(spark, table_path(data_dir, "track_rows")), out, out + "/_checkpoints/tracks"
    )
    q.awaitTermination()
    return out


def _run_both_streams(spark: SparkSession, data_dir: str) -> str:
    out = _run_track_stream(spark, data_dir)
    q = streams.start_artist_ingest(
        streams.raw_artist_stream(spark, table_path(data_dir, "artist_rows")), out, out + "/_checkpoints/artists"
    )
    q.awaitTermination()
    return out


def stream_ingest_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed track records into typed tracks, credits and rejects; the tracks loaded."""
    return streams.read_output(spark, _run_track_stream(spark, data_dir), "Tracks")


def stream_quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed track records; the rejected ones with their reasons."""
    return streams.read_output(spark, _run_track_stream(spark, data_dir), "Rejects")


def stream_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both record tables; the loader's three counts kept in the state store."""
    out = work_path(spark, "stream-counts")
    queries = streams.start_load_counts(
        streams.raw_track_stream(spark, table_path(data_dir, "track_rows")),
        streams.raw_artist_stream(spark, table_path(data_dir, "artist_rows")),
        out, out + "/_checkpoints",
    )
    for q in queries:
        q.awaitTermination()
    return streams.current_load_counts(spark, out)


def stream_track_follower_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both record tables; follower totals over all that arrived."""
    return streams.streamed_follower_totals(spark, _run_both_streams(spark, data_dir))


def stream_annual_top_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the track records; the most energetic track per year, newest first."""
    out = work_path(spark, "stream-top-energy")
    q = streams.start_annual_top_energy(
        streams.raw_track_stream(spark, table_path(data_dir, "track_rows")), out + "/result", out + "/_checkpoint"
    )
    q.awaitTermination()
    return spark.read.parquet(out + "/result").orderBy(F.desc_nulls_first("ReleaseYear"))


def _landings(spark: SparkSession, data_dir: str, gap: str | None = None) -> DataFrame:
    out = work_path(spark, "stream-landings")
    deliveries.start_landings(
        streams.raw_track_stream(spark, table_path(data_dir, "track_rows")),
        streams.raw_artist_stream(spark, table_path(data_dir, "artist_rows")), out, out + "/_checkpoint", gap,
    ).awaitTermination()
    return deliveries.read_landings(spark, out)


def stream_daily_landed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both record tables; records and files per table and path date."""
    return deliveries.daily_counts(_landings(spark, data_dir))


def stream_delivery_sessions(spark: SparkSession, data_dir: str, gap: str = deliveries.GAP) -> DataFrame:
    """Stream both record tables; landed files grouped into sessions separated by quiet time."""
    return deliveries.delivery_sessions(_landings(spark, data_dir, gap), gap)


# --- approximate summaries -----------------------------------------------------------

def approx_distinct_credited_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of the number of distinct credited ids."""
    return approx.approx_distinct_credited_artists(stage_tracks(spark, data_dir))


def approx_energy_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated energy quartiles of stored tracks per year."""
    return approx.approx_energy_quantiles_by_year(stored_tracks(spark, data_dir))


def approx_top_credited_artists(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most credited artists of the stored credits."""
    return approx.approx_top_credited_artists(catalog_of(spark, data_dir).track_credits, k)


# --- collaboration graph ----------------------------------------------------------------

def artist_collaboration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of artists credited together, with their common tracks."""
    return graph.collaboration_pairs(catalog_of(spark, data_dir).track_credits)


def artist_collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected collaboration clusters of credited artists."""
    return graph.connected_components(catalog_of(spark, data_dir).track_credits)


def artist_collaboration_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank centrality of collaborating artists."""
    return graph.collaboration_rank(catalog_of(spark, data_dir).track_credits)


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of genres carried by the same stored artists."""
    return analytics.genre_cooccurrence(catalog_of(spark, data_dir).artist_genres)


# --- model ----------------------------------------------------------------------------------

def predict_danceability_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted danceability band of staged tracks whose danceability is missing."""
    return model.predict_missing(model.labelled_tracks(_raw_tracks(spark, data_dir)))
