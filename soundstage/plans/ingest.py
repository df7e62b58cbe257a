"""The whole load as a job: raw records to stored tables, rejects, views and counts.

Steps, each a distributed Spark job:

1. parse, check and filter the tracks once, writing the checked rows to the
   shared folder (they feed the tables, the bridge, the credited-id set, the
   rejects and the counts);
2. semi-join the artists with the credited ids, check them, write once;
3. in fail mode, stop before writing anything if any record is invalid;
4. write Tracks, TrackArtists, Artists, ArtistGenres (and Rejects in
   quarantine mode), each replacing its earlier contents;
5. publish the three report views over the written tables.

A run interrupted anywhere leaves no partial state that a rerun does not
replace: every write is a whole-table overwrite computed from the inputs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from soundstage.operators.validation import InvalidRecordsError
from soundstage.plans.catalog import build_catalog
from soundstage.session import materialize, spread
from soundstage.sinks.tables import publish_views, refresh_tables, table_counts

MODES = ("fail", "quarantine")


@dataclass
class LoadResult:
    target: str
    table_counts: DataFrame  # table_name, row_count read back from the target
    load_counts: dict        # tracks, distinct_artist_ids, artists (before validation)
    views: dict              # published report views by name


def ingest_catalog(spark: SparkSession, raw_tracks: DataFrame, raw_artists: DataFrame, target: str,
                   mode: str = "quarantine", genre_mode: str = "list", publish: bool = True) -> LoadResult:
    """Load raw track and artist records into the catalogue tables at ``target``."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    cat = build_catalog(spread(raw_tracks), spread(raw_artists), genre_mode, cut=materialize)
    if mode == "fail":
        first = cat.rejects.select("entity", "file_name", "line_no", "reasons").limit(1).collect()
        if first:
            r = first[0]
            raise InvalidRecordsError(
                f"invalid {r['entity']} record {r['file_name']}:{r['line_no']} breaks {list(r['reasons'])};"
                " nothing was written"
            )
    tables = cat.tables()
    if mode == "quarantine":
        tables["Rejects"] = cat.rejects
    refresh_tables(tables, target)
    counts = cat.load_counts().collect()[0].asDict()
    views = publish_views(spark, target) if publish else {}
    return LoadResult(target, table_counts(spark, target, list(tables)), counts, views)


def ingest_catalog_files(spark: SparkSession, tracks, artists, target: str, root: str = None,
                         mode: str = "quarantine", genre_mode: str = "list") -> LoadResult:
    """Run the whole load from landed CSV files (paths or folders) of tracks and artists.

    Every file is checked first; if any has a wrong header or a ragged record
    the job fails before anything is written.
    """
    from soundstage.sources.csv import check_csv_files, scan_artists_csv, scan_tracks_csv

    bad = (
        check_csv_files(spark, tracks=tracks, artists=artists, root=root)
        .where("status != 'ok'").select("file_name", "status", "first_bad").limit(20).collect()
    )
    if bad:
        listed = ", ".join(f"{r['file_name']} ({r['status']})" for r in bad)
        raise InvalidRecordsError(f"malformed CSV files, nothing was written: {listed}")
    raw_tracks = scan_tracks_csv(spark, tracks, root)
    raw_artists = scan_artists_csv(spark, artists, root)
    return ingest_catalog(spark, raw_tracks, raw_artists, target, mode=mode, genre_mode=genre_mode)
