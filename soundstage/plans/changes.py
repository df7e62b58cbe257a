"""What a later delivery changed in the follower totals."""

import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from soundstage.plans.ingest import ingest_catalog
from soundstage.plans.reports import REPORT_KEY
from soundstage.session import materialize
from soundstage.sinks.tables import publish_views


def changed_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of two follower-total reports that only one has, or that differ in Followers.

    Null values of the report columns count as equal. ``followers_before`` and
    ``followers_after`` are null where the row is absent.
    """
    both = before.select(*REPORT_KEY, F.col("Followers").alias("old"), F.lit(None).cast("bigint").alias("new")).unionAll(
        after.select(*REPORT_KEY, F.lit(None).cast("bigint"), "Followers")
    )
    return both.groupBy(*REPORT_KEY).agg(
        F.max("old").alias("followers_before"), F.max("new").alias("followers_after")
    ).where("NOT followers_before <=> followers_after")


def follower_total_changes(spark: SparkSession, raw_tracks: DataFrame, raw_artists: DataFrame, target: str,
                           cutoff: datetime.datetime) -> DataFrame:
    """Load what landed before ``cutoff``, then everything, and compare the follower totals of both.

    The report views are stored in the session's catalog at the first load. The
    second one replaces the tables beneath them at ``target`` and leaves them alone.
    """
    early = F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz")
    ingest_catalog(spark, raw_tracks.where(early), raw_artists.where(early), target, publish=False)
    publish_views(spark, target, stored=True)
    # A session's own temporary view of this name would hide the stored one.
    view = f"{spark.catalog.currentCatalog()}.{spark.catalog.currentDatabase()}.vw_TakeTrack"
    before = materialize(spark.table(view), "totals-before")
    ingest_catalog(spark, raw_tracks, raw_artists, target, publish=False)
    return changed_totals(before, spark.table(view))
