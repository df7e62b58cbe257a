"""Write the catalogue tables and publish the report views.

Every table is written with ``mode("overwrite")``: each run replaces the
whole contents, so a rerun is idempotent and repairs a run that stopped part
way. Executors write their partitions in parallel; nothing passes through the
driver.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from soundstage.schemas import TABLE_NAMES

# The reports as SQL over the stored tables, whose names stand in braces.
VIEW_SQL = {
    "vw_TakeTrack": """
        WITH reach AS (SELECT ArtistId, sum(CAST(Followers AS BIGINT)) AS total FROM {Artists} GROUP BY ArtistId),
        audience AS (
          SELECT TrackId, sum(total) AS total FROM {TrackArtists} JOIN reach USING (ArtistId) GROUP BY TrackId
        )
        SELECT TrackId, TrackName, Popularity, Energy, Danceability, coalesce(sum(total), 0) AS Followers
        FROM {Tracks} LEFT JOIN audience USING (TrackId)
        GROUP BY TrackId, TrackName, Popularity, Energy, Danceability""",
    "vw_FollowedTrack": """
        WITH followed AS (SELECT ArtistId FROM {Artists} WHERE Followers > 0),
        credited AS (SELECT TrackId FROM {TrackArtists} LEFT SEMI JOIN followed USING (ArtistId))
        SELECT DISTINCT * FROM {Tracks} LEFT SEMI JOIN credited USING (TrackId)""",
    "vw_AnnualEnergisingTrack": """
        WITH best AS (
          SELECT ReleaseYear, min(struct(-Energy AS below, TrackId, TrackName, Energy)) AS track
          FROM {Tracks} GROUP BY ReleaseYear
        )
        SELECT track.TrackName, ReleaseYear, track.Energy FROM best
        ORDER BY ReleaseYear DESC NULLS FIRST""",
}
VIEW_NAMES = list(VIEW_SQL)


def table_location(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/{name}"


def write_table(df: DataFrame, target: str, name: str) -> None:
    """Create or replace one Parquet table below ``target``."""
    df.write.mode("overwrite").parquet(table_location(target, name))


def read_tables(spark: SparkSession, target: str, names=TABLE_NAMES) -> dict:
    """The stored tables below ``target`` by name."""
    return {n: spark.read.parquet(table_location(target, n)) for n in names}


def table_counts(spark: SparkSession, target: str, names) -> DataFrame:
    """Row counts of stored tables, read back from the target in one job."""
    parts = [spark.read.parquet(table_location(target, n)).select(F.lit(n).alias("table_name")) for n in names]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionAll(p)
    counts = union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    listed = spark.createDataFrame([(n,) for n in names], "table_name string")
    return listed.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


def refresh_tables(tables: dict, target: str) -> None:
    """Write the four catalogue tables (and Rejects when given), replacing their contents."""
    for name, df in tables.items():
        write_table(df, target, name)


def publish_views(spark: SparkSession, target: str, stored: bool = False) -> dict:
    """Create or replace the three report views over the tables stored at ``target``.

    A view holds SQL text, so it reads the tables as they are when it is
    queried, also after a later refresh. By default the views belong to the
    session; with ``stored`` they go to the session's catalog, where every user of
    that catalog finds them.
    """
    tables = {n: "parquet.`" + table_location(target, n).replace("`", "``") + "`" for n in TABLE_NAMES}
    kind = "VIEW" if stored else "TEMPORARY VIEW"
    for name, query in VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE {kind} {name} AS {query.format(**tables)}")
    return {name: spark.table(name) for name in VIEW_SQL}


def view_counts(spark: SparkSession, names=VIEW_NAMES) -> DataFrame:
    """Rows returned by each published view, queried by name."""
    parts = [spark.table(n).select(F.lit(n).alias("view_name")) for n in names]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionAll(p)
    counts = union.groupBy("view_name").agg(F.count(F.lit(1)).alias("row_count"))
    # A view with no rows still gets a row.
    names_df = spark.createDataFrame([(n,) for n in names], "view_name string")
    return names_df.join(counts, "view_name", "left").select(
        "view_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )
