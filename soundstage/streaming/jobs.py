"""Structured Streaming jobs over landed track and artist records.

Sources are file streams of landed record files (Parquet with the raw string
schema): each new file is picked up once, its offsets kept in the query's
checkpoint, so a stopped job resumes where it left off. Rows may arrive in
any micro-batches and in any order; none is dropped however late it lands,
so no watermark discards data.

Two kinds of sinks keep restarts exactly-once:

* ``foreachBatch`` sinks write each micro-batch into a folder named by its
  batch id with overwrite mode, so a batch replayed after a failure replaces
  its own earlier output instead of adding to it;
* aggregations kept in Spark's state store (complete output mode) rewrite
  their small result table after every micro-batch;
* the per-id credit state behind the load counts lives in the state store;
  ids updated in a batch are written to that batch's folder, and the latest
  row per id is the current state.
"""

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from soundstage.functions.parsing import edge_trim
from soundstage.operators.projection import project_artists, project_tracks
from soundstage.operators.staging import stage_artists_checked, stage_tracks_checked, with_artist_reasons
from soundstage.plans import reports
from soundstage.schemas import RAW_ARTISTS_SCHEMA, RAW_TRACKS_SCHEMA

# Relation ids of streamed bridge rows: the batch id in the high bits, a
# per-batch unique id below, so ids are unique across batches but not dense.
BATCH_ID_SHIFT = 42
# monotonically_increasing_id() puts the partition number at bit 33, which leaves
# room for this many partitions below the batch id.
BATCH_PARTITIONS = 1 << (BATCH_ID_SHIFT - 33)


def source_path(path: str) -> str:
    """A file-stream path for a landing folder, or for one landed file.

    The file source watches folders or glob patterns; a single local file is
    turned into a glob that matches exactly that file.
    """
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def landed_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int = None) -> DataFrame:
    """Stream of raw landed records from Parquet files appearing under ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_path(path))


def _batch_folder(out_dir: str, name: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/{name}/batch_id={batch_id}"


def read_output(spark: SparkSession, out_dir: str, name: str, schema: str = None) -> DataFrame:
    """Everything a streaming job has appended to ``name`` (batch folders combined)."""
    path = f"{out_dir.rstrip('/')}/{name}"
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.drop("batch_id") if "batch_id" in df.columns else df


def _write_batch(df: DataFrame, out_dir: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_folder(out_dir, name, batch_id))


def _track_batch_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = stage_tracks_checked(batch).persist()
        try:
            valid = checked.where(F.size("reasons") == 0)
            _write_batch(project_tracks(valid), out_dir, "Tracks", batch_id)
            credits = valid.coalesce(BATCH_PARTITIONS).select(
                F.col("id").alias("TrackId"), F.explode("id_artists").alias("_a")
            ).select(
                (F.lit(batch_id).cast("bigint") * F.lit(1 << BATCH_ID_SHIFT)
                 + F.monotonically_increasing_id()).alias("TrackArtistRelId"),
                "TrackId", edge_trim("_a").alias("ArtistId"),
            )
            _write_batch(credits, out_dir, "TrackArtists", batch_id)
            # Credited ids of every staged track, valid or not, for the artist semi join.
            credited = checked.select(F.explode("id_artists").alias("_a")).select(
                edge_trim("_a").alias("ArtistId")
            ).distinct()
            _write_batch(credited, out_dir, "CreditedIds", batch_id)
            _write_batch(
                checked.where(F.size("reasons") > 0).select("file_name", "line_no", "id", "reasons", "record"),
                out_dir, "Rejects", batch_id,
            )
            _write_batch(checked.groupBy().count().withColumnRenamed("count", "tracks"),
                         out_dir, "TrackCounts", batch_id)
        finally:
            checked.unpersist()

    return write


def _artist_batch_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        staged = with_artist_reasons(stage_artists_checked(batch))
        _write_batch(staged.drop("genres_text"), out_dir, "StagedArtists", batch_id)

    return write


def start_track_ingest(stream: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict = None):
    """Append typed tracks, credits, credited ids and rejects of each micro-batch under ``out_dir``."""
    writer = stream.writeStream.foreachBatch(_track_batch_writer(out_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_artist_ingest(stream: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict = None):
    """Append checked artist records of each micro-batch under ``out_dir``."""
    writer = stream.writeStream.foreachBatch(_artist_batch_writer(out_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def streamed_catalog(spark: SparkSession, out_dir: str) -> dict:
    """The catalogue tables as the streaming ingests have built them so far.

    Artists are the valid checked artist rows whose id some streamed track
    credits, whichever of the two arrived first.
    """
    tracks = read_output(spark, out_dir, "Tracks")
    credits = read_output(spark, out_dir, "TrackArtists")
    credited = read_output(spark, out_dir, "CreditedIds").distinct()
    staged_artists = read_output(spark, out_dir, "StagedArtists")
    credited_artists = staged_artists.join(
        credited.withColumnRenamed("ArtistId", "id"), "id", "left_semi"
    )
    artists = project_artists(credited_artists.where(F.size("reasons") == 0))
    return {
        "Tracks": tracks, "TrackArtists": credits, "Artists": artists,
        "CreditedIds": credited, "CreditedArtists": credited_artists,
        "TrackCounts": read_output(spark, out_dir, "TrackCounts"),
    }


def streamed_load_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The loader's three counts over everything streamed so far."""
    cat = streamed_catalog(spark, out_dir)
    tagged = (
        cat["TrackCounts"].select(F.col("tracks").alias("_t"), F.lit(0).alias("_i"), F.lit(0).alias("_a"))
        .unionAll(cat["CreditedIds"].select(F.lit(0).cast("bigint"), F.lit(1), F.lit(0)))
        .unionAll(cat["CreditedArtists"].select(F.lit(0).cast("bigint"), F.lit(0), F.lit(1)))
    )
    return tagged.groupBy().agg(
        F.coalesce(F.sum("_t"), F.lit(0)).cast("bigint").alias("tracks"),
        F.coalesce(F.sum("_i"), F.lit(0)).cast("bigint").alias("distinct_artist_ids"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("artists"),
    )


def streamed_follower_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Follower totals over everything streamed so far; late artists revise their tracks."""
    cat = streamed_catalog(spark, out_dir)
    return reports.track_follower_totals(cat["Tracks"], cat["TrackArtists"], cat["Artists"])


# --- aggregations kept in the state store --------------------------------------

def _overwrite_result(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_annual_top_energy(stream: DataFrame, result_path: str, checkpoint_dir: str, trigger: dict = None):
    """Keep the most energetic valid track per release year in the state store.

    The per-year minimum of (-Energy, TrackId, TrackName) is an aggregation
    whose state holds one row per year, so a late record can still take a
    year's first place, and the complete result is rewritten every batch.
    """
    checked = stage_tracks_checked(stream)
    tracks = project_tracks(checked.where(F.size("reasons") == 0))
    best = tracks.groupBy("ReleaseYear").agg(F.min(F.struct(
        F.col("Energy").isNotNull().alias("has_energy"),
        (-F.col("Energy")).alias("neg_energy"), F.col("TrackId"), F.col("TrackName"),
    )).alias("best"))
    result = best.select(
        F.col("best.TrackName").alias("TrackName"), "ReleaseYear",
        (-F.col("best.neg_energy")).cast("decimal(18,10)").alias("Energy"),
    )
    writer = result.writeStream.outputMode("complete").foreachBatch(_overwrite_result(result_path))
    return writer.option("checkpointLocation", checkpoint_dir).trigger(
        **(trigger or {"availableNow": True})
    ).start()


def raw_track_stream(spark: SparkSession, path: str, max_files_per_trigger: int = None) -> DataFrame:
    return landed_stream(spark, path, RAW_TRACKS_SCHEMA, max_files_per_trigger)


def raw_artist_stream(spark: SparkSession, path: str, max_files_per_trigger: int = None) -> DataFrame:
    return landed_stream(spark, path, RAW_ARTISTS_SCHEMA, max_files_per_trigger)


# --- load counts kept in the state store -----------------------------------------

def credit_state_updates(tracks_stream: DataFrame, artists_stream: DataFrame) -> DataFrame:
    """Updated per-id credit state after each micro-batch, from both record streams.

    Credit events (trimmed ids of every staged track) and artist-row events
    (untrimmed raw ids) meet in one stream grouped by id; the state of an id
    keeps its credited flag and artist row count, so an artist row counts as
    soon as some track credits it, whichever arrived first.
    """
    credits = stage_tracks_checked(tracks_stream).select(F.explode("id_artists").alias("_a")).select(
        edge_trim("_a").alias("ArtistId"), F.lit(1).alias("kind"), F.lit(0).cast("long").alias("n")
    )
    rows = artists_stream.select(
        F.coalesce(F.col("id"), F.lit("")).alias("ArtistId"), F.lit(0).alias("kind"), F.lit(1).cast("long").alias("n")
    )
    return credits.unionByName(rows).groupBy("ArtistId").agg(
        (F.max("kind") == 1).alias("credited"), F.sum("n").alias("artist_rows")
    )


def start_load_counts(tracks_stream: DataFrame, artists_stream: DataFrame, out_dir: str,
                      checkpoint_dir: str, trigger: dict = None):
    """Start the two queries behind the streamed load counts.

    One keeps the per-id credit state (updated ids written per batch); the
    other counts staged tracks in a running aggregation (complete result
    rewritten per batch). Returns both query handles.
    """
    trig = trigger or {"availableNow": True}

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out_dir, "CreditState", batch_id)

    state_q = credit_state_updates(tracks_stream, artists_stream).writeStream.outputMode("update").foreachBatch(
        write_updates).option("checkpointLocation", checkpoint_dir + "/credit-state").trigger(**trig).start()
    tracks = stage_tracks_checked(tracks_stream).groupBy().agg(F.count(F.lit(1)).alias("tracks"))
    count_q = tracks.writeStream.outputMode("complete").foreachBatch(
        _overwrite_result(out_dir.rstrip("/") + "/TrackTotal")
    ).option("checkpointLocation", checkpoint_dir + "/track-count").trigger(**trig).start()
    return state_q, count_q


def current_load_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The three load counts from the latest state row of every id and the running track count."""
    updates = spark.read.parquet(out_dir.rstrip("/") + "/CreditState")
    latest = updates.groupBy("ArtistId").agg(
        F.max_by(F.struct("credited", "artist_rows"), "batch_id").alias("s")
    )
    per_id = latest.select(
        F.lit(None).cast("bigint").alias("tracks"),
        F.when(F.col("s.credited"), 1).otherwise(0).cast("bigint").alias("_ids"),
        F.when(F.col("s.credited"), F.col("s.artist_rows")).otherwise(0).cast("bigint").alias("_artists"),
    )
    total = spark.read.parquet(out_dir.rstrip("/") + "/TrackTotal").select(
        F.col("tracks").cast("bigint"), F.lit(0).cast("bigint").alias("_ids"), F.lit(0).cast("bigint").alias("_artists")
    )
    return total.unionByName(per_id).agg(
        F.coalesce(F.max("tracks"), F.lit(0)).cast("bigint").alias("tracks"),
        F.coalesce(F.sum("_ids"), F.lit(0)).cast("bigint").alias("distinct_artist_ids"),
        F.coalesce(F.sum("_artists"), F.lit(0)).cast("bigint").alias("artists"),
    )
