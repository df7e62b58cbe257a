"""Deliveries as they stream in: landed files per day, and sessions separated by quiet time.

Each micro-batch is reduced to one row per table, file and moment of landing, in a
folder named by its batch id. A batch that runs again after a failure replaces its
own folder, so no row is lost or counted twice, and reports add up whatever the
order in which rows arrived.
"""

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from soundstage.plans.analytics import PATH_DATE

LANDINGS, LATE = "Landings", "LateRecords"
LANDING_SCHEMA = "table_name string, file_name string, landed_at timestamp_ntz, records bigint, batch_id bigint"
GAP = "24 hours"


def landings(records: DataFrame) -> DataFrame:
    """Records per table, file and moment of landing."""
    return records.groupBy("table_name", "file_name", "landed_at").agg(F.count(F.lit(1)).alias("records"))


def start_landings(tracks_stream: DataFrame, artists_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                   gap: str | None = None, trigger: dict | None = None):
    """Gather the landings of both record streams below ``out_dir``.

    With ``gap`` given, records that arrive after their delivery session was over
    are also written to LateRecords. A session is over once a record that landed
    more than ``gap`` after its end has arrived in an earlier batch.
    """
    columns = ["file_name", "line_no", "landed_at"]
    records = tracks_stream.select(F.lit("track_rows").alias("table_name"), *columns).unionByName(
        artists_stream.select(F.lit("artist_rows").alias("table_name"), *columns)
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        if gap and batch_id:
            earlier = read_landings(batch.sparkSession, out_dir).where(F.col("batch_id") < batch_id)
            late_records(batch, earlier, gap).write.mode("overwrite").parquet(f"{out_dir}/{LATE}/batch_id={batch_id}")
        landings(batch).write.mode("overwrite").parquet(f"{out_dir}/{LANDINGS}/batch_id={batch_id}")

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_landings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The landings of all batches so far."""
    return spark.read.schema(LANDING_SCHEMA).parquet(f"{out_dir}/{LANDINGS}")


def daily_counts(landed: DataFrame) -> DataFrame:
    """Records and distinct files per table and the date in the files' paths."""
    date = F.try_to_date(F.regexp_extract("file_name", PATH_DATE, 1), "yyyy-MM-dd")
    files = landed.groupBy("table_name", "file_name").agg(F.sum("records").alias("records"))
    return files.groupBy("table_name", date.alias("path_date")).agg(
        F.sum("records").alias("records"), F.count(F.lit(1)).alias("files")
    )


def _spans(landed: DataFrame, gap: str) -> DataFrame:
    """(slice, session_start, session_end) for each slice of time, as long as the gap, in which anything landed.

    All landings of a slice belong to one session, so only slices are put in
    order; their number depends on the time covered and not on the number of rows.
    """
    slices = landed.groupBy(F.window("landed_at", gap)["start"].alias("slice")).agg(
        F.min("landed_at").alias("first"), F.max("landed_at").alias("last")
    )
    in_time = Window.orderBy("slice")
    starts = F.when(F.expr(f"first <= previous + INTERVAL {gap}"), None).otherwise(F.col("first"))
    return slices.withColumn("previous", F.lag("last").over(in_time)).withColumn(
        "session_start", F.last(starts, ignorenulls=True).over(in_time)
    ).withColumn("session_end", F.max("last").over(Window.partitionBy("session_start"))).select("slice", "session_start", "session_end")


def delivery_sessions(landed: DataFrame, gap: str = GAP) -> DataFrame:
    """Landings grouped into sessions, cut where two neighbours lie more than ``gap`` apart."""
    def records(table):
        return F.sum(F.when(F.col("table_name") == table, F.col("records")).otherwise(0)).alias(table)

    tables = ("track_rows", "artist_rows")
    files = landed.withColumn("slice", F.window("landed_at", gap)["start"]).join(_spans(landed, gap), "slice").groupBy(
        "session_start", "session_end", "file_name"
    ).agg(*map(records, tables))
    return files.groupBy("session_start", "session_end").agg(
        F.count(F.lit(1)).alias("files"), F.sum("track_rows").alias("track_records"), F.sum("artist_rows").alias("artist_records")
    )


def late_records(records: DataFrame, earlier: DataFrame, gap: str = GAP) -> DataFrame:
    """Those ``records`` that belong to a session which the ``earlier`` landings show to be over."""
    newest = earlier.agg(F.max("landed_at").alias("newest"))
    over = _spans(earlier, gap).select("session_start", "session_end").distinct().join(F.broadcast(newest)).where(
        F.expr(f"newest > session_end + INTERVAL {gap}")
    )
    # The slices that a session touches, and one more on each side, turn the search into an equality join.
    slices = over.withColumn("from", F.window("session_start", gap)["start"]).select(
        F.explode(F.expr(f"sequence(from - INTERVAL {gap}, session_end + INTERVAL {gap}, INTERVAL {gap})")).alias("session_slice"),
        "session_start", "session_end",
    )
    within = F.expr(f"""
        slice = session_slice AND landed_at >= session_start - INTERVAL {gap} AND landed_at <= session_end + INTERVAL {gap}""")
    return records.withColumn("slice", F.window("landed_at", gap)["start"]).join(slices, within, "left_semi").drop("slice")
