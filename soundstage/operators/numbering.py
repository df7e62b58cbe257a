"""Dense 1..N relation ids in source-record order, without a global sort.

An identity column numbers bridge rows in insert order: parent records in
file order (file_name, then line_no), then list order. A single global
``row_number()`` would pull every row into one task. Instead the numbering
is a distributed prefix sum over parent records:

1. each parent carries its element count ``n``;
2. parents are bucketed by (file_name, line_no >> BUCKET_BITS), so no window
   partition holds more than 2**BUCKET_BITS lines however large one file is;
3. a window inside each bucket gives every parent the number of elements of
   the parents before it in that bucket;
4. bucket totals (one row per bucket) are prefix-summed per file, and file
   totals (one row per file) across files, giving each bucket its offset;
5. the bridge rows are exploded from the numbered parents, so the bridge
   itself is never shuffled for numbering: RelId = offset + position.

Copies of one source record (same file_name and line_no) take consecutive
places in arbitrary order, so all elements of one copy come before those of
the next.
"""

from pyspark.sql import DataFrame, Window, functions as F

# Lines per numbering bucket (2**20); bounds the size of one window partition.
BUCKET_BITS = 20


def _exclusive_running_sum(value: str, window) -> F.Column:
    running = F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return F.coalesce(running, F.lit(0)).cast("bigint")


def number_parents(parents: DataFrame, list_col: str) -> DataFrame:
    """Add ``_offset``: the number of list elements of all parents before each one.

    ``parents`` needs ``file_name``, ``line_no`` and the array column ``list_col``.
    """
    p = parents.withColumn("_n", F.coalesce(F.size(list_col), F.lit(0)).cast("bigint")).withColumn(
        "_n", F.greatest(F.col("_n"), F.lit(0))
    ).withColumn("_bucket", F.shiftright(F.col("line_no"), BUCKET_BITS))

    in_bucket = Window.partitionBy("file_name", "_bucket").orderBy("line_no")
    p = p.withColumn("_in_bucket", _exclusive_running_sum("_n", in_bucket))

    buckets = p.groupBy("file_name", "_bucket").agg(F.sum("_n").alias("_bucket_n"))
    buckets = buckets.withColumn(
        "_in_file", _exclusive_running_sum("_bucket_n", Window.partitionBy("file_name").orderBy("_bucket"))
    )
    # One row per file; the only step that sees all files in one partition.
    files = buckets.groupBy("file_name").agg(F.sum("_bucket_n").alias("_file_n"))
    files = files.withColumn(
        "_file_offset", _exclusive_running_sum("_file_n", Window.orderBy("file_name"))
    )
    offsets = buckets.join(files.select("file_name", "_file_offset"), "file_name").select(
        "file_name", "_bucket", (F.col("_file_offset") + F.col("_in_file")).alias("_bucket_offset")
    )
    return (
        p.join(offsets, ["file_name", "_bucket"])
        .withColumn("_offset", F.col("_bucket_offset") + F.col("_in_bucket"))
        .drop("_n", "_bucket", "_in_bucket", "_bucket_offset")
    )


def numbered_bridge(parents: DataFrame, parent_col: str, list_col: str,
                    id_name: str, parent_name: str, value_name: str, trim=None) -> DataFrame:
    """Explode numbered parents into bridge rows (id_name, parent_name, value_name)."""
    numbered = number_parents(parents.select("file_name", "line_no", parent_col, list_col), list_col)
    exploded = numbered.select(
        F.col(parent_col).alias(parent_name), "_offset",
        F.posexplode(list_col).alias("_pos", "_value"),
    )
    value = trim(F.col("_value")) if trim else F.col("_value")
    return exploded.select(
        (F.col("_offset") + F.col("_pos") + 1).cast("bigint").alias(id_name),
        parent_name, value.alias(value_name),
    )


# monotonically_increasing_id() keeps the partition index above this bit.
PARTITION_SHIFT = 33


def ordered_row_number(df: DataFrame, group_cols, order_cols, name: str, cut=None) -> DataFrame:
    """Row numbers 1, 2, ... within each group, in ``order_cols`` order, without a per-group sort task.

    A window partitioned by a few group keys (say, release years) would sort
    each group in one task. Instead the rows are sorted globally by (group,
    order), which range-partitions on sampled boundaries of the whole key,
    so one large group spreads over many partitions. Right after the sort,
    ``monotonically_increasing_id`` numbers the rows of each partition
    consecutively. A small table of (group, partition) -> first id, row count
    then gives every row its number: rows of the group in earlier partitions
    plus its place within its own partition. Rows equal in every sort key
    take consecutive numbers in arbitrary order.

    ``cut(df, name)`` cuts lineage after the sort so both uses of the ids see
    the same rows (by default, :func:`soundstage.session.materialize`).
    """
    if cut is None:
        from soundstage.session import materialize as cut
    keys = [F.col(c).asc_nulls_first() for c in group_cols]
    tagged = cut(df.orderBy(*keys, *order_cols).withColumn("_mid", F.monotonically_increasing_id()), "ordered")
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", PARTITION_SHIFT))
    runs = tagged.groupBy(*group_cols, "_pid").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    runs = runs.withColumn(
        "_before", _exclusive_running_sum("_n", Window.partitionBy(*group_cols).orderBy("_pid"))
    ).select(*[F.col(c).alias(f"_g_{c}") for c in group_cols], F.col("_pid").alias("_g_pid"),
             "_first", "_before")
    cond = F.col("_pid") == F.col("_g_pid")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    numbered = tagged.join(runs, cond).withColumn(
        name, (F.col("_before") + F.col("_mid") - F.col("_first") + 1)
    )
    return numbered.drop("_mid", "_pid", "_first", "_before", "_g_pid", *[f"_g_{c}" for c in group_cols])
