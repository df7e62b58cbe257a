"""As-of join: give each event the latest earlier row of a changing value.

Events and values are sorted together by key and time over all tasks, so a key
with very many events fills many tasks. Each task carries the last value
forward among its own rows; for rows before its first value it takes over what
the tasks before it ended with, which is one row per task.
"""

from pyspark.sql import DataFrame, Window, functions as F

from soundstage.session import materialize


def asof_join(events: DataFrame, values: DataFrame, key: str, time: str, order: list, value: str) -> DataFrame:
    """``events`` with the column ``value`` of the latest row of ``values`` with the same key and no later ``time``.

    Among values of one time, the greatest by the columns ``order`` counts. The
    result is null where there is no such row or where it holds null. Events with
    a null key or time get null. ``values`` has the columns key, time, order and value.
    """
    event = F.struct(*[F.col(f"`{c}`") for c in events.columns])
    both = values.where(F.col(time).isNotNull()).select(
        F.col(key).alias("k"), F.col(time).alias("t"), F.lit(0).alias("kind"), F.struct(*order).alias("o"),
        F.struct(F.col(value).alias("v")).alias("known"),
    ).unionByName(
        events.select(F.col(key).alias("k"), F.col(time).alias("t"), F.lit(1).alias("kind"), event.alias("event")),
        allowMissingColumns=True,
    )
    # A random number spreads events of one key and time.
    line = ["k", "t", "kind", "o", "salt"]
    placed = both.withColumn("salt", F.xxhash64("event")).repartitionByRange(*line).sortWithinPartitions(*line)
    placed = materialize(placed.withColumn("task", F.spark_partition_id()).withColumn(
        "at", F.monotonically_increasing_id()
    ), "events-in-order")

    so_far = Window.partitionBy("task", "k").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    filled = placed.withColumn("own", F.last("known", ignorenulls=True).over(so_far)).where("kind = 1")
    # What each task ends with, and for each task what its first key had before: as many rows as tasks.
    ends = placed.groupBy("task").agg(
        F.min("k").alias("first_key"), F.max_by(F.struct("k", "known"), F.when(F.col("kind") == 0, F.col("at"))).alias("last")
    )
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    taken = ends.select("task", "first_key", F.last("last", ignorenulls=True).over(earlier).alias("before")).where(
        "first_key = before.k"
    ).select("task", F.col("first_key").alias("k"), F.col("before.known").alias("before"))
    return filled.join(F.broadcast(taken), ["task", "k"], "left").select(
        "event.*", F.coalesce("own", "before").getField("v").alias(value)
    )
