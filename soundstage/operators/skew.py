"""Equi-joins that stay balanced when one key holds a large share of the rows.

A prolific artist can own a third of all credits. In a shuffle join every row
of that key lands in one task. ``salted_join`` finds the hot keys first (keys
holding more than ``share`` of the large side's rows: at most 1/share of them,
so the list broadcast to every task has a proven size bound), spreads the
large side's rows of those keys over ``salts`` sub-keys by a hash of another
column, and replicates only the hot keys' rows of the small side once per
sub-key. Cold keys join unchanged on sub-key 0.
"""

from pyspark.sql import DataFrame, functions as F

HOT_SHARE = 0.001
SALTS = 32


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> DataFrame:
    """Keys holding more than ``share`` of the rows of ``df`` (at most 1/share keys)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows")).collect()[0][0] or 0
    return counts.where(F.col("_rows") > F.lit(share * total)).select(key)


def salted_join(big: DataFrame, small: DataFrame, key: str, spread_by: str, how: str = "inner",
                share: float = HOT_SHARE, salts: int = SALTS, hot: DataFrame = None) -> DataFrame:
    """``big.join(small, key, how)`` with the hot keys of ``big`` spread over ``salts`` tasks.

    ``spread_by`` names a column of ``big`` whose hash picks the sub-key. ``how``
    is 'inner', 'left' or 'left_semi' (the large side stays on the left).
    ``hot`` passes precomputed hot keys (for joins repeated over the same
    large side, such as graph iterations).
    """
    if hot is None:
        hot = hot_keys(big, key, share)
    hot = F.broadcast(hot.select(key).withColumn("_hot", F.lit(True)))
    big_salted = big.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.hash(F.col(spread_by)), F.lit(salts))).otherwise(F.lit(0)),
    ).drop("_hot")
    small_salted = small.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("_hot")
    return big_salted.join(small_salted, [key, "_salt"], how).drop("_salt")
