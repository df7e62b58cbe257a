"""Mixing of sources to target weights by Poisson replication.

Each source has a mean repetition rate: the share of the mixed corpus it
should fill, over the size it has. Every document draws how often it appears
from the Poisson distribution with that mean, by inverting the distribution
at a number between 0 and 1 that a seeded hash gives the document. The draw
needs no coordination, and a rerun, or a retried task, repeats it exactly.
"""

import math

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from soundstage.session import materialize

# Sources weigh as their size to this power: large ones are damped, small ones raised.
DAMPING = 0.7


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def poisson_steps(rates: pd.Series) -> pd.Series:
    """P(count <= k) for k = 0, 1, ... until it cannot be told from 1, for each rate."""

    def steps(rate):
        total, out, k = 0.0, [], 0
        while rate > 0 and (k <= rate or total < 1 - 1e-15) and k <= rate + 40 * math.sqrt(rate) + 40:
            total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
            out.append(min(total, 1.0))
            k += 1
        return out

    return rates.fillna(0.0).map(steps)


def source_rates(docs: DataFrame, weights: DataFrame = None, source_col: str = "source", text_col: str = "text",
                 damping: float = DAMPING, total_bytes: int = None) -> DataFrame:
    """(source, bytes, weight, rate) for every source of ``docs``.

    ``weights`` has the columns (source, weight); a source it lacks has weight 0
    and so leaves the mix. Without ``weights``, a source weighs its size to the
    power ``damping``. The mix has ``total_bytes`` on average, by default the
    size of ``docs``. A document's size is its UTF-8 bytes plus 1, so that
    sources of empty texts have a rate too. A null source is a source.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint") + 1
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).alias("bytes"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("bytes", F.lit(damping)))
    else:
        given = weights.select(F.col("source").alias("given_source"), F.col("weight").cast("double").alias("weight"))
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("given_source")), "left").drop("given_source")
    weighed = materialize(weighed.fillna(0.0, ["weight"]), "source-sizes")
    all_bytes, all_weight = weighed.agg(F.sum("bytes"), F.sum("weight")).first()
    wanted = total_bytes if total_bytes is not None else all_bytes or 0
    rate = F.col("weight") * F.lit(float(wanted) / all_weight if all_weight else 0.0) / F.col("bytes")
    return weighed.select("source", "bytes", "weight", rate.alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame = None, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", seed: int = 17, damping: float = DAMPING,
                total_bytes: int = None) -> DataFrame:
    """``docs`` with each document repeated as often as drawn, in a random global order.

    Adds ``copy_no`` (from 1) and ``source_rate``; columns of ``docs`` with these
    names are replaced. Documents that draw 0 are absent. Equal rows draw alike;
    rows with a null id or a null or empty text draw like others. An empty table
    gives an empty result. See :func:`source_rates` for the other arguments.
    """
    kept = [c for c in docs.columns if c not in ("copy_no", "source_rate")]
    rates = source_rates(docs, weights, source_col, text_col, damping, total_bytes)
    # Written, the table has a known size: Spark broadcasts it while it is small and
    # otherwise shuffles, splitting the partition of a source that holds many rows.
    steps = materialize(
        rates.select(F.struct(F.col("source").alias("of"), "rate", poisson_steps("rate").alias("steps")).alias("_mix")),
        "source-rates",
    )
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 11) * F.lit(2.0 ** -53)
    drawn = docs.select(kept).join(steps, F.col(source_col).eqNullSafe(F.col("_mix.of"))).withColumn(
        "_draw", draw
    ).withColumn("_copies", F.size(F.filter("_mix.steps", lambda p: p <= F.col("_draw"))))
    copies = drawn.where(F.col("_copies") > 0).select(
        *kept, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy_no"),
        F.col("_mix.rate").alias("source_rate"),
    )
    place = F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col(text_col), F.col("copy_no"))
    return copies.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place")
