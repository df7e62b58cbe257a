"""Shards of near-equal bytes whose documents are alike, by k-d tree partitioning.

All documents form one node. A node that must give several shards is split at
the weighted median of its widest metadata dimension (weighted by bytes, so
that both sides get their share), until each node is one shard. Medians come
from three histograms that Spark adds up, each within one bin of the last: the
metadata value, a hash of the text, and a hash of the id. So a split runs
between metadata values where it can and between texts otherwise. Equal texts
count with the metadata of one of them and stay together, unless a split runs
through a group that holds more than ``GROUP_SHARE`` of a shard's bytes.

Everything is DataFrame operations; the driver holds no rows.
"""

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window, functions as F

from soundstage.operators.numbering import ordered_row_number
from soundstage.session import materialize

BITS = 16
GROUP_SHARE = 0.05
_TOP = (1 << BITS) - 1


def document_dimensions() -> list[Column]:
    """Source, language and length of a document as numbers between 0 and 1."""
    named = [F.coalesce(F.crc32(F.col(c)), F.lit(0)) / F.lit(2.0 ** 32) for c in ("source", "lang")]
    return [*named, F.least(F.log2(F.col("size")) / 32, F.lit(1.0))]


def kd_shards(docs: DataFrame, shards: int = None, shard_bytes: int = None, dimensions: list[Column] = None,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard (from 0), slot (its place there, from 0).

    Give the number of ``shards`` or the ``shard_bytes`` each may have. A size is
    the text's UTF-8 bytes (none for a null text) plus 1. ``dimensions`` are
    numbers between 0 and 1 (null: 0) made of the input's columns and ``size``.
    Repeated rows stay together, and so do equal texts of small groups. An empty
    table gives an empty result. Other columns are not read.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint") + 1
    crc = F.crc32(F.coalesce(F.col(text_col), F.lit("")))
    sized = docs.withColumn("size", size)
    places = [
        F.round(F.coalesce(d, F.lit(0.0)) * _TOP).cast("bigint") for d in dimensions or document_dimensions()
    ]
    found = materialize(
        sized.select(F.col(id_col).alias("doc_id"), "size", crc.alias("text_crc32"), F.array(*places).alias("own_place"),
                     F.xxhash64(text_col).alias("text_id")), "shard-texts"
    )
    texts = found.groupBy("text_id").agg(F.min("own_place").alias("place"))
    ties = F.pmod("text_id", F.lit(_TOP + 1)) * (_TOP + 1) + F.pmod(F.xxhash64("doc_id"), F.lit(_TOP + 1))
    rows = materialize(
        found.join(texts, "text_id").select("doc_id", "size", "text_crc32", "place", ties.alias("tie")), "shard-rows"
    )
    if shards is None:
        shards = ceil((rows.agg(F.sum("size")).first()[0] or 1) / shard_bytes)
    # A node is known by its first shard and the number of shards it will give.
    rows = rows.withColumn("shard", F.lit(0)).withColumn("leaves", F.lit(shards))
    for level in range(ceil(log2(shards))):
        # At most one row per shard.
        cuts = F.broadcast(materialize(_cuts(rows.where("leaves > 1"), len(places)), "shard-cuts"))
        right = F.coalesce(_key(F.col("widest")) > F.col("cut"), F.lit(False))
        half = F.floor(F.col("leaves") / 2).cast("int")
        rows = rows.join(cuts.withColumnRenamed("shard", "node"), F.col("shard") == F.col("node"), "left").select(
            "doc_id", "size", "text_crc32", "place", "tie",
            F.when(right, F.col("shard") + half).otherwise(F.col("shard")).alias("shard"),
            F.when(F.col("leaves") == 1, F.lit(1)).when(right, F.col("leaves") - half).otherwise(half).alias("leaves"),
        )
    placed = rows.select("doc_id", "size", "text_crc32", "shard")
    numbered = ordered_row_number(placed, ["shard"], [F.asc("doc_id")], "slot")
    return numbered.withColumn("slot", F.col("slot") - 1)


def _key(dimension: Column) -> Column:
    """Sort key of a row within its node: the dimension's value, then the hashes."""
    return F.col("place")[dimension] * (1 << 2 * BITS) + F.col("tie")


def _cuts(rows: DataFrame, dimensions: int) -> DataFrame:
    """(shard, widest, cut) per node: rows with a key above ``cut`` go right."""
    spans = [F.max(F.col("place")[i]) - F.min(F.col("place")[i]) for i in range(dimensions)]
    nodes = rows.groupBy("shard", "leaves").agg(F.sum("size").alias("bytes"), F.array(*spans).alias("spans"))
    state = nodes.select(
        "shard", (F.array_position("spans", F.array_max("spans")) - 1).cast("int").alias("widest"),
        (F.col("bytes") * F.floor(F.col("leaves") / 2) / F.col("leaves")).alias("wanted"),
        F.lit(0).cast("bigint").alias("cut"), (F.col("bytes") / F.col("leaves") * GROUP_SHARE).alias("slack"),
    )
    by_text = _narrow(rows, _narrow(rows, state, 2), 1)
    small = F.col("b") <= F.col("slack")
    by_id = _narrow(rows, by_text.where(~small), 0)
    # The rows of the last bin go to the side that then comes closer to its share.
    cut = F.when(F.col("wanted") * 2 >= F.col("b"), F.col("cut")).otherwise(F.col("cut") - 1)
    return by_id.select("shard", "widest", cut.alias("cut")).unionByName(
        by_text.where(small).select("shard", "widest", ((cut + 1) * (1 << BITS) - 1).alias("cut"))
    )


def _narrow(rows: DataFrame, state: DataFrame, step: int) -> DataFrame:
    """Find, within each node's bin ``cut``, the finer bin where the wanted bytes are reached."""
    # One histogram per node, of 2**BITS bins at most.
    binned = rows.join(F.broadcast(state), "shard").withColumn("key", _key(F.col("widest"))).where(
        F.shiftright("key", BITS * (step + 1)) == F.col("cut")
    ).groupBy("shard", "widest", "wanted", "slack", F.shiftright("key", BITS * step).alias("bin")).agg(F.sum("size").alias("b"))
    upto = F.sum("b").over(Window.partitionBy("shard").orderBy("bin"))
    reached = binned.withColumn("before", upto - F.col("b")).where(
        (F.col("before") < F.col("wanted")) & (F.col("before") + F.col("b") >= F.col("wanted"))
    )
    return reached.select("shard", "widest", (F.col("wanted") - F.col("before")).alias("wanted"), F.col("bin").alias("cut"), "slack", "b")
