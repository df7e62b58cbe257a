"""Exact duplicates of whole texts, with the most copied texts handled apart.

Texts are compared by the SHA-256 of their characters without white space. A
Misra-Gries pass over the digests names every text that holds more than
``frequent_share`` of all rows (and perhaps some others, at most
1/``frequent_share`` in all). The row that stays is found for these texts by
a counted aggregation and broadcast, so that their many copies are marked
where they lie. All other digests meet in an ordinary shuffle, in which no
group is large.
"""

from pyspark.sql import DataFrame, functions as F

from soundstage.session import materialize

# A digest with more than this share of the rows counts as frequent; at most 1,000 can.
FREQUENT_SHARE = 0.001

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, chars, digest): code points of each text and the SHA-256 of it without white space."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.char_length(text).alias("chars"),
        F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)).alias("digest"),
    )


def _winners(rows: DataFrame) -> DataFrame:
    """Per digest: the id that stays (longest text, then smallest id; null ids last) and the group's size."""
    best = F.min(F.struct((-F.col("chars")).alias("c"), F.col("doc_id").isNull().alias("n"), F.col("doc_id").alias("i")))
    return rows.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")).select(
        F.col("digest").alias("group_digest"), F.col("best.i").alias("keep_id"), "group_size"
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they differ only in white space; a null text counts as
    empty, and all empty texts are equal. Of equal texts the longest stays, then
    the one with the smallest id. Rows that repeat an id with an equal text are
    one document: each of them carries the same ``kept``. A row whose id is null
    is dropped where an equal text has an id. Other columns are not read. An
    empty table gives an empty result.
    """
    rows = materialize(text_digests(docs, id_col, text_col), "digests").withColumn("mark", F.xxhash64("digest"))
    frequent = materialize(
        rows.freqItems(["mark"], frequent_share).select(F.explode("mark_freqItems").alias("mark")), "frequent"
    )
    # At most 1/frequent_share marks, so these two broadcasts cannot grow with the data.
    among = F.broadcast(frequent)
    often = rows.join(among, "mark", "left_semi")
    rare = rows.join(among, "mark", "left_anti")
    marked = often.join(F.broadcast(_winners(often)), F.col("digest") == F.col("group_digest")).unionByName(
        rare.join(_winners(rare), F.col("digest") == F.col("group_digest"))
    )
    return marked.select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row keeps; rows with a null id stay."""
    dropped = exact_duplicates(docs, id_col, text_col).where(~F.col("kept") & F.col("doc_id").isNotNull())
    return docs.join(dropped.select(F.col("doc_id").alias(id_col)), id_col, "left_anti").select(docs.columns)
