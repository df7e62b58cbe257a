"""Named corpus jobs: each reads whole tables below a data folder and returns a DataFrame."""

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from soundstage.llm import (
    byte_pairs, exact_dedup, ngram_join, packing, page_text, quality, sharding, source_mixing, token_counts, vector_dedup,
    whitening,
)

CONTEXT_TOKENS = 2048
SHARDS = 16


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents repeated so that sources fill damped shares of the corpus, in random order."""
    return source_mixing.mix_sources(_read(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each text, white space aside."""
    return exact_dedup.exact_duplicates(_read(spark, data_dir, "documents"))


def token_counts_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    counts = token_counts.prefix_token_counts(_read(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    tokens = token_counts.total_tokens(F.col("prefix_tokens"))
    return counts.select("doc_id", "n_bytes", tokens.alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word runs agree to nine tenths."""
    return ngram_join.near_copies(_read(spark, data_dir, "documents"), words=3, percent=90)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with one label and nearly one direction."""
    return vector_dedup.similar_vectors(_read(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is good, learnt from the labelled ones."""
    return quality.quality_scores(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard of near-equal bytes, and a place in it, for every document."""
    return sharding.kd_shards(_read(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the packed training sequences."""
    return packing.pack_documents(
        _read(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=1
    ).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    return page_text.page_texts(_read(spark, data_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("bigint")
    )


def encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every whole document and the text that they give back, as digests."""
    vocabulary = _tokenizer("byte_bpe_50k.json")
    encoded = byte_pairs.encode_texts(_read(spark, data_dir, "documents"), vocabulary)
    return byte_pairs.decode_ids(encoded, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four leading components, one row per component."""
    whitened = whitening.whiten(_read(spark, data_dir, "embeddings"))
    return whitened.select("*", F.posexplode("whitened").alias("place", "along")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n",
        F.col("deviation").try_cast("bigint").alias("deviation"),  # null beyond 64 bits
        F.col("along").alias("whitened"), F.get("explained", "place").alias("explained"), "identity_error",
    )
