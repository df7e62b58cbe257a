"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents that it
keeps, with their columns; the last returns packed pieces. ``run`` writes what
a stage returns to the shared folder and reads it again for the next.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from soundstage.llm.exact_dedup import drop_exact_duplicates
from soundstage.llm.ngram_join import drop_near_copies
from soundstage.llm.packing import pack_documents
from soundstage.llm.quality import drop_low_quality
from soundstage.llm.source_mixing import mix_sources
from soundstage.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def keep_first_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-copies."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources fill their target shares, and shuffle them."""
    return mix_sources(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("near-copies", keep_first_of_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents below ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
