"""Landed record tables: one row per CSV record, every field kept as text.

A loader upstream may land CSV records into a table (Parquet here) instead of
keeping the files; these readers select the raw fields by name so that only
the columns a job needs are read from storage.
"""

from pyspark.sql import DataFrame, SparkSession

from soundstage.schemas import ARTIST_FIELDS, TRACK_FIELDS

LANDED_FIELDS = ["file_name", "line_no", "landed_at"]


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_track_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw track records: the twenty CSV fields plus file_name, line_no, landed_at."""
    return read_table(spark, data_dir, "track_rows").select(*TRACK_FIELDS, *LANDED_FIELDS)


def read_artist_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw artist records: the five CSV fields plus file_name, line_no, landed_at."""
    return read_table(spark, data_dir, "artist_rows").select(*ARTIST_FIELDS, *LANDED_FIELDS)


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV files held as whole texts: file_name, kind, landed_at, content."""
    return read_table(spark, data_dir, "csv_files")
