"""Validation results and the quarantine side output.

Rules are evaluated in the staging projection (see
:mod:`soundstage.operators.staging`), so validating adds no pass over the
data: ``reasons`` is already on every staged row, and these operators only
select and label.
"""

from pyspark.sql import DataFrame, functions as F


class InvalidRecordsError(ValueError):
    """Raised in fail mode when some record breaks a rule; nothing has been written."""


def validate_rows(checked_tracks: DataFrame, checked_artists: DataFrame) -> DataFrame:
    """One row per staged track and credited artist: entity, source, id, valid, reasons."""
    def side(df, entity):
        return df.select(
            F.lit(entity).alias("entity"), "file_name", "line_no", "id",
            (F.size("reasons") == 0).alias("valid"), "reasons",
        )

    return side(checked_tracks, "track").unionByName(side(checked_artists, "artist"))


def quarantine_rejects(checked_tracks: DataFrame, checked_artists: DataFrame) -> DataFrame:
    """Records that break some rule, with their reasons and tab-joined raw fields."""
    def side(df, entity):
        return df.where(F.size("reasons") > 0).select(
            F.lit(entity).alias("entity"), "file_name", "line_no", "id", "reasons", "record",
        )

    return side(checked_tracks, "track").unionByName(side(checked_artists, "artist"))


def reject_reason_counts(validated: DataFrame) -> DataFrame:
    """Invalid records per entity and broken rule (a record counts under each of its rules)."""
    return (
        validated.where(~F.col("valid"))
        .select("entity", F.explode("reasons").alias("reason"))
        .groupBy("entity", "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )
