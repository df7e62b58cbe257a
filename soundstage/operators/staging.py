"""Type, clean and filter raw track and artist records into staged records.

Staging is one narrow projection per input: every field is parsed with the
built-in expressions of :mod:`soundstage.functions`, so a scan, its parsing and
the name/duration filter run in a single whole-stage-codegen span with no
shuffle. The same projection computes each record's broken validation rules,
so checking costs no second pass over the data.
"""

from pyspark.sql import DataFrame, functions as F

from soundstage.functions.parsing import (
    WS_CLASS,
    danceability_band,
    date_parts,
    edge_trim,
    empty_if_null,
    fits_int32,
    genre_tokens,
    leading_float,
    leading_int,
    list_literal,
    loader_list,
    release_part,
    release_parts_invalid,
    smallint_part,
    to_decimal10,
    too_long,
)
from soundstage.schemas import (
    ARTIST_FIELDS,
    ARTIST_ID_MAX,
    ARTIST_NAME_MAX,
    AUDIO_FIELDS,
    GENRE_NAME_MAX,
    TRACK_FIELDS,
    TRACK_ID_MAX,
    TRACK_INT_FIELDS,
    TRACK_NAME_MAX,
)

# Shortest track kept by the loader, in milliseconds.
MIN_DURATION_MS = 60000

STAGED_TRACK_COLUMNS = [
    "file_name", "line_no", "id", "name", "popularity", "duration_ms", "explicit",
    "artists", "id_artists", "release_year", "release_month", "release_day",
    "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo", "time_signature",
]

STAGED_ARTIST_COLUMNS = [
    "file_name", "line_no", "id", "name", "followers", "popularity", "genres",
]


def raw_record(fields) -> F.Column:
    """The raw fields of a source row joined with tabs (null written as empty)."""
    return F.concat_ws("\t", *[empty_if_null(f) for f in fields])


def reasons_column(rules: dict) -> F.Column:
    """Sorted names of the broken rules; ``rules`` maps a column name to its test.

    Each rule contributes a one-element or empty array and the arrays are
    concatenated in name order, so the result is sorted and distinct without
    a sort or a lambda (both of which would leave generated code).
    """
    empty = F.array().cast("array<string>")
    return F.concat(*[
        F.when(F.coalesce(rules[name], F.lit(False)), F.array(F.lit(name))).otherwise(empty)
        for name in sorted(rules)
    ])


# A credited id longer than the id column after trimming: an element of the
# cleaned id list (between commas) whose first and last non-blank characters
# are more than 22 characters apart.
LONG_LIST_ELEMENT = (
    r"(?:^|,)" + WS_CLASS + r"*[^," + WS_CLASS[1:-1] + r"][^,]{" + str(TRACK_ID_MAX - 1) + r",}"
    r"[^," + WS_CLASS[1:-1] + r"]"
)


def track_rules() -> dict:
    """Validation rule of every raw track column, over the parsed columns of ``parse_tracks``.

    A record breaks a rule when its value could not be stored in the track
    table's column: too long, not an integer, beyond 32 (or 64) bits, an
    impossible date part, or an audio measure with no decimal(18,10) value.
    """
    rules = {
        "id": too_long("id", TRACK_ID_MAX),
        "name": too_long("name", TRACK_NAME_MAX),
        "duration_ms": F.col("duration_ms").isNull(),
        "release_date": release_parts_invalid("_date_parts"),
        "id_artists": F.col("_id_list").rlike(LONG_LIST_ELEMENT),
    }
    for c in ("popularity", "explicit", "key", "mode", "time_signature"):
        rules[c] = F.col(c).isNull() | ~fits_int32(c)
    for c in AUDIO_FIELDS:
        rules[c] = to_decimal10(c).isNull()
    return rules


def parse_tracks(raw: DataFrame, keep=()) -> DataFrame:
    """Staged track columns plus ``reasons`` and ``record``, for every raw row (no filter).

    ``keep`` names raw columns passed through unchanged (such as landed_at).

    Two projections: the first parses every field once, the second derives
    the date parts and the broken rules from the parsed values. Each parsed
    value is referenced several times by the second, so the optimizer keeps
    them apart instead of re-parsing per reference.
    """
    parsed = raw.select(
        F.col("file_name"), F.col("line_no"),
        empty_if_null("id").alias("id"), empty_if_null("name").alias("name"),
        *[F.col(c) for c in keep],
        *[leading_int(c).alias(c) for c in TRACK_INT_FIELDS],
        *[leading_float(c).alias(c) for c in AUDIO_FIELDS],
        loader_list("artists").alias("artists"),
        F.translate(empty_if_null("id_artists"), "[]'", "").alias("_id_list"),
        date_parts("release_date").alias("_date_parts"),
        danceability_band("danceability").alias("danceability"),
        raw_record(TRACK_FIELDS).alias("record"),
    )
    derived = {
        "id_artists": F.split("_id_list", ",", -1),
        "release_year": smallint_part(F.get("_date_parts", 0)),
        "release_month": smallint_part(F.get("_date_parts", 1)),
        "release_day": smallint_part(F.get("_date_parts", 2)),
    }
    cols = [F.col(c) for c in STAGED_TRACK_COLUMNS[:4]]
    for name in STAGED_TRACK_COLUMNS[4:]:
        cols.append(derived[name].alias(name) if name in derived else F.col(name))
    reasons = reasons_column(track_rules())
    cols.append(reasons.alias("reasons"))
    # The raw text is only needed for rejected records; valid rows carry null.
    cols.append(F.when(F.size(reasons) > 0, F.col("record")).alias("record"))
    cols.extend(F.col(c) for c in keep)
    return parsed.select(*cols)


def keep_staged(parsed: DataFrame, minimum_ms: int = MIN_DURATION_MS) -> DataFrame:
    """The loader's track filter: a non-empty name and a duration of at least a minute.

    A whitespace-only name stays, and so does a duration that cannot be parsed.
    """
    d = F.col("duration_ms")
    return parsed.where((F.col("name") != "") & (d.isNull() | (d >= minimum_ms)))


def stage_tracks_checked(raw: DataFrame) -> DataFrame:
    """Staged tracks with their broken rules (``reasons``) and raw ``record``."""
    return keep_staged(parse_tracks(raw))


def stage_tracks(raw: DataFrame) -> DataFrame:
    """Type, clean and filter raw track records into staged tracks."""
    return stage_tracks_checked(raw).select(*STAGED_TRACK_COLUMNS)


def _defaulted_int(c) -> F.Column:
    """Leading integer, or 0 when the text has none (overflowing digits stay null)."""
    has_digits = F.regexp_extract(F.col(c), r"^[\s\p{Z}\x{FEFF}]*[+-]?[0-9]", 0) != ""
    return F.when(F.coalesce(has_digits, F.lit(False)), leading_int(c)).otherwise(F.lit(0).cast("bigint"))


def artist_rules() -> dict:
    """Validation rule of every staged artist column (over staged columns)."""
    return {
        "id": too_long("id", ARTIST_ID_MAX),
        "name": too_long("name", ARTIST_NAME_MAX),
        "followers": F.col("followers").isNull() | ~fits_int32("followers"),
        "popularity": F.col("popularity").isNull() | ~fits_int32("popularity"),
        "genres": F.col("genres").isNull()
        | F.exists("genres", lambda g: F.length(g) > GENRE_NAME_MAX),
    }


def stage_artists_checked(raw: DataFrame, keep=()) -> DataFrame:
    """Staged artists with ``genres_text`` and ``record`` (raw text).

    Rules are applied after the semi join, to credited artists only. ``keep``
    names raw columns passed through unchanged.
    """
    return raw.select(
        *[F.col(c) for c in keep],
        F.col("file_name"), F.col("line_no"),
        empty_if_null("id").alias("id"), empty_if_null("name").alias("name"),
        _defaulted_int("followers").alias("followers"),
        _defaulted_int("popularity").alias("popularity"),
        list_literal("genres").alias("genres"),
        empty_if_null("genres").alias("genres_text"),
        raw_record(ARTIST_FIELDS).alias("record"),
    )


def stage_artists(raw: DataFrame) -> DataFrame:
    """Type and clean raw artist records; nothing is dropped."""
    return stage_artists_checked(raw).select(*STAGED_ARTIST_COLUMNS)


def with_artist_reasons(staged: DataFrame) -> DataFrame:
    """Add the sorted broken artist rules as ``reasons`` (raw text kept for rejected rows only)."""
    reasons = reasons_column(artist_rules())
    return staged.withColumn("reasons", reasons).withColumn(
        "record", F.when(F.size("reasons") > 0, F.col("record"))
    )


def artist_versions(raw: DataFrame) -> DataFrame:
    """Every landed artist record with the Followers that it would be stored with, null if it is invalid."""
    checked = with_artist_reasons(stage_artists_checked(raw, keep=["landed_at"]))
    return checked.select(
        F.col("id").alias("ArtistId"), "landed_at", "file_name", "line_no",
        F.when(F.size("reasons") == 0, F.col("followers")).alias("Followers"),
    )


# --- single-concern operators over raw records -------------------------------

def coerce_integers(raw_tracks: DataFrame, raw_artists: DataFrame) -> DataFrame:
    """Leading integers of the integer fields of both raw tables, no defaults."""
    tracks = raw_tracks.select(
        F.lit("track").alias("entity"), "file_name", "line_no", "id",
        *[leading_int(c).alias(c) for c in TRACK_INT_FIELDS],
        F.lit(None).cast("bigint").alias("followers"),
    )
    artists = raw_artists.select(
        F.lit("artist").alias("entity"), "file_name", "line_no", "id",
        leading_int("popularity").alias("popularity"),
        *[F.lit(None).cast("bigint").alias(c) for c in TRACK_INT_FIELDS if c != "popularity"],
        leading_int("followers").alias("followers"),
    )
    return tracks.unionByName(artists)


def coerce_floats(raw_tracks: DataFrame) -> DataFrame:
    """Leading decimal numbers of the eight audio measures."""
    return raw_tracks.select(
        "file_name", "line_no", "id", *[leading_float(c).alias(c) for c in AUDIO_FIELDS]
    )


def band_danceability(raw_tracks: DataFrame) -> DataFrame:
    """Danceability band label of every raw track."""
    return raw_tracks.select(
        "file_name", "line_no", "id",
        danceability_band("danceability").alias("danceability_band"),
    )


def split_artist_lists(raw_tracks: DataFrame) -> DataFrame:
    """The artist-name and artist-id list fields as the loader splits them."""
    return raw_tracks.select(
        "file_name", "line_no", "id",
        loader_list("artists").alias("artists"), loader_list("id_artists").alias("id_artists"),
    )


def split_release_date(raw_tracks: DataFrame) -> DataFrame:
    """Year, month and day numbers of the raw release date, no calendar check."""
    return raw_tracks.select(
        "file_name", "line_no", "id",
        release_part("release_date", 0).alias("release_year"),
        release_part("release_date", 1).alias("release_month"),
        release_part("release_date", 2).alias("release_day"),
    )


def split_genres_tokens(raw_artists: DataFrame) -> DataFrame:
    """One row per space-separated token of the genre field, as the loader splits it."""
    return raw_artists.select(
        "file_name", "line_no", "id",
        F.posexplode(genre_tokens("genres")).alias("pos", "token"),
    ).select(
        "file_name", "line_no", "id",
        (F.col("pos") + 1).cast("int").alias("position"), edge_trim("token").alias("token"),
    )


def split_genres(raw_artists: DataFrame) -> DataFrame:
    """One row per whole genre; a malformed or empty field gives one row of nulls."""
    genres = list_literal("genres")
    # A malformed list becomes [null] so that posexplode_outer keeps one row for it.
    listed = F.when(genres.isNull(), F.array(F.lit(None).cast("string"))).otherwise(genres)
    return raw_artists.select(
        "file_name", "line_no", "id", genres.isNull().alias("_bad"),
        F.posexplode(listed).alias("pos", "genre"),
    ).select(
        "file_name", "line_no", "id",
        F.when(~F.col("_bad"), (F.col("pos") + 1).cast("int")).alias("position"),
        "genre",
    )


def default_artist_metrics(raw_artists: DataFrame) -> DataFrame:
    """Artist followers and popularity with 0 where the text has no leading integer."""
    return raw_artists.select(
        "file_name", "line_no", "id",
        _defaulted_int("followers").alias("followers"),
        _defaulted_int("popularity").alias("popularity"),
    )


def round_audio_features(raw_tracks: DataFrame) -> DataFrame:
    """The eight audio measures as decimal(18,10), rounded half away from zero."""
    return raw_tracks.select(
        "file_name", "line_no", "id",
        *[to_decimal10(leading_float(c)).alias(c) for c in AUDIO_FIELDS],
    )


def filter_named_tracks(raw_tracks: DataFrame) -> DataFrame:
    """Raw track records whose name is neither null nor empty."""
    return raw_tracks.where(F.col("name").isNotNull() & (F.col("name") != "")).select(
        "file_name", "line_no", "id", "name"
    )


def filter_min_duration(raw_tracks: DataFrame, minimum_ms: int = MIN_DURATION_MS) -> DataFrame:
    """Raw track records at least ``minimum_ms`` long, or whose duration cannot be parsed."""
    d = leading_int("duration_ms")
    return raw_tracks.select("file_name", "line_no", "id", d.alias("duration_ms")).where(
        F.col("duration_ms").isNull() | (F.col("duration_ms") >= minimum_ms)
    )


def credit_list_mismatch(staged_tracks: DataFrame) -> DataFrame:
    """Staged tracks whose name list and id list differ in length after splitting."""
    return staged_tracks.select(
        "file_name", "line_no", "id",
        F.size("artists").cast("int").alias("names"), F.size("id_artists").cast("int").alias("ids"),
    ).where(F.col("names") != F.col("ids"))
