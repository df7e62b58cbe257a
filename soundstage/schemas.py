"""Column lists, stored table schemas and the limits the stored tables enforce."""

from pyspark.sql import types as T

# Raw CSV columns of a landed track file, in the loader's column order.
TRACK_FIELDS = [
    "id", "name", "popularity", "duration_ms", "explicit", "artists", "id_artists",
    "release_date", "danceability", "energy", "key", "loudness", "mode", "speechiness",
    "acousticness", "instrumentalness", "liveness", "valence", "tempo", "time_signature",
]

# Raw CSV columns of a landed artist file, in the loader's column order.
ARTIST_FIELDS = ["id", "followers", "genres", "name", "popularity"]

# Track fields parsed by their leading integer.
TRACK_INT_FIELDS = ["popularity", "duration_ms", "explicit", "key", "mode", "time_signature"]

# Artist fields parsed by their leading integer (0 when there is none).
ARTIST_INT_FIELDS = ["followers", "popularity"]

# The eight audio measures parsed by their leading decimal number.
AUDIO_FIELDS = [
    "energy", "loudness", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo",
]

# Columns that locate a raw record in its landed file.
SOURCE_FIELDS = ["file_name", "line_no"]

# Character limits of the stored columns.
TRACK_ID_MAX = 22
TRACK_NAME_MAX = 2000
ARTIST_ID_MAX = 22
ARTIST_NAME_MAX = 500
GENRE_NAME_MAX = 255

# Stored audio measures are numeric(18,10).
DECIMAL_TYPE = "decimal(18,10)"

TRACKS_SCHEMA = T.StructType([
    T.StructField("TrackId", T.StringType()),
    T.StructField("TrackName", T.StringType()),
    T.StructField("Popularity", T.IntegerType()),
    T.StructField("DurationMS", T.LongType()),
    T.StructField("Explicit", T.IntegerType()),
    T.StructField("ReleaseYear", T.ShortType()),
    T.StructField("ReleaseMonth", T.ShortType()),
    T.StructField("ReleaseDay", T.ShortType()),
    T.StructField("Danceability", T.StringType()),
    T.StructField("Energy", T.DecimalType(18, 10)),
    T.StructField("Key", T.IntegerType()),
    T.StructField("Loudness", T.DecimalType(18, 10)),
    T.StructField("Mode", T.IntegerType()),
    T.StructField("Speechiness", T.DecimalType(18, 10)),
    T.StructField("Acousticness", T.DecimalType(18, 10)),
    T.StructField("Instrumentalness", T.DecimalType(18, 10)),
    T.StructField("Liveness", T.DecimalType(18, 10)),
    T.StructField("Valence", T.DecimalType(18, 10)),
    T.StructField("Tempo", T.DecimalType(18, 10)),
    T.StructField("TimeSignature", T.IntegerType()),
])

TRACK_COLUMNS = [f.name for f in TRACKS_SCHEMA.fields]

ARTISTS_SCHEMA = T.StructType([
    T.StructField("ArtistId", T.StringType()),
    T.StructField("ArtistName", T.StringType()),
    T.StructField("Followers", T.IntegerType()),
    T.StructField("Popularity", T.IntegerType()),
])

TRACK_ARTISTS_SCHEMA = T.StructType([
    T.StructField("TrackArtistRelId", T.LongType()),
    T.StructField("TrackId", T.StringType()),
    T.StructField("ArtistId", T.StringType()),
])

ARTIST_GENRES_SCHEMA = T.StructType([
    T.StructField("ArtistGenreRelId", T.LongType()),
    T.StructField("ArtistId", T.StringType()),
    T.StructField("GenreName", T.StringType()),
])

REJECTS_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
    T.StructField("record", T.StringType()),
])

# Stored table names, in load order.
TABLE_NAMES = ["Tracks", "TrackArtists", "Artists", "ArtistGenres"]


def raw_schema(fields):
    """All-string schema of raw CSV fields plus the landed-file columns."""
    return T.StructType(
        [T.StructField(f, T.StringType()) for f in fields]
        + [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("landed_at", T.TimestampNTZType()),
        ]
    )


RAW_TRACKS_SCHEMA = raw_schema(TRACK_FIELDS)
RAW_ARTISTS_SCHEMA = raw_schema(ARTIST_FIELDS)
