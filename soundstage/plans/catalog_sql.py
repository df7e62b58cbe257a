"""Oracle SQL (DuckDB dialect) for the catalogue load, used to test the Spark plans.

The statements read the landed record tables registered as views named
``track_rows`` and ``artist_rows`` and restate each rule with SQL string,
list and window functions: a second, independent formulation of the same
semantics. ``CATALOG_CTES`` defines every intermediate table; the query
constants append one final SELECT each.
"""

# White space as JavaScript sees it (RE2 class): \s, vertical tab, Unicode separators, U+FEFF.
WS = r"[\t\n\x0B\f\r \p{Z}\x{FEFF}]"
INT_RE = r"^" + WS + r"*([+-]?[0-9]+)"
FLOAT_RE = r"^" + WS + r"*([+-]?(?:Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?))"
EDGE_RE = r"^" + WS + r"+|" + WS + r"+$"
QUOTED_RE = r"""(?:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")"""
LIST_RE = r"^\s*\[\s*(?:" + QUOTED_RE + r"(?:\s*,\s*" + QUOTED_RE + r")*)?\s*\]\s*$"


def _q(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def _int(c):
    return f"TRY_CAST(regexp_extract(coalesce({c}, ''), {_q(INT_RE)}, 1) AS BIGINT)"


def _float(c):
    return f"TRY_CAST(regexp_extract(coalesce({c}, ''), {_q(FLOAT_RE)}, 1) AS DOUBLE)"


def _trim(c):
    return f"regexp_replace({c}, {_q(EDGE_RE)}, '', 'g')"


def _dec(c):
    return f"TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(18,10))"


def _part(i):
    p = f"date_parts[{i}]"
    return f"CASE WHEN regexp_full_match({p}, '[+-]?[0-9]+') THEN TRY_CAST({p} AS SMALLINT) END"


_AUDIO = ["energy", "loudness", "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo"]
_TRACK_RAW = ["id", "name", "popularity", "duration_ms", "explicit", "artists", "id_artists", "release_date",
              "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness",
              "instrumentalness", "liveness", "valence", "tempo", "time_signature"]
_ARTIST_RAW = ["id", "followers", "genres", "name", "popularity"]


def _int32_bad(c):
    return f"({c} IS NULL OR {c} NOT BETWEEN -2147483648 AND 2147483647)"


def _reasons(rules):
    items = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in rules)
    return f"list_sort(list_filter([{items}], lambda x: x IS NOT NULL))"


_TRACK_RULES = [
    ("id", "length(rtrim(id, ' ')) > 22"),
    ("name", "length(rtrim(name, ' ')) > 2000"),
    ("duration_ms", "duration_ms IS NULL"),
    ("release_date", "((len(date_parts) >= 1 AND release_year IS NULL) OR (len(date_parts) >= 2 AND "
                     "release_month IS NULL) OR (len(date_parts) >= 3 AND release_day IS NULL))"),
    ("id_artists", f"len(list_filter(id_artists, lambda x: length({_trim('x')}) > 22)) > 0"),
] + [(c, _int32_bad(c)) for c in ("popularity", "explicit", "key", "mode", "time_signature")] + [
    (c, f"{_dec(c)} IS NULL") for c in _AUDIO
]

_ARTIST_RULES = [
    ("id", "length(rtrim(id, ' ')) > 22"),
    ("name", "length(rtrim(name, ' ')) > 500"),
    ("followers", _int32_bad("followers")),
    ("popularity", _int32_bad("popularity")),
    ("genres", "(genres IS NULL OR len(list_filter(genres, lambda g: length(g) > 255)) > 0)"),
]

_RECORD_T = " || chr(9) || ".join(f"coalesce(r.{c}, '')" for c in _TRACK_RAW)
_RECORD_A = " || chr(9) || ".join(f"coalesce(r.{c}, '')" for c in _ARTIST_RAW)


def _defaulted(c):
    has = f"regexp_matches(coalesce({c}, ''), {_q('^' + WS + '*[+-]?[0-9]')})"
    return f"CASE WHEN {has} THEN {_int(c)} ELSE 0 END"


_GENRES = (
    f"CASE WHEN regexp_full_match(coalesce(genres, ''), {_q(LIST_RE)}) THEN "
    f"list_transform(regexp_extract_all(genres, {_q(QUOTED_RE)}), "
    f"lambda x: {_trim('substring(x, 2, length(x) - 2)')}) END"
)

# Parsed tracks (every raw row), the staged subset, credited ids, credited
# artists, and the four stored tables with dense source-order relation ids.
CATALOG_CTES = f"""
WITH parsed_t0 AS (
  SELECT r.file_name, r.line_no, coalesce(r.id, '') AS id, coalesce(r.name, '') AS name,
    {", ".join(f"{_int('r.' + c)} AS {c}" for c in ("popularity", "duration_ms", "explicit", "key", "mode", "time_signature"))},
    string_split(regexp_replace(coalesce(r.artists, ''), '[\\[\\]'']', '', 'g'), ',') AS artists,
    string_split(regexp_replace(coalesce(r.id_artists, ''), '[\\[\\]'']', '', 'g'), ',') AS id_artists,
    string_split(coalesce(r.release_date, ''), '-') AS date_parts,
    {_float('r.danceability')} AS dance_value,
    {", ".join(f"{_float('r.' + c)} AS {c}" for c in _AUDIO)},
    {_RECORD_T} AS record
  FROM track_rows r
),
parsed_t AS (
  SELECT *, {_part(1)} AS release_year, {_part(2)} AS release_month, {_part(3)} AS release_day,
    CASE WHEN dance_value > 0.6 THEN 'High' WHEN dance_value >= 0.5 THEN 'Medium' ELSE 'Low' END AS danceability
  FROM parsed_t0
),
staged_t AS (
  SELECT *, {_reasons(_TRACK_RULES)} AS reasons
  FROM parsed_t
  WHERE name <> '' AND (duration_ms IS NULL OR duration_ms >= 60000)
),
credited AS (
  SELECT DISTINCT {_trim('x')} AS ArtistId FROM (SELECT unnest(id_artists) AS x FROM staged_t)
),
staged_a AS (
  SELECT r.file_name, r.line_no, coalesce(r.id, '') AS id, coalesce(r.name, '') AS name,
    {_defaulted('r.followers')} AS followers, {_defaulted('r.popularity')} AS popularity,
    {_GENRES.replace('genres', 'r.genres')} AS genres,
    {_RECORD_A} AS record
  FROM artist_rows r
),
credited_a AS (
  SELECT *, {_reasons(_ARTIST_RULES)} AS reasons
  FROM staged_a WHERE id IN (SELECT ArtistId FROM credited)
),
tracks AS (
  SELECT id AS TrackId, name AS TrackName, TRY_CAST(popularity AS INTEGER) AS Popularity,
    duration_ms AS DurationMS, TRY_CAST(explicit AS INTEGER) AS Explicit,
    release_year AS ReleaseYear, release_month AS ReleaseMonth, release_day AS ReleaseDay,
    danceability AS Danceability, {_dec('energy')} AS Energy, TRY_CAST(key AS INTEGER) AS Key,
    {_dec('loudness')} AS Loudness, TRY_CAST(mode AS INTEGER) AS Mode,
    {_dec('speechiness')} AS Speechiness, {_dec('acousticness')} AS Acousticness,
    {_dec('instrumentalness')} AS Instrumentalness, {_dec('liveness')} AS Liveness,
    {_dec('valence')} AS Valence, {_dec('tempo')} AS Tempo,
    TRY_CAST(time_signature AS INTEGER) AS TimeSignature
  FROM staged_t WHERE len(reasons) = 0
),
artists AS (
  SELECT id AS ArtistId, name AS ArtistName, TRY_CAST(followers AS INTEGER) AS Followers,
    TRY_CAST(popularity AS INTEGER) AS Popularity
  FROM credited_a WHERE len(reasons) = 0
),
ta_parents AS (
  SELECT file_name, line_no, id, id_artists,
    row_number() OVER (PARTITION BY file_name, line_no) AS copy_no
  FROM staged_t WHERE len(reasons) = 0
),
ta_rows AS (
  SELECT file_name, line_no, copy_no, id, unnest(id_artists) AS v, generate_subscripts(id_artists, 1) AS pos
  FROM ta_parents
),
track_artists AS (
  SELECT row_number() OVER (ORDER BY file_name, line_no, copy_no, pos) AS TrackArtistRelId,
    id AS TrackId, {_trim('v')} AS ArtistId
  FROM ta_rows
),
ag_parents AS (
  SELECT file_name, line_no, id, genres,
    row_number() OVER (PARTITION BY file_name, line_no) AS copy_no
  FROM credited_a WHERE len(reasons) = 0
),
ag_rows AS (
  SELECT file_name, line_no, copy_no, id, unnest(genres) AS v, generate_subscripts(genres, 1) AS pos
  FROM ag_parents
),
artist_genres AS (
  SELECT row_number() OVER (ORDER BY file_name, line_no, copy_no, pos) AS ArtistGenreRelId,
    id AS ArtistId, v AS GenreName
  FROM ag_rows
)
"""

STAGED_TRACKS_SQL = CATALOG_CTES + """
SELECT file_name, line_no, id, name, popularity, duration_ms, explicit, artists, id_artists,
  release_year, release_month, release_day, danceability, energy, key, loudness, mode, speechiness,
  acousticness, instrumentalness, liveness, valence, tempo, time_signature
FROM staged_t
"""

STAGED_ARTISTS_SQL = CATALOG_CTES + """
SELECT file_name, line_no, id, name, followers, popularity, genres FROM staged_a
"""

CREDITED_IDS_SQL = CATALOG_CTES + "SELECT ArtistId FROM credited"

CREDITED_ARTISTS_SQL = CATALOG_CTES + """
SELECT file_name, line_no, id, name, followers, popularity, genres FROM credited_a
"""

VALIDATION_SQL = CATALOG_CTES + """
SELECT 'track' AS entity, file_name, line_no, id, len(reasons) = 0 AS valid, reasons FROM staged_t
UNION ALL
SELECT 'artist', file_name, line_no, id, len(reasons) = 0, reasons FROM credited_a
"""

REJECTS_SQL = CATALOG_CTES + """
SELECT 'track' AS entity, file_name, line_no, id, reasons, record FROM staged_t WHERE len(reasons) > 0
UNION ALL
SELECT 'artist', file_name, line_no, id, reasons, record FROM credited_a WHERE len(reasons) > 0
"""

LOAD_COUNTS_SQL = CATALOG_CTES + """
SELECT (SELECT count(*) FROM staged_t) AS tracks, (SELECT count(*) FROM credited) AS distinct_artist_ids,
  (SELECT count(*) FROM credited_a) AS artists
"""

BRIDGE_IDS_SQL = CATALOG_CTES + """
SELECT 'TrackArtists' AS bridge, TrackArtistRelId AS RelId, TrackId AS ParentId, ArtistId AS Value
FROM track_artists
UNION ALL
SELECT 'ArtistGenres', ArtistGenreRelId, ArtistId, GenreName FROM artist_genres
"""

TABLE_COUNTS_SQL = CATALOG_CTES + """
SELECT 'Tracks' AS table_name, count(*) AS row_count FROM tracks
UNION ALL SELECT 'TrackArtists', count(*) FROM track_artists
UNION ALL SELECT 'Artists', count(*) FROM artists
UNION ALL SELECT 'ArtistGenres', count(*) FROM artist_genres
UNION ALL SELECT 'Rejects', (SELECT count(*) FROM staged_t WHERE len(reasons) > 0)
  + (SELECT count(*) FROM credited_a WHERE len(reasons) > 0)
"""

TRACK_FOLLOWER_TOTALS_SQL = CATALOG_CTES + """
, reach AS (SELECT ArtistId, sum(Followers) AS total FROM artists GROUP BY ArtistId)
, audience AS (SELECT TrackId, sum(total) AS total FROM track_artists JOIN reach USING (ArtistId) GROUP BY TrackId)
SELECT TrackId, TrackName, Popularity, Energy, Danceability, CAST(coalesce(sum(total), 0) AS BIGINT) AS Followers
FROM tracks LEFT JOIN audience USING (TrackId)
GROUP BY ALL
"""

FOLLOWED_TRACKS_SQL = CATALOG_CTES + """
SELECT DISTINCT * FROM tracks
WHERE TrackId IN (
  SELECT TrackId FROM track_artists WHERE ArtistId IN (SELECT ArtistId FROM artists WHERE Followers > 0)
)
"""

ANNUAL_TOP_ENERGY_SQL = CATALOG_CTES + """
, best AS (
  SELECT ReleaseYear, first({'name': TrackName, 'energy': Energy}
    ORDER BY Energy DESC NULLS FIRST, TrackId, TrackName) AS track
  FROM tracks GROUP BY ReleaseYear
)
SELECT track.name AS TrackName, ReleaseYear, track.energy AS Energy FROM best
ORDER BY ReleaseYear DESC NULLS FIRST
"""

RANK_TRACKS_BY_ENERGY_SQL = CATALOG_CTES + """
SELECT TrackId, TrackName, ReleaseYear, Energy,
  CAST(row_number() OVER (PARTITION BY ReleaseYear ORDER BY Energy DESC NULLS FIRST, TrackId, TrackName) AS INTEGER) AS PosId
FROM tracks
"""

ANNUAL_TOP_ENERGY_K_SQL = CATALOG_CTES + """
SELECT ReleaseYear, PosId, TrackId, TrackName, Energy FROM (
  SELECT TrackId, TrackName, ReleaseYear, Energy,
    CAST(row_number() OVER (PARTITION BY ReleaseYear ORDER BY Energy DESC NULLS FIRST, TrackId, TrackName) AS INTEGER) AS PosId
  FROM tracks
) WHERE PosId <= 3
"""

LEFT_JOIN_CREDITS_SQL = CATALOG_CTES + """
SELECT t.TrackId, t.TrackName, t.Popularity, t.Energy, t.Danceability, ta.ArtistId, a.Followers
FROM tracks t
LEFT JOIN track_artists ta ON t.TrackId = ta.TrackId
LEFT JOIN artists a ON ta.ArtistId = a.ArtistId
"""

INNER_JOIN_FOLLOWED_CREDITS_SQL = CATALOG_CTES + """
SELECT t.TrackId, t.TrackName, ta.ArtistId, a.Followers
FROM tracks t
JOIN track_artists ta ON t.TrackId = ta.TrackId
JOIN artists a ON ta.ArtistId = a.ArtistId
WHERE a.Followers > 0
"""

# --- single-field operators over raw records ----------------------------------

COERCE_INTEGERS_SQL = CATALOG_CTES + f"""
SELECT 'track' AS entity, r.file_name, r.line_no, r.id,
  {_int('r.popularity')} AS popularity, {_int('r.duration_ms')} AS duration_ms, {_int('r.explicit')} AS explicit,
  {_int('r.key')} AS key, {_int('r.mode')} AS mode, {_int('r.time_signature')} AS time_signature,
  CAST(NULL AS BIGINT) AS followers
FROM track_rows r
UNION ALL
SELECT 'artist', r.file_name, r.line_no, r.id, {_int('r.popularity')}, NULL, NULL, NULL, NULL, NULL,
  {_int('r.followers')}
FROM artist_rows r
"""

COERCE_FLOATS_SQL = f"""
SELECT file_name, line_no, id, {", ".join(f"{_float(c)} AS {c}" for c in _AUDIO)}
FROM track_rows
"""

BAND_DANCEABILITY_SQL = CATALOG_CTES + f"""
SELECT file_name, line_no, id,
  CASE WHEN {_float('danceability')} > 0.6 THEN 'High' WHEN {_float('danceability')} >= 0.5 THEN 'Medium'
       ELSE 'Low' END AS danceability_band
FROM track_rows
"""

SPLIT_ARTIST_LISTS_SQL = CATALOG_CTES + """
SELECT file_name, line_no, id,
  string_split(regexp_replace(coalesce(artists, ''), '[\\[\\]'']', '', 'g'), ',') AS artists,
  string_split(regexp_replace(coalesce(id_artists, ''), '[\\[\\]'']', '', 'g'), ',') AS id_artists
FROM track_rows
"""

SPLIT_RELEASE_DATE_SQL = CATALOG_CTES + f"""
SELECT file_name, line_no, id, {_part(1)} AS release_year, {_part(2)} AS release_month, {_part(3)} AS release_day
FROM (SELECT file_name, line_no, id, string_split(coalesce(release_date, ''), '-') AS date_parts FROM track_rows)
"""

SPLIT_GENRES_TOKENS_SQL = CATALOG_CTES + f"""
SELECT file_name, line_no, id, CAST(generate_subscripts(tokens, 1) AS INTEGER) AS position,
  {_trim('unnest(tokens)')} AS token
FROM (
  SELECT file_name, line_no, id,
    string_split(regexp_replace(regexp_replace(coalesce(genres, ''), '^([^\\[]*)\\[', '\\1'),
                                '^([^\\]]*)\\]', '\\1'), ' ') AS tokens
  FROM artist_rows
)
"""

SPLIT_GENRES_SQL = CATALOG_CTES + """
SELECT file_name, line_no, id, CAST(generate_subscripts(genres, 1) AS INTEGER) AS position, unnest(genres) AS genre
FROM staged_a WHERE genres IS NOT NULL
UNION ALL
SELECT file_name, line_no, id, NULL, NULL FROM staged_a WHERE genres IS NULL
"""

DEFAULT_ARTIST_METRICS_SQL = CATALOG_CTES + """
SELECT file_name, line_no, id, followers, popularity FROM staged_a
"""

ROUND_AUDIO_FEATURES_SQL = CATALOG_CTES + f"""
SELECT file_name, line_no, id, {", ".join(f"{_dec(c)} AS {c}" for c in _AUDIO)}
FROM parsed_t
"""

FILTER_NAMED_TRACKS_SQL = CATALOG_CTES + """
SELECT file_name, line_no, id, name FROM track_rows WHERE name IS NOT NULL AND name <> ''
"""

FILTER_MIN_DURATION_SQL = CATALOG_CTES + f"""
SELECT file_name, line_no, id, duration_ms FROM (
  SELECT file_name, line_no, id, {_int('duration_ms')} AS duration_ms FROM track_rows
) WHERE duration_ms IS NULL OR duration_ms >= 60000
"""

PROJECT_TRACKS_SQL = CATALOG_CTES + f"""
SELECT id AS TrackId, name AS TrackName, TRY_CAST(popularity AS INTEGER) AS Popularity,
  duration_ms AS DurationMS, TRY_CAST(explicit AS INTEGER) AS Explicit,
  release_year AS ReleaseYear, release_month AS ReleaseMonth, release_day AS ReleaseDay,
  danceability AS Danceability, {_dec('energy')} AS Energy, TRY_CAST(key AS INTEGER) AS Key,
  {_dec('loudness')} AS Loudness, TRY_CAST(mode AS INTEGER) AS Mode,
  {_dec('speechiness')} AS Speechiness, {_dec('acousticness')} AS Acousticness,
  {_dec('instrumentalness')} AS Instrumentalness, {_dec('liveness')} AS Liveness,
  {_dec('valence')} AS Valence, {_dec('tempo')} AS Tempo,
  TRY_CAST(time_signature AS INTEGER) AS TimeSignature
FROM staged_t
"""

PROJECT_ARTISTS_SQL = CATALOG_CTES + """
SELECT id AS ArtistId, name AS ArtistName, TRY_CAST(followers AS INTEGER) AS Followers,
  TRY_CAST(popularity AS INTEGER) AS Popularity
FROM credited_a
"""

BRIDGE_TRACK_ARTISTS_SQL = CATALOG_CTES + f"""
SELECT file_name, line_no, id AS TrackId, CAST(generate_subscripts(id_artists, 1) AS INTEGER) AS position,
  {_trim('unnest(id_artists)')} AS ArtistId
FROM staged_t
"""

BRIDGE_ARTIST_GENRES_SQL = CATALOG_CTES + """
SELECT file_name, line_no, id AS ArtistId, CAST(generate_subscripts(genres, 1) AS INTEGER) AS position,
  unnest(genres) AS GenreName
FROM credited_a WHERE genres IS NOT NULL
"""

CREDIT_LIST_MISMATCH_SQL = CATALOG_CTES + """
SELECT file_name, line_no, id, CAST(len(artists) AS INTEGER) AS names, CAST(len(id_artists) AS INTEGER) AS ids
FROM staged_t WHERE len(artists) <> len(id_artists)
"""

REJECT_REASON_COUNTS_SQL = CATALOG_CTES + """
SELECT entity, reason, count(*) AS records FROM (
  SELECT 'track' AS entity, unnest(reasons) AS reason FROM staged_t
  UNION ALL SELECT 'artist', unnest(reasons) FROM credited_a
) GROUP BY entity, reason
"""

FOLLOWER_TOTALS_UNVALIDATED_SQL = CATALOG_CTES + f"""
, all_tracks AS (
  SELECT id AS TrackId, name AS TrackName, TRY_CAST(popularity AS INTEGER) AS Popularity,
    {_dec('energy')} AS Energy, danceability AS Danceability FROM staged_t
), all_credits AS (
  SELECT id AS TrackId, {_trim('unnest(id_artists)')} AS ArtistId FROM staged_t
), all_artists AS (
  SELECT id AS ArtistId, TRY_CAST(followers AS INTEGER) AS Followers FROM credited_a
)
SELECT t.TrackId, t.TrackName, t.Popularity, t.Energy, t.Danceability,
  CAST(SUM(coalesce(a.Followers, 0)) AS BIGINT) AS Followers
FROM all_tracks t
LEFT JOIN all_credits ta ON t.TrackId = ta.TrackId
LEFT JOIN all_artists a ON ta.ArtistId = a.ArtistId
GROUP BY t.TrackId, t.TrackName, t.Popularity, t.Energy, t.Danceability
"""

# --- analytics over the stored tables -------------------------------------------

ORPHAN_CREDITS_SQL = CATALOG_CTES + """
SELECT ArtistId, count(*) AS credits, count(DISTINCT TrackId) AS tracks
FROM track_artists WHERE ArtistId NOT IN (SELECT ArtistId FROM artists)
GROUP BY ArtistId
"""

ARTIST_CREDIT_COUNTS_SQL = CATALOG_CTES + """
SELECT ArtistId, count(*) AS credits, count(DISTINCT TrackId) AS tracks,
  ArtistId IN (SELECT ArtistId FROM artists) AS known
FROM track_artists GROUP BY ArtistId
"""

_STORED_TRACK = ["TrackId", "TrackName", "Popularity", "DurationMS", "Explicit", "ReleaseYear", "ReleaseMonth",
                 "ReleaseDay", "Danceability", "Energy", "Key", "Loudness", "Mode", "Speechiness",
                 "Acousticness", "Instrumentalness", "Liveness", "Valence", "Tempo", "TimeSignature"]

DUPLICATE_TRACK_IDS_SQL = CATALOG_CTES + f"""
SELECT TrackId, sum(n) AS rows, count(*) AS variants FROM (
  SELECT TrackId, count(*) AS n FROM tracks GROUP BY {", ".join(_STORED_TRACK)}
) GROUP BY TrackId HAVING sum(n) >= 2
"""

DANCEABILITY_BAND_BY_YEAR_SQL = CATALOG_CTES + """
SELECT ReleaseYear, Danceability, count(*) AS tracks, count(DISTINCT TrackId) AS distinct_tracks
FROM tracks GROUP BY ReleaseYear, Danceability
"""

GENRE_TRACK_COUNTS_SQL = CATALOG_CTES + """
SELECT g.GenreName, count(DISTINCT g.ArtistId) AS artists,
  count(DISTINCT ta.TrackId) AS tracks
FROM artist_genres g LEFT JOIN track_artists ta ON g.ArtistId = ta.ArtistId
GROUP BY g.GenreName
"""

ARTIST_FOLLOWER_TIERS_SQL = CATALOG_CTES + """, tiers AS (
  SELECT ArtistId, CASE WHEN coalesce(max(Followers), 0) < 1 THEN 0
    ELSE CAST(10 ** (length(CAST(max(Followers) AS VARCHAR)) - 1) AS BIGINT) END AS tier_from
  FROM artists GROUP BY ArtistId
)
SELECT t.tier_from, count(DISTINCT t.ArtistId) AS artists, count(DISTINCT ta.TrackId) AS tracks,
  count(DISTINCT ta.TrackId) / nullif((SELECT count(DISTINCT TrackId) FROM tracks), 0) AS track_share
FROM tiers t LEFT JOIN track_artists ta ON t.ArtistId = ta.ArtistId
GROUP BY t.tier_from
"""

GENRE_ENERGY_PROFILE_SQL = CATALOG_CTES + """, members AS (
  SELECT DISTINCT g.GenreName, ta.TrackId FROM artist_genres g JOIN track_artists ta ON g.ArtistId = ta.ArtistId
), ranked AS (
  SELECT m.GenreName, t.Energy, row_number() OVER (PARTITION BY m.GenreName ORDER BY t.Energy NULLS LAST) AS place,
    count(t.Energy) OVER (PARTITION BY m.GenreName) AS n
  FROM members m JOIN tracks t ON m.TrackId = t.TrackId
)
SELECT g.GenreName, count(r.place) AS tracks, avg(CAST(r.Energy AS DOUBLE)) AS avg_energy,
  max(CASE WHEN r.place = (r.n + 3) // 4 THEN r.Energy END) AS q1,
  max(CASE WHEN r.place = (2 * r.n + 3) // 4 THEN r.Energy END) AS median,
  max(CASE WHEN r.place = (3 * r.n + 3) // 4 THEN r.Energy END) AS q3
FROM (SELECT DISTINCT GenreName FROM artist_genres) g LEFT JOIN ranked r ON g.GenreName = r.GenreName
GROUP BY g.GenreName
"""

GENRE_COOCCURRENCE_SQL = CATALOG_CTES + """
SELECT a.GenreName AS genre_a, b.GenreName AS genre_b, count(DISTINCT a.ArtistId) AS artists
FROM artist_genres a JOIN artist_genres b ON a.ArtistId = b.ArtistId AND a.GenreName < b.GenreName
GROUP BY a.GenreName, b.GenreName
"""

ARTIST_COLLABORATION_PAIRS_SQL = CATALOG_CTES + """
SELECT a.ArtistId AS artist_a, b.ArtistId AS artist_b, count(DISTINCT a.TrackId) AS tracks
FROM track_artists a JOIN track_artists b ON a.TrackId = b.TrackId AND a.ArtistId < b.ArtistId
WHERE a.ArtistId <> '' AND b.ArtistId <> ''
GROUP BY a.ArtistId, b.ArtistId
"""

TRACK_VERSION_HISTORY_SQL = f"""
SELECT id, count(*) AS records,
  count(DISTINCT ({", ".join(f"coalesce({c}, '')" for c in _TRACK_RAW)})) AS versions,
  count(DISTINCT file_name) AS files, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM track_rows GROUP BY id HAVING count(*) >= 2
"""

ARTIST_COVERAGE_SQL = CATALOG_CTES + """
, raw_ids AS (SELECT DISTINCT id FROM artist_rows)
SELECT (SELECT count(*) FROM raw_ids) AS artist_ids,
  (SELECT count(*) FROM raw_ids WHERE id IN (SELECT ArtistId FROM credited)) AS credited_artist_ids,
  (SELECT count(*) FROM raw_ids WHERE id NOT IN (SELECT ArtistId FROM credited)) AS uncredited_artist_ids,
  (SELECT count(*) FROM credited) AS credited_ids,
  (SELECT count(*) FROM credited WHERE ArtistId NOT IN (SELECT id FROM raw_ids)) AS unknown_credited_ids
"""

LATE_LANDED_FILES_SQL = r"""
WITH files AS (
  SELECT DISTINCT file_name, landed_at FROM (
    SELECT file_name, landed_at FROM track_rows UNION ALL SELECT file_name, landed_at FROM artist_rows
    UNION ALL SELECT file_name, landed_at FROM csv_files)
), dated AS (
  SELECT file_name, landed_at,
    TRY_CAST(strptime(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) AS path_date
  FROM files
)
SELECT file_name, path_date, landed_at,
  epoch_us(landed_at - CAST(path_date AS TIMESTAMP)) / 3.6e9 AS hours_late
FROM dated
WHERE path_date IS NOT NULL AND landed_at - CAST(path_date AS TIMESTAMP) >= INTERVAL 1 DAY
"""

PROFILE_RAW_COLUMNS_SQL = "\nUNION ALL\n".join(
    [
        f"""SELECT 'track_rows' AS table_name, '{c}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE coalesce({c}, '') = '') AS empty,
  {f"count(*) FILTER (WHERE coalesce({c}, '') <> '' AND {_int(c)} IS NULL)" if c in ("popularity", "duration_ms", "explicit", "key", "mode", "time_signature") else (f"count(*) FILTER (WHERE coalesce({c}, '') <> '' AND {_float(c)} IS NULL)" if c in _AUDIO + ["danceability"] else "CAST(NULL AS BIGINT)")} AS unparseable,
  count(DISTINCT CASE WHEN coalesce({c}, '') <> '' THEN {c} END) AS distinct_values
FROM track_rows"""
        for c in _TRACK_RAW
    ]
    + [
        f"""SELECT 'artist_rows', '{c}', count(*),
  count(*) FILTER (WHERE coalesce({c}, '') = ''),
  {f"count(*) FILTER (WHERE coalesce({c}, '') <> '' AND {_int(c)} IS NULL)" if c in ("followers", "popularity") else "CAST(NULL AS BIGINT)"},
  count(DISTINCT CASE WHEN coalesce({c}, '') <> '' THEN {c} END)
FROM artist_rows"""
        for c in _ARTIST_RAW
    ]
)

REJECTED_FILE_SUMMARY_SQL = CATALOG_CTES + """
SELECT entity, file_name, reason, count(*) AS records FROM (
  SELECT 'track' AS entity, file_name, unnest(reasons) AS reason FROM staged_t
  UNION ALL SELECT 'artist', file_name, unnest(reasons) FROM credited_a
) GROUP BY entity, file_name, reason
"""

EXPLICIT_SHARE_BY_YEAR_SQL = CATALOG_CTES + """
SELECT ReleaseYear, count(*) AS tracks, CAST(sum(CASE WHEN Explicit = 1 THEN 1 ELSE 0 END) AS BIGINT) AS explicit_tracks,
  sum(CASE WHEN Explicit = 1 THEN 1 ELSE 0 END) / count(*) AS explicit_share
FROM tracks GROUP BY ReleaseYear
"""

# --- streams: their final results equal the batch load over the complete tables ---

STREAM_REJECTS_SQL = CATALOG_CTES + """
SELECT file_name, line_no, id, reasons, record FROM staged_t WHERE len(reasons) > 0
"""

STREAM_TRACKS_SQL = CATALOG_CTES + "SELECT * FROM tracks"

DAILY_LANDED_COUNTS_SQL = r"""
SELECT table_name, path_date, count(*) AS records, count(DISTINCT file_name) AS files FROM (
  SELECT 'track_rows' AS table_name, file_name,
    TRY_CAST(strptime(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) AS path_date
  FROM track_rows
  UNION ALL
  SELECT 'artist_rows', file_name,
    TRY_CAST(strptime(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE)
  FROM artist_rows
) GROUP BY table_name, path_date
"""

# --- latest-version merges: the catalogue rules applied to each id's latest record ---

_LATEST = """latest_{t} AS (
  SELECT * FROM {table}
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
), """


def _over_latest(table: str, tag: str, ctes: str = CATALOG_CTES) -> str:
    ctes = ctes.replace("WITH parsed_t0 AS (", "WITH " + _LATEST.format(t=tag, table=table) + "parsed_t0 AS (", 1)
    return ctes.replace(f"FROM {table} r", f"FROM latest_{tag} r")


UPSERT_TRACKS_LATEST_SQL = _over_latest("track_rows", "t") + """
SELECT t.*, l.landed_at
FROM tracks t JOIN latest_t l ON t.TrackId = coalesce(l.id, '')
"""

UPSERT_ARTISTS_LATEST_SQL = _over_latest("artist_rows", "a") + f"""
SELECT s.id AS ArtistId, s.name AS ArtistName, TRY_CAST(s.followers AS INTEGER) AS Followers,
  TRY_CAST(s.popularity AS INTEGER) AS Popularity, l.landed_at
FROM (SELECT *, {_reasons(_ARTIST_RULES)} AS reasons FROM staged_a) s
JOIN latest_a l ON s.id = coalesce(l.id, '')
WHERE len(reasons) = 0
"""

STORED_TABLE_COUNTS_SQL = CATALOG_CTES + """
SELECT 'Tracks' AS table_name, count(*) AS row_count FROM tracks
UNION ALL SELECT 'TrackArtists', count(*) FROM track_artists
UNION ALL SELECT 'Artists', count(*) FROM artists
UNION ALL SELECT 'ArtistGenres', count(*) FROM artist_genres
"""

_VIEW_BODY = {
    "vw_TakeTrack": TRACK_FOLLOWER_TOTALS_SQL[len(CATALOG_CTES):],
    "vw_FollowedTrack": FOLLOWED_TRACKS_SQL[len(CATALOG_CTES):],
    "vw_AnnualEnergisingTrack": ANNUAL_TOP_ENERGY_SQL[len(CATALOG_CTES):].replace(
        "ORDER BY ReleaseYear DESC NULLS FIRST", ""),
}


def _alone(body: str) -> str:
    """A query body as a statement of its own: its first table expression needs WITH instead of a comma."""
    body = body.strip()
    return "WITH" + body[1:] if body.startswith(",") else body


VIEW_COUNTS_SQL = CATALOG_CTES + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS view_name, (SELECT count(*) FROM ({_alone(body)})) AS row_count"
    for name, body in _VIEW_BODY.items()
)

COLLABORATION_COMPONENTS_SQL = CATALOG_CTES + """
, vertices AS (SELECT DISTINCT ArtistId AS v FROM track_artists WHERE ArtistId <> ''),
edges AS (
  SELECT DISTINCT a.ArtistId AS src, b.ArtistId AS dst
  FROM track_artists a JOIN track_artists b ON a.TrackId = b.TrackId AND a.ArtistId <> b.ArtistId
  WHERE a.ArtistId <> '' AND b.ArtistId <> ''
),
reach AS (
  SELECT * FROM (
    WITH RECURSIVE r(v, c) AS (
      SELECT v, v FROM vertices
      UNION
      SELECT e.dst, r.c FROM r JOIN edges e ON r.v = e.src
    ) SELECT * FROM r
  )
),
labels AS (SELECT v, min(c) AS component FROM reach GROUP BY v)
SELECT v AS ArtistId, component, count(*) OVER (PARTITION BY component) AS size FROM labels
"""

TOP_CREDITED_ARTISTS_SQL = CATALOG_CTES + """
SELECT ArtistId, count(*) AS credits FROM track_artists WHERE ArtistId <> ''
GROUP BY ArtistId ORDER BY credits DESC, ArtistId LIMIT 20
"""

# The catalogue of the latest record of every id, as merging all landed records leaves it.
MERGED_CTES = _over_latest("track_rows", "t").replace(
    "WITH latest_t AS", "WITH " + _LATEST.format(t="a", table="artist_rows") + "latest_t AS", 1
).replace("FROM artist_rows r", "FROM latest_a r")

MERGED_FOLLOWER_TOTALS_SQL = MERGED_CTES + TRACK_FOLLOWER_TOTALS_SQL[len(CATALOG_CTES):]

REPEATED_RECORDINGS_SQL = MERGED_CTES + r"""
, artist_sets AS (
  SELECT TrackId, list_sort(list_distinct(list(ArtistId))) AS ids FROM track_artists WHERE ArtistId <> '' GROUP BY TrackId
),
titled AS (
  SELECT TrackId, ids,
    trim(regexp_replace(lower(TrackName), '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS title
  FROM tracks JOIN artist_sets USING (TrackId)
)
SELECT TrackId, min(TrackId) OVER same AS group_id, count(*) OVER same AS tracks FROM titled WHERE title <> ''
WINDOW same AS (PARTITION BY title, ids) QUALIFY count(*) OVER same > 1
"""

FOLLOWERS_AT_LANDING_SQL = CATALOG_CTES + f"""
, landings AS (SELECT DISTINCT file_name, line_no, landed_at FROM track_rows),
credits AS (
  SELECT file_name, line_no, id, landed_at, pos, {_trim('v')} AS ArtistId FROM (
    SELECT file_name, line_no, id, landed_at, unnest(id_artists) AS v, generate_subscripts(id_artists, 1) AS pos
    FROM (SELECT DISTINCT file_name, line_no, id, id_artists FROM staged_t WHERE len(reasons) = 0)
    JOIN landings USING (file_name, line_no)
  )
),
versions AS (
  SELECT DISTINCT id AS ArtistId, l.landed_at, file_name, line_no,
    CASE WHEN len(reasons) = 0 THEN CAST(followers AS BIGINT) END AS Followers
  FROM (SELECT *, {_reasons(_ARTIST_RULES)} AS reasons FROM staged_a)
  JOIN (SELECT DISTINCT file_name, line_no, landed_at FROM artist_rows) l USING (file_name, line_no)
),
known AS (
  SELECT c.*, v.Followers FROM credits c LEFT JOIN versions v ON c.ArtistId = v.ArtistId AND v.landed_at <= c.landed_at
  QUALIFY row_number() OVER (
    PARTITION BY c.file_name, c.line_no, c.pos ORDER BY v.landed_at DESC NULLS LAST, v.file_name DESC, v.line_no DESC
  ) = 1
)
SELECT file_name, line_no, id AS TrackId, landed_at, CAST(coalesce(sum(Followers), 0) AS BIGINT) AS Followers
FROM known GROUP BY ALL
"""

CATALOG_CUBE_SQL = CATALOG_CTES + """
, members AS (
  SELECT DISTINCT g.GenreName, ta.TrackId FROM artist_genres g JOIN track_artists ta ON g.ArtistId = ta.ArtistId
)
SELECT grouping(ReleaseYear) = 0 AS by_year, grouping(Danceability) = 0 AS by_band, true AS by_genre, ReleaseYear,
  Danceability, GenreName, count(*) AS tracks, count(DISTINCT TrackId) AS distinct_tracks
FROM tracks LEFT JOIN members USING (TrackId)
GROUP BY GROUPING SETS ((ReleaseYear, Danceability, GenreName), (ReleaseYear, GenreName), (Danceability, GenreName), (GenreName))
UNION ALL
SELECT grouping(ReleaseYear) = 0, grouping(Danceability) = 0, false, ReleaseYear, Danceability, NULL, count(*),
  count(DISTINCT TrackId)
FROM tracks GROUP BY CUBE (ReleaseYear, Danceability) HAVING count(*) > 0
"""
