"""Column expressions that parse raw CSV text the way the catalogue loader does.

Every function takes and returns a ``Column`` built only from Spark's built-in
functions, so the parsing runs inside whole-stage code generation on the
executors; no Python runs per row.
"""

from pyspark.sql import Column, functions as F

# White space as JavaScript's trim and number parsers see it: Java's \s, every
# Unicode separator (Zs, Zl, Zp) and the byte-order mark U+FEFF.
WS_CLASS = r"[\s\p{Z}\x{FEFF}]"

# Leading optionally signed base-10 integer after leading white space.
INT_PREFIX = r"^" + WS_CLASS + r"*([+-]?[0-9]+)"

# Leading optionally signed decimal number (digits with optional point and
# fraction, or point and digits) with optional exponent, or Infinity.
FLOAT_PREFIX = (
    r"^" + WS_CLASS + r"*([+-]?(?:Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?))"
)

# White space at either end of a string.
EDGE_SPACE = r"^" + WS_CLASS + r"+|" + WS_CLASS + r"+$"

# A whole optionally signed base-10 integer.
WHOLE_INT = r"^[+-]?[0-9]+\z"

# The first '[' and the first ']' of a genre field.
FIRST_OPEN = r"^([^\[]*)\["
FIRST_CLOSE = r"^([^\]]*)\]"

# A bracketed list literal of quoted strings: ['a', "b's"], [] or [ 'x' ]. Possessive
# repetition keeps the matcher's stack flat for names and lists of any length.
_QUOTED = r"""(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
LIST_LITERAL = r"(?s)^\s*\[\s*(?:" + _QUOTED + r"(?:\s*,\s*" + _QUOTED + r")*+)?\s*\]\s*\z"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_if_null(c) -> Column:
    """A null field counts as the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def leading_int(c) -> Column:
    """Leading optionally signed integer as bigint; null when absent or beyond 64 bits.

    '12.9' is 12, '7x' is 7, '1e3' is 1 and '0x1A' is 0.
    """
    return F.regexp_extract(_col(c), INT_PREFIX, 1).try_cast("bigint")


def leading_float(c) -> Column:
    """Longest leading decimal number (or Infinity) as double; null when absent.

    NaN is never produced, so comparisons on the result behave like the
    loader's comparisons on a parsed number.
    """
    return F.regexp_extract(_col(c), FLOAT_PREFIX, 1).try_cast("double")


def danceability_band(c) -> Column:
    """'High' above 0.6, 'Medium' from 0.5 to 0.6 inclusive, otherwise 'Low'."""
    x = leading_float(c)
    return F.when(x > 0.6, F.lit("High")).when(x >= 0.5, F.lit("Medium")).otherwise(F.lit("Low"))


def edge_trim(c) -> Column:
    """Remove white space (including Unicode separators and U+FEFF) at both ends."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def loader_list(c) -> Column:
    """Delete every '[', ']' and apostrophe, then split on commas without trimming.

    Never empty: '[]' and the empty text give one empty element.
    """
    return F.split(F.translate(empty_if_null(c), "[]'", ""), ",", -1)


def date_parts(c) -> Column:
    """The raw release date split on every '-'."""
    return F.split(empty_if_null(c), "-", -1)


def smallint_part(part: Column) -> Column:
    """A date part read as a whole signed integer fitting a smallint, else null."""
    return F.when(part.rlike(WHOLE_INT), part.try_cast("smallint"))


def release_part(c, index: int) -> Column:
    """Year (0), month (1) or day (2) of a raw release date; null when absent or invalid."""
    return smallint_part(F.get(date_parts(c), index))


def release_parts_invalid(parts) -> Column:
    """True when one of the first three present date parts is not a whole smallint."""
    parts = _col(parts)
    bad = [
        (F.size(parts) > i) & smallint_part(F.get(parts, i)).isNull()
        for i in range(3)
    ]
    return bad[0] | bad[1] | bad[2]


def release_date_invalid(c) -> Column:
    """True when one of the first three present parts of a raw date is not a whole smallint."""
    return release_parts_invalid(date_parts(c))


def list_literal(c) -> Column:
    """Whole elements of a quoted list literal, each trimmed; null when malformed.

    "['dance pop', \"children's music\"]" gives ['dance pop', "children's music"],
    '[]' gives an empty array, and empty, null or malformed text gives null.
    """
    col = _col(c)
    parsed = F.from_json(
        col, "array<string>",
        {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true",
         "allowUnquotedControlChars": "true"},
    )
    return F.when(col.rlike(LIST_LITERAL), F.transform(parsed, edge_trim))


def genre_tokens(c) -> Column:
    """The loader's literal genre split: drop the first '[' and first ']', split on spaces."""
    stripped = F.regexp_replace(
        F.regexp_replace(empty_if_null(c), FIRST_OPEN, "$1"), FIRST_CLOSE, "$1"
    )
    return F.split(stripped, " ", -1)


def to_decimal10(c) -> Column:
    """Round half away from zero to ten places as decimal(18,10); null if infinite or >= 1e8."""
    return _col(c).try_cast("decimal(18,10)")


def fits_int32(c) -> Column:
    """True when a bigint lies in the 32-bit integer range (null stays null)."""
    col = _col(c)
    return col.between(INT32_MIN, INT32_MAX)


def too_long(c, limit: int) -> Column:
    """True when text exceeds ``limit`` code points, ignoring excess trailing spaces.

    Fixed and varying character columns accept a longer value whose excess
    characters are all spaces (they are cut off), so only the length without
    trailing spaces is compared.
    """
    return F.length(F.rtrim(_col(c))) > limit
