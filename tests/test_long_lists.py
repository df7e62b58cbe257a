"""Parsing of texts at the edges: very long lists, control characters, trailing line breaks. All made up for the test."""

from soundstage.functions.parsing import list_literal, release_part


def test_long_and_unusual_genre_lists(spark):
    cases = {
        "['" + "x" * 100_000 + "']": ["x" * 100_000],
        "[" + ", ".join(f"'g{i}'" for i in range(20_000)) + "]": [f"g{i}" for i in range(20_000)],
        "['a\tb', \"c\nd\"]": ["a\tb", "c\nd"],
        "['a', 'b'": None,
        "[]": [],
    }
    rows = spark.createDataFrame([(k,) for k in cases], "genres string").select("genres", list_literal("genres")).collect()
    assert {r[0]: r[1] for r in rows} == cases


def test_date_parts_reject_line_breaks(spark):
    rows = spark.createDataFrame([("1999\n",), ("1999-07-04\r",), ("1999-07-04",)], "d string")
    got = rows.select(release_part("d", 0), release_part("d", 2)).collect()
    assert list(map(tuple, got)) == [(None, None), (1999, None), (1999, 4)]
