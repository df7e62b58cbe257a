"""Distributed numbering against a single-window brute force, over many partitions."""

from pyspark.sql import Window, functions as F

from soundstage.operators.numbering import number_parents, ordered_row_number


def test_ordered_row_number_spans_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        # Made-up rows: one group holds most rows, one key is null, sort keys tie often.
        df = spark.range(20000).select(
            F.when(F.col("id") % 10 < 7, F.lit(1)).when(F.col("id") % 10 < 9, F.lit(2))
            .otherwise(F.lit(None)).alias("g"),
            (F.col("id") * 7919 % 101).alias("score"), F.col("id").alias("tiebreak"),
        )
        order = [F.desc("score"), F.asc("tiebreak")]
        got = ordered_row_number(df, ["g"], order, "rn")
        assert got.rdd.getNumPartitions() >= 1
        expected = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
        assert sorted(map(tuple, got.select("g", "tiebreak", "rn").collect()), key=str) == \
            sorted(map(tuple, expected.select("g", "tiebreak", "rn").collect()), key=str)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_number_parents_matches_running_sum(spark):
    # Made-up parents in three files; line numbers cross the bucket boundary and repeat (copies).
    rows = []
    for f in ("a.csv", "b.csv", "c.csv"):
        for line in (2, 3, 3, 1 << 20, (1 << 20) + 5, 5 << 20):
            rows.append((f, line, ["x"] * (line % 4)))
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, ids array<string>").repartition(5)
    got = sorted((r.file_name, r.line_no, r._offset, len(r.ids)) for r in number_parents(df, "ids").collect())
    expected, total = [], 0
    for f, line, ids in sorted(rows, key=lambda r: (r[0], r[1])):
        expected.append((f, line, total, len(ids)))
        total += len(ids)
    assert got == sorted(expected)


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    from soundstage.operators.skew import salted_join

    # Made-up credits: key "hot" holds most rows, "none" has no match on the small side.
    big = spark.range(5000).select(
        F.when(F.col("id") % 3 != 0, F.lit("hot")).when(F.col("id") % 6 == 0, F.lit("none"))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("k"),
        F.col("id").cast("string").alias("t"),
    )
    small = spark.createDataFrame([("hot", 1), ("k3", 2), ("k9", 3), ("k9", 4)], "k string, v int")
    for how in ("inner", "left", "left_semi"):
        got = sorted(map(tuple, salted_join(big, small, "k", "t", how, share=0.01, salts=8).collect()), key=str)
        plain = sorted(map(tuple, big.join(small, "k", how).collect()), key=str)
        assert got == plain
