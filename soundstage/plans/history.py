"""Dated history of tracks and artists, and what follows from it.

The history keeps, for every id and moment of landing, the record that decided
then. Taking that record is a maximum, so batches can be merged in any order and
again. Periods in which nothing changed are derived from it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from soundstage.operators.numbering import ordered_row_number
from soundstage.plans.merge import ORDER_KEY, merge_state
from soundstage.plans.merged_catalog import PARTS, artist_rows, part_of, part_numbers, track_rows
from soundstage.session import materialize
from soundstage.sinks.versions import PART, VersionedTables


def periods(states: DataFrame, key: str | list[str], row: Column, time: str = "landed_at") -> DataFrame:
    """(key, row, valid_from, valid_to): the longest periods in which ``row`` stays the same.

    ``states`` has one row per key and time, valid until the key's next one. While
    ``row`` is null there is no period; the last one ends with null.
    """
    keys = [key] if isinstance(key, str) else key
    in_time = Window.partitionBy(*keys).orderBy("valid_from")
    changes = states.select(*keys, F.col(time).alias("valid_from"), row.alias("row")).withColumn(
        "before", F.lag("row").over(in_time)
    ).where(~F.col("row").eqNullSafe(F.col("before"))).drop("before")
    return changes.withColumn("valid_to", F.lead("valid_from").over(in_time)).where("row IS NOT NULL")


def merge_history(spark: SparkSession, root: str, raw_tracks: DataFrame, raw_artists: DataFrame, parts: int = PARTS) -> int:
    """Merge landed records into the tables TrackHistory and ArtistHistory below ``root``; returns the new version's number.

    Only the parts with ids of the batch are read and written. ``parts`` must be
    the same for all batches of a history.
    """
    store = VersionedTables(spark, root)
    current, tables, touched = store.tables(), {}, {}
    for name, id_col, raw, records in (
        ("Track", "TrackId", raw_tracks, track_rows(raw_tracks)), ("Artist", "ArtistId", raw_artists, artist_rows(raw_artists)),
    ):
        numbers = part_numbers(raw.select(part_of("id", parts)))
        stored = store.read(f"{name}Versions", numbers, tables=current)
        rows = (records if stored is None else stored.unionByName(records)).withColumn(PART, part_of(id_col, parts))
        # Rows of a part stay together from here on: periods are found where versions are merged, and no table is dealt out again.
        versions = merge_state(None, rows.repartition(PART), [PART, id_col, "landed_at"])
        tables[f"{name}Versions"] = store.write_parts(f"{name}Versions", _with_periods(versions, id_col), ("_begins", "_until"))
        tables[f"{name}History"] = tables[f"{name}Versions"].rows.where("_valid AND _begins").select(
            PART, "_values.*", F.col("landed_at").alias("valid_from"), F.col("_until").alias("valid_to")
        )
        touched |= {f"{name}Versions": numbers, f"{name}History": numbers}
    return store.publish(tables, touched, together=True)


def _with_periods(versions: DataFrame, id_col: str) -> DataFrame:
    """Add ``_begins``, whether a version differs from the one before, and ``_until``, when the next one that does lands."""
    in_time = f"OVER (PARTITION BY {PART}, {id_col} ORDER BY landed_at)"
    row = "if(_valid, _values, null)"
    return versions.withColumn("_begins", F.expr(f"NOT {row} <=> lag({row}) {in_time}")).withColumn(
        "_until", F.expr(f"lead(if(_begins, landed_at, null)) IGNORE NULLS {in_time}")
    )


def artist_lead_tracks(raw_tracks: DataFrame) -> DataFrame:
    """For every credited artist the most popular current track, and from when until when it was.

    Most tracks credit an artist to this day. Of these, the best at a moment is the
    best one so far. A credit that ended is cut into blocks of 1, 2, 4, ... numbered
    moments of landing. The best track of a block is a grouped minimum, and the best one
    at a moment the best of the few blocks around it; only moments within such a credit
    look there. So tracks are never compared in pairs, and an artist with very many
    tracks is aggregated before rows are shuffled.
    """
    # Only what decides a lead is compared and sent.
    state = F.struct(F.col("_values.Popularity").alias("Popularity"), F.array_sort(F.array_distinct("credits")).alias("credits"))
    rows = track_rows(raw_tracks).select("TrackId", *ORDER_KEY, F.when(F.col("_valid"), state).alias("state"))
    versions = merge_state(None, rows.repartition("TrackId"), ["TrackId", "landed_at"])
    credited = materialize(periods(versions, "TrackId", F.col("state")), "credit-periods")
    moments = credited.select(F.col("valid_from").alias("time")).unionAll(
        credited.where("valid_to IS NOT NULL").select("valid_to")
    ).distinct()
    moments = materialize(ordered_row_number(moments, [], ["time"], "moment"), "moments")
    levels = max(moments.count(), 1).bit_length()

    def number(time, name):
        return moments.select(F.col("time").alias(time), F.col("moment").alias(name))

    spans = materialize(
        credited.join(number("valid_from", "a"), "valid_from").join(number("valid_to", "b"), "valid_to", "left").select(
            F.explode("row.credits").alias("ArtistId"), "a", "b",
            # The smallest is the best: highest popularity, unknown ones last, then the smallest id.
            F.struct(F.col("row.Popularity").isNull().alias("unknown"), (-F.col("row.Popularity")).alias("below"), "TrackId").alias("track"),
        ).where("ArtistId != ''"), "credit-spans",
    )
    ended = spans.where("b IS NOT NULL")
    blocks = F.expr(f"""
        flatten(transform(
            transform(sequence(0, {levels}), l -> struct(
                l, shiftright(a + shiftleft(1L, l) - 1, l) AS first, shiftright(b, l) AS after
            )),
            s -> filter(array(
                if(s.first < s.after AND s.first % 2 = 1, struct(s.l AS level, s.first AS block), null),
                if(s.first < s.after AND s.after % 2 = 1, struct(s.l AS level, s.after - 1 AS block), null)
            ), x -> x IS NOT NULL)
        ))""")
    best = ended.select("ArtistId", "track", F.explode(blocks).alias("at")).groupBy("ArtistId", "at.level", "at.block").agg(
        F.min("track").alias("of_block")
    )
    points = materialize(_turning_points(spans, ended), "turning-points")
    around = points.where("open > 0").select(
        "ArtistId", "moment", "track", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")
    ).withColumn("block", F.expr("shiftright(moment, level)"))
    leads = around.join(best, ["ArtistId", "level", "block"], "left").groupBy("ArtistId", "moment").agg(
        F.min(F.least("track", "of_block")).alias("track")
    )
    dated = leads.unionByName(points.where("open = 0").select("ArtistId", "moment", "track")).join(moments, "moment")
    return periods(dated, "ArtistId", F.col("track"), "time").select(
        "ArtistId", "valid_from", "valid_to", "row.TrackId", (-F.col("row.below")).cast("int").alias("Popularity")
    )


def _turning_points(spans: DataFrame, ended: DataFrame) -> DataFrame:
    """(ArtistId, moment, track, open): the moments at which an artist's lead may change.

    ``track`` is the best so far of the credits without an end, ``open`` the number of
    those that last at the moment but end later.
    """
    events = spans.select("ArtistId", F.col("a").alias("moment"), F.when(F.col("b").isNull(), F.col("track")).alias("track"),
                          F.when(F.col("b").isNull(), 0).otherwise(1).alias("open"))
    events = events.unionAll(ended.select("ArtistId", "b", F.lit(None), F.lit(-1)))
    so_far = Window.partitionBy("ArtistId").orderBy("moment")
    points = events.groupBy("ArtistId", "moment").agg(F.min("track").alias("track"), F.sum("open").alias("open")).select(
        "ArtistId", "moment", F.min("track").over(so_far).alias("track"), F.sum("open").over(so_far).alias("open")
    )
    return points.withColumns({"track_before": F.lag("track").over(so_far), "open_before": F.lag("open").over(so_far)}).where(
        "open > 0 OR open_before > 0 OR NOT track <=> track_before"
    ).drop("track_before", "open_before")
