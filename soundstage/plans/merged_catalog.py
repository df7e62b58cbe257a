"""The whole catalogue kept current by merging landed records, one batch after another.

For every id the latest record decides, as in :mod:`soundstage.plans.merge`; a
track's record brings its credits and an artist's its genres. An artist is
stored while at least one track credits it, so the number of such tracks is
kept per artist and changed by what a batch adds and takes away.

All tables are cut into parts by a hash of the id they belong to. A batch reads
and rewrites only the parts with its own ids and with artists whose number of
crediting tracks it changed. One new version of all tables is then published,
so readers never see a half-merged batch, and one that stopped can run again.
"""

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from soundstage.functions.parsing import edge_trim
from soundstage.operators.projection import artist_projection, track_projection
from soundstage.operators.staging import parse_tracks, stage_artists_checked, with_artist_reasons
from soundstage.plans.merge import ORDER_KEY, merge_state, with_kept
from soundstage.session import materialize, scratch_tables
from soundstage.sinks.versions import PART, VersionedTables

# Parts per table: a small batch rewrites at least one of them, and a part is written by one task.
PARTS = 64
# Relation ids count within a part; so many fit into each.
IDS_PER_PART = 2 ** 40

TRACK_STATE, ARTIST_STATE, CREDITED = "TrackRecords", "ArtistRecords", "CreditedArtists"
WITHDRAWN = "WithdrawnFiles"


def merge_batch(spark: SparkSession, root: str, raw_tracks: DataFrame, raw_artists: DataFrame, parts: int = PARTS) -> int:
    """Merge landed records into the catalogue below ``root``; returns the new version's number.

    Batches may come in any order and again. ``parts`` must be the same for all
    batches of a catalogue.
    """
    store = VersionedTables(spark, root)
    with scratch_tables():
        tables, touched = _merged(store, raw_tracks, raw_artists, parts)
        return store.publish(tables, touched, together=True)


def withdraw_files(spark: SparkSession, root: str, raw_tracks: DataFrame, raw_artists: DataFrame, file_names: DataFrame,
                   parts: int = PARTS) -> int:
    """Bring the catalogue to the state it would have if some files had never landed; returns the new version's number.

    ``raw_tracks`` and ``raw_artists`` are all landed records: parts with affected ids are
    built anew from the remaining ones, which takes no join by id. ``file_names`` has one column.
    Files withdrawn earlier stay withdrawn; unknown ones change nothing.
    """
    store = VersionedTables(spark, root)
    with scratch_tables():
        files, earlier = file_names.toDF("file_name"), store.read(WITHDRAWN)
        files = materialize((files if earlier is None else files.unionAll(earlier)).distinct(), "withdrawn-files")
        remaining, affected = [], []
        for raw in (raw_tracks, raw_artists):
            affected.append(part_numbers(raw.join(files, "file_name", "left_semi").select(part_of("id", parts))))
            remaining.append(raw.join(files, "file_name", "left_anti"))
        tables, touched = _merged(store, *remaining, parts, renew=affected)
        return store.publish(tables | {WITHDRAWN: files}, touched, together=True)


def changed_rows(spark: SparkSession, root: str, before: int, after: int) -> DataFrame:
    """(entity, id, change) for each track and artist whose stored row differs between two versions.

    ``change`` is removed, restored or reverted (in both versions, but different).
    Parts that the versions share are not read, and rows are compared by their SHA-256.
    """
    store, found = VersionedTables(spark, root), None
    old, new = store.tables(before), store.tables(after)
    for entity, name, id_col in (("track", "Tracks", "TrackId"), ("artist", "Artists", "ArtistId")):
        folders = old[name]["parts"], new[name]["parts"]
        parts = {int(p) for p in folders[0] | folders[1] if folders[0].get(p) != folders[1].get(p)}
        rows = [
            store.read(name, parts, tables=t).select(F.col(id_col).alias("id"), F.unhex(F.sha2(F.to_json(F.struct("*")), 256)).alias(c))
            for t, c in ((old, "was"), (new, "is"))
        ]
        changes = rows[0].join(rows[1], "id", "full").where(~F.col("was").eqNullSafe(F.col("is"))).select(
            F.lit(entity).alias("entity"), "id",
            F.when(F.col("is").isNull(), "removed").when(F.col("was").isNull(), "restored").otherwise("reverted").alias("change"),
        )
        found = changes if found is None else found.unionAll(changes)
    return found


def _merged(store: VersionedTables, raw_tracks: DataFrame, raw_artists: DataFrame, parts: int, renew=None) -> tuple[dict, dict]:
    """The changed parts of every table, and which parts of it they replace.

    ``renew`` holds the numbers of the parts of tracks and of artists to be built from the
    given records alone; without it, these are merged with the stored ones.
    """
    current = store.tables()

    def part(id_col):
        return part_of(id_col, parts)

    def stored(name, touched):
        return store.read(name, touched, tables=current)

    def within(raw, numbers):
        return raw.where(part("id").isin(sorted(numbers)))

    track_parts = renew[0] if renew else part_numbers(raw_tracks.select(part("id")))
    before = stored(TRACK_STATE, track_parts)
    tracks = track_rows(within(raw_tracks, track_parts) if renew else raw_tracks)
    tracks = (tracks if renew or before is None else before.unionByName(tracks)).select("*", part("TrackId"))
    # Rows of a part stay together from here on, so that no table is dealt out again to be written.
    tracks = merge_state(None, tracks.repartition(PART), [PART, "TrackId"])
    state = store.write_parts(TRACK_STATE, tracks.withColumn("_earlier", _earlier("TrackId", "credits")), ("_earlier",))
    tracks = state.rows
    change = _credited(tracks, 1) if before is None else _credited(tracks, 1).unionAll(_credited(before, -1))
    change = materialize(_summed(change).where("tracks != 0"), "credit-changes")

    artist_parts = part_numbers(change.select(part("ArtistId"))) | (renew[1] if renew else part_numbers(raw_artists.select(part("id"))))
    artists = artist_rows(within(raw_artists, artist_parts) if renew else raw_artists)
    known = None if renew else stored(ARTIST_STATE, artist_parts)
    artists = artists if known is None else known.unionByName(artists)
    columns = [c for c in artists.columns if c not in ["ArtistId", *ORDER_KEY]]
    counted = stored(CREDITED, artist_parts)
    rows = artists.select("ArtistId", F.struct(*ORDER_KEY, *columns).alias("record")).unionByName(
        change if counted is None else change.unionByName(counted), allowMissingColumns=True
    ).select("*", part("ArtistId"))
    merged = rows.repartition(PART).groupBy(PART, "ArtistId").agg(F.max("record").alias("record"), F.sum("tracks").alias("tracks"))
    merged = materialize(merged.withColumn("_earlier", _earlier("ArtistId", "record.genres")), "merged-artists")

    good_tracks = tracks.where("_valid")
    good_artists = merged.where("record._valid AND tracks > 0")
    by_track = {
        TRACK_STATE: state,
        "Tracks": good_tracks.select("_values.*", PART),
        "TrackArtists": _relations(good_tracks, "TrackArtistRelId", "TrackId", "credits", "ArtistId"),
    }
    by_artist = {
        ARTIST_STATE: merged.where("record IS NOT NULL").select("ArtistId", "record.*", PART),
        CREDITED: merged.where("tracks > 0").select("ArtistId", "tracks", PART),
        "Artists": good_artists.select("record._values.*", PART),
        "ArtistGenres": _relations(good_artists, "ArtistGenreRelId", "ArtistId", "record.genres", "GenreName"),
    }
    return by_track | by_artist, dict.fromkeys(by_track, track_parts) | dict.fromkeys(by_artist, artist_parts)


def part_of(id_col: str, parts: int):
    """The part that an id's rows belong to."""
    return F.pmod(F.xxhash64(id_col), F.lit(parts)).cast("int").alias(PART)


def track_rows(raw: DataFrame) -> DataFrame:
    """Every track record: whether it is kept and valid, its columns and its credits."""
    return with_kept(parse_tracks(raw, keep=["landed_at"])).select(
        F.col("id").alias("TrackId"), *ORDER_KEY, "_kept", (F.col("_kept") & (F.size("reasons") == 0)).alias("_valid"),
        F.struct(*track_projection()).alias("_values"), F.transform("id_artists", edge_trim).alias("credits"),
    )


def artist_rows(raw: DataFrame) -> DataFrame:
    """Every artist record: whether it is valid, its columns and its genres."""
    checked = with_artist_reasons(stage_artists_checked(raw, keep=["landed_at"]))
    return checked.select(
        F.col("id").alias("ArtistId"), *ORDER_KEY, (F.size("reasons") == 0).alias("_valid"),
        F.struct(*artist_projection()).alias("_values"), "genres",
    )


def track_records(raw: DataFrame, key="id") -> DataFrame:
    """Per track id (or other ``key`` of the landed records) its latest record, as in :func:`track_rows`."""
    return track_rows(merge_state(None, raw, key))


def _credited(tracks: DataFrame, sign: int) -> DataFrame:
    """(ArtistId, tracks): the kept tracks that credit each artist, counted with a sign."""
    return _summed(tracks.where("_kept").select(
        F.explode(F.array_distinct("credits")).alias("ArtistId"), F.lit(sign).cast("bigint").alias("tracks")
    ))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("ArtistId").agg(F.sum("tracks").alias("tracks"))


def part_numbers(numbers: DataFrame) -> set[int]:
    """The distinct part numbers in a column; there are no more than parts."""
    return {r[0] for r in numbers.distinct().collect()}


def _earlier(id_col: str, list_col: str):
    """How many list elements the ids before this one have in its part."""
    before = Window.partitionBy(PART).orderBy(id_col).rowsBetween(Window.unboundedPreceding, -1)
    size = F.when(F.col(list_col).isNotNull(), F.size(list_col)).otherwise(0)
    return F.coalesce(F.sum(size).over(before), F.lit(0)).cast("bigint")


def _relations(parents: DataFrame, rel_id: str, id_col: str, list_col: str, value: str) -> DataFrame:
    """One row per list element, with a number that is unique and lies in the range of the parent's part."""
    rows = parents.select(id_col, PART, "_earlier", F.posexplode(list_col).alias("_at", value))
    number = F.col(PART) * F.lit(IDS_PER_PART) + F.col("_earlier") + F.col("_at") + 1
    return rows.select(number.cast("bigint").alias(rel_id), id_col, value, PART)
