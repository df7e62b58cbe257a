"""Near-copies of documents: word n-gram sets joined by Jaccard similarity through parity sketches.

Two sets with similarity t or more differ in at most (1-t)/(1+t) of their joint
size. Each set is dealt by hash into more blocks than such a pair can differ
in, so the pair has equal blocks. A block is summarised by the XOR of its
members' hashes: a parity sketch, in which equal members of two sets cancel and
every differing one shows at most once. Documents meet where a block's summary
is equal, which is an ordinary join on one number.

The number of blocks depends on the size, so sets are grouped in size bands;
one near the start of a band is also sketched for the band below the start.
Before two texts are compared, a second sketch of 1,024 parity bits must agree:
its Hamming distance never exceeds the number of differing members. Long texts
have a wider one of the same kind, read only for the pairs that are left.

Sets that are equal are joined once, by their first document. Large groups of
near-copies are first linked through hubs: every block names one member, each
document links to the member that most of its blocks name, and this is
repeated with other members between the groups that form. Then only documents
that are still in different groups are paired.
"""

import math
from functools import lru_cache, reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from soundstage.llm.components import merge_components, tree_roots
from soundstage.session import materialize, scratch_tables

WORDS = 5
PERCENT = 80
BAND_GROWTH = 1.5
SKETCH_LONGS = 16
# Times that documents are linked to one member of each of their blocks before the rest are paired.
HUB_TURNS = 2
# Passes in which the remaining documents are paired, and in which the pairs' texts are compared: the disk holds one
# pass's sketches or texts at a time.
PASSES, TEXT_PASSES = 4, 2

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_set(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words of a text.

    Words are separated by ASCII white space; A-Z count as a-z. A text with
    fewer words has one run, a text without words none.
    """
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(h))
    runs = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        runs = _mix(runs * _ODD + h[i:len(h) - size + 1 + i])
    return np.unique(runs)


@lru_cache(None)
def _band(number: int, percent: int) -> tuple[int, int, int]:
    """(smallest size sketched for the band, blocks, blocks a pair may have equal only because both are empty)."""
    low, high = math.ceil(BAND_GROWTH ** number), math.ceil(BAND_GROWTH ** (number + 1))
    least = -(-low * percent // 100)
    differ = (100 - percent) * 2 * max(high - 1, low) // (100 + percent)
    spare = int(1.5 * (differ + 1) * math.exp(-least / (differ + 1))) + 1 if differ else 0
    return least, differ + 1 + spare, spare


def block_keys(members: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """One number per block of a set; sets similar by ``percent`` have one in common.

    A block without members says little and is left out, unless a set has so
    many that a similar pair might have no other block in common.
    """
    size, keys = len(members), []
    number = max(0, int(math.log(size, BAND_GROWTH)) - 1) if size else 0
    while size:
        low, high = math.ceil(BAND_GROWTH ** number), math.ceil(BAND_GROWTH ** (number + 1))
        least, blocks, spare = _band(number, percent)
        if size < least:
            break
        if size < high and high > low:
            of = (members >> np.uint64(32)) % np.uint64(blocks)
            order = np.argsort(of, kind="stable")
            held, starts = np.unique(of[order], return_index=True)
            summary = np.zeros(blocks, np.uint64)
            summary[held.astype(np.int64)] = np.bitwise_xor.reduceat(_mix(members[order]), starts)
            labelled = _mix(summary + _mix(np.arange(blocks, dtype=np.uint64) + np.uint64(number << 40)))
            keys.append(labelled if blocks - len(held) > spare else labelled[held.astype(np.int64)])
        number += 1
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def parity_bits(members: np.ndarray) -> np.ndarray:
    """1,024 bits, each the parity of the members that hash to it."""
    seen = np.bincount((members & np.uint64(64 * SKETCH_LONGS - 1)).astype(np.int64), minlength=64 * SKETCH_LONGS)
    return np.packbits((seen & 1).astype(np.uint8)).view(np.int64)


def wide_parity_bits(members: np.ndarray) -> np.ndarray:
    """Parities as in ``parity_bits``, at least four for each member, so that they tell long texts apart too."""
    width = max(64 * SKETCH_LONGS, 1 << (4 * len(members)).bit_length())
    seen = np.bincount((members & np.uint64(width - 1)).astype(np.int64), minlength=width)
    return np.packbits((seen & 1).astype(np.uint8), bitorder="little")


def parity_distance(bits: np.ndarray, other: np.ndarray) -> int:
    """Differing bits of two wide sketches; the wider one is folded to the width of the other."""
    while len(bits) != len(other):
        if len(bits) < len(other):
            bits, other = other, bits
        bits = bits[:len(bits) // 2] ^ bits[len(bits) // 2:]
    return int(np.bitwise_count(bits ^ other).sum())


def _sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches):
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch.column("text")]
            keys = [block_keys(s, percent).view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array(map(len, sets), pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array(keys, pa.list_(pa.int64())),
                pa.array([parity_bits(s) for s in sets], pa.list_(pa.int64())),
                pa.array([wide_parity_bits(s).tobytes() for s in sets], pa.binary()),
            ], names=["doc_id", "n", "set_id", "keys", "bits", "wide"])

    return docs.mapInArrow(
        sketch, f"doc_id {kind}, n bigint, set_id binary, keys array<bigint>, bits array<bigint>, wide binary"
    )


def _close(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose wide sketches allow a similarity of ``percent``; no similar pair is lost."""
    kind = sketches.schema["doc_id"].dataType.simpleString()
    wide = _named_in(pairs, sketches.select("doc_id", "n", "wide"))
    for end in ("a", "b"):
        pairs = pairs.join(wide.toDF(end, f"n_{end}", f"wide_{end}"), end)

    def compare(batches):
        for batch in batches:
            columns = [batch.column(c) for c in ("n_a", "n_b", "wide_a", "wide_b")]
            keep = []
            for n, m, x, y in zip(*columns):
                apart = parity_distance(np.frombuffer(x.as_py(), np.uint8), np.frombuffer(y.as_py(), np.uint8))
                keep.append(apart * (100 + percent) <= (n.as_py() + m.as_py()) * (100 - percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(compare, f"a {kind}, b {kind}")


def _named_in(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a pair names, so that no others are shuffled with their texts or sketches."""
    return docs.join(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "doc_id", "left_semi")


def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int, part: str = "true") -> DataFrame:
    """The (a, b) of ``pairs``, a written table, whose whole texts are similar enough; ``part`` may choose some by ``a``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    pairs = pairs.where(part)
    docs = _named_in(pairs, docs)
    texts = pairs.join(docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").join(
        docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")).where(part), "a"
    ).select("a", "b", "text_a", "text_b")

    def compare(batches):
        cached = lru_cache(64)(lambda text: shingle_set(text, words))
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("text_a"), batch.column("text_b")):
                x, y = cached(x.as_py()), cached(y.as_py())
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return texts.mapInArrow(compare, f"a {kind}, b {kind}")


def near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Documents are linked when the Jaccard similarity of their sets of
    ``words``-word runs is at least ``percent`` per cent; ``component_id`` is the
    smallest id that links reach, the document's own included. Null, empty and
    blank texts have no runs and link with nothing. Rows with a null id link with
    nothing either and have a null component. Repeated rows repeat their result.
    Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    with scratch_tables():
        return materialize(_near_copies(docs, words, percent), "near-copies", keep=True)


def _near_copies(docs: DataFrame, words: int, percent: int) -> DataFrame:
    sketches = materialize(_sketches(docs, words, percent), "sketches")
    sets = sketches.where((F.col("n") > 0) & F.col("doc_id").isNotNull())
    first = materialize(sets.groupBy("set_id").agg(F.min("doc_id").alias("first_id")), "equal-sets")
    chosen = sets.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    # Dealt by key once, for the aggregation and for the join with its result.
    blocks = chosen.select("doc_id", F.explode("keys").alias("key")).repartition("key")
    shared = blocks.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("other")).where("hub < other")
    met = materialize(blocks.join(shared.select("key", "hub"), "key"), "shared-blocks")
    # Only documents that meet another are ever compared.
    meeting = materialize(met.select("doc_id").distinct(), "meeting")
    texts = materialize(docs.join(meeting, "doc_id", "left_semi"), "texts-to-compare")

    known = chosen.select("doc_id", "n", "bits")
    # The first hub of a block is its smallest id, so these links form trees with the smallest id at the root.
    nearest = _verified(_nearest_hubs(met, known, percent), texts, words, percent)
    groups = tree_roots(meeting.join(nearest.withColumnRenamed("b", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("a", "doc_id")
    ))
    apart = met.select("key", "doc_id")
    for turn in range(1, HUB_TURNS):
        apart = _blocks_apart(apart, groups)
        hubs = apart.groupBy("key").agg(F.min(F.struct(F.xxhash64("doc_id", F.lit(turn)), "doc_id", "g")).alias("h"))
        to_hubs = apart.join(hubs, "key").where("g != h.g").select("doc_id", F.col("h.doc_id").alias("hub"))
        groups = merge_components(groups, _verified(_nearest_hubs(to_hubs, known, percent), texts, words, percent))
    apart = _blocks_apart(apart, groups)
    rest = [
        materialize(_pairs_apart(apart.where(F.pmod("key", F.lit(PASSES)) == i), known, percent), "pairs-apart")
        for i in range(PASSES)
    ]
    rest = materialize(reduce(DataFrame.union, rest).distinct(), "pairs-apart")
    rest = materialize(_close(rest, chosen, percent), "close-pairs")
    linked = [
        materialize(_verified(rest, texts, words, percent, f"pmod(xxhash64(a), {TEXT_PASSES}) = {i}"), "linked")
        for i in range(TEXT_PASSES)
    ]
    groups = merge_components(groups, reduce(DataFrame.union, linked))

    classes = first.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "set_id", F.coalesce("component", "first_id").alias("component")
    )
    own = F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    return sketches.select("doc_id", "n", "set_id").join(classes, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), own.alias("component_id")
    )


def _differing(bits: str, other_bits: str) -> Column:
    """Bits in which two parity sketches differ: at most the number of members that only one set has."""
    return reduce(
        lambda a, b: a + b,
        [F.bit_count(F.col(bits)[i].bitwiseXOR(F.col(other_bits)[i])) for i in range(SKETCH_LONGS)],
    )


def _near_enough(percent: int, n: str, bits: str, other_n: str, other_bits: str) -> Column:
    """Whether two sketches allow a similarity of ``percent``; true for every similar pair."""
    n, other_n = F.col(n), F.col(other_n)
    sizes = F.least(n, other_n) * 100 >= F.greatest(n, other_n) * percent
    return sizes & (_differing(bits, other_bits) * (100 + percent) <= (n + other_n) * (100 - percent))


def _nearest_hubs(to_hubs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """(a, b): each document with the hub that it shares most blocks with, if their sketches are near enough."""
    hubs = known.select(F.col("doc_id").alias("hub"), F.col("n").alias("hub_n"), F.col("bits").alias("hub_bits"))
    most = to_hubs.where("doc_id != hub").groupBy("doc_id", "hub").agg(F.count(F.lit(1)).alias("blocks")).groupBy(
        "doc_id"
    ).agg(F.max_by("hub", F.struct("blocks", "hub")).alias("hub"))
    near = most.join(known, "doc_id").join(hubs, "hub").where(_near_enough(percent, "n", "bits", "hub_n", "hub_bits"))
    return materialize(near.select(F.col("hub").alias("a"), F.col("doc_id").alias("b")), "nearest-hubs")


def _blocks_apart(blocks: DataFrame, groups: DataFrame) -> DataFrame:
    """(key, doc_id, g) of the blocks that hold documents of different groups g."""
    grouped = materialize(blocks.select("key", "doc_id").join(
        groups.select(F.col("id").alias("doc_id"), F.col("component").alias("g")), "doc_id"
    ), "grouped-blocks")
    mixed = grouped.groupBy("key").agg(F.min("g").alias("low"), F.max("g").alias("high")).where("low < high")
    return materialize(grouped.join(mixed.select("key"), "key", "left_semi"), "blocks-apart")


def _pairs_apart(apart: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """(a, b): every two documents of different groups that share a block and are near enough.

    One of such a pair is always outside the block's largest group, so only
    those documents look for partners.
    """
    sizes = apart.groupBy("key", "g").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("size", "g")).alias("top")).select("key", F.col("top.g").alias("top"))
    every = apart.join(known, "doc_id")
    outside = apart.join(largest, "key").where("g != top").join(known, "doc_id")
    partners = every.select("key", *[F.col(c).alias(f"{c}_2") for c in ("doc_id", "n", "bits", "g")])
    return outside.join(partners, "key").where(
        (F.col("g") != F.col("g_2")) & ((F.col("g_2") == F.col("top")) | (F.col("doc_id") < F.col("doc_id_2")))
        & _near_enough(percent, "n", "bits", "n_2", "bits_2")
    ).select(F.least("doc_id", "doc_id_2").alias("a"), F.greatest("doc_id", "doc_id_2").alias("b")).distinct()


def drop_near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` with the first document of each group of near-copies only; rows with a null id stay."""
    dropped = near_copies(docs, words, percent, id_col, text_col).where("component_id != doc_id")
    return docs.join(dropped.select(F.col("doc_id").alias(id_col)), id_col, "left_anti").select(docs.columns)
