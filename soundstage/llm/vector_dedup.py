"""Near-duplicate embeddings, by sorting on random projections and comparing neighbours.

In each pass every vector is named by the signs of its projections on random
directions, joined to one number. Sorted by label and that number, vectors at a
small angle tend to lie near each other, and each is compared with the ones
close behind it. The passes together find a pair with the wanted probability;
their number follows, for each label, from how many vectors there are and how
often the signs of unlinked ones agree, so that crowded labels get more. Passes
are added until they join no more groups. A label that fits in one window is
compared as a whole. The groups are then compared within themselves, in blocks,
so that every vector of a group gets all its links however many lie in one window.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from soundstage.llm.components import connected_components
from soundstage.session import materialize

COSINE = 0.93
WINDOW = 1000
RECALL = 0.999
SIGNS = 62
# Vectors of a group that one task compares with each other.
BLOCK = 1000
# Vectors of a label, about, on which the agreement of signs is measured.
MEASURED = 1000


def passes_needed(rows: np.ndarray, vectors: int, cosine: float = COSINE, window: int = WINDOW, recall: float = RECALL) -> int:
    """Passes that find a pair at just ``cosine`` with probability ``recall`` among so many vectors, of which ``rows`` are some.

    A pair is found if its first signs agree, as many as it takes until few
    enough other vectors share them; the most crowded of ``rows`` decides.
    """
    if vectors <= window or not len(rows):
        return 1
    near = np.clip(rows @ rows.T, -1, 1)
    agree = np.where(near >= cosine, 0, 1 - np.arccos(near) / math.pi)
    shared, signs = np.ones_like(agree), 0
    while signs < SIGNS and shared.mean(axis=1).max() * vectors > window / 2:
        shared *= agree
        signs += 1
    together = (1 - math.acos(cosine) / math.pi) ** signs
    return max(4, math.ceil(math.log(1 - recall) / math.log(1 - together))) if together < 1 else 4


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _links_in_windows(frame: pd.DataFrame, cosine: float, window: int) -> pd.DataFrame:
    """(a, b): every linked vector with the smallest-placed one that links reach in this sorted run."""
    rows, place = _unit(frame["vector"]), np.arange(len(frame))
    for start in range(0, len(rows), window):
        a, b = np.nonzero(rows[start:start + window] @ rows[start:start + 2 * window].T >= cosine)
        a, b = a[a < b] + start, b[a < b] + start
        # Every place points to the first one of its group; groups that a link joins take the earlier one.
        while (place[a] != place[b]).any():
            first, second = place[a], place[b]
            np.minimum.at(place, np.maximum(first, second), np.minimum(first, second))
            while (place != place[place]).any():
                place = place[place]
    moved = place != np.arange(len(frame))
    ids = frame["vec_id"].to_numpy()
    return pd.DataFrame({"a": ids[moved], "b": ids[place[moved]]})


def similar_vectors(vectors: DataFrame, cosine: float = COSINE, window: int = WINDOW, recall: float = RECALL,
                    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    seed: int = 11) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Two vectors link when their labels are equal and not null and their cosine,
    in double precision, is at least ``cosine``. ``n_links`` counts the vectors
    linked directly, ``component_id`` is the smallest id that links reach, the
    vector's own included, and ``kept`` marks the vector with that id. Vectors
    that are null, empty, zero or hold a null or non-finite component link with
    nothing, nor do rows with a null id. Vectors of different length never link.
    Repeated rows with one id are one vector. Other columns are not read.
    """
    every = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = every.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )
    # Equal vectors are compared once, by the smallest id.
    kind = F.struct("label", "vector")
    same = materialize(usable.groupBy(kind.alias("kind")).agg(
        F.min("vec_id").alias("vec_id"), F.countDistinct("vec_id").alias("copies")
    ).select("vec_id", "copies", "kind.label", "kind.vector"), "distinct-vectors")
    distinct = same.count()
    id_type = every.schema["vec_id"].dataType.simpleString()
    needed = _passes_of_labels(same, cosine, window, recall)
    found = _links_in_passes(same, needed.withColumn("first", F.lit(0)), cosine, window, seed, id_type)
    groups = materialize(connected_components(found), "vector-groups")
    more = needed.where(F.col("vectors") > window)
    while not more.isEmpty():
        more = more.withColumn("first", F.col("after")).withColumn("after", F.col("after") + F.ceil(F.col("after") / 4).cast("int"))
        joining = _links_in_passes(same, more, cosine, window, seed, id_type)
        for end in ("a", "b"):
            of_end = groups.select(F.col("id").alias(end), F.col("component").alias(f"{end}_in"))
            joining = joining.join(of_end, end, "left").withColumn(f"{end}_in", F.coalesce(f"{end}_in", end))
        joining = materialize(joining.where("a_in != b_in").select("a", "b"), "joining-links")
        if joining.isEmpty():
            break
        found = found.unionByName(joining)
        groups = materialize(connected_components(found), "vector-groups")
    counts = _links_in_groups(same, groups, cosine, id_type, distinct // BLOCK + 1)
    classes = same.join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left").join(counts, "vec_id", "left").select(
        F.struct("label", "vector").alias("kind"), F.coalesce("component", "vec_id").alias("component"),
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    linked = usable.select("vec_id", kind.alias("kind")).join(classes, "kind").drop("kind").distinct()
    component = F.coalesce("component", "vec_id")
    return every.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _passes_of_labels(same: DataFrame, cosine: float, window: int, recall: float) -> DataFrame:
    """(of_label, length, vectors, after): the passes that each label and length of vectors needs."""
    length = F.size("vector").alias("length")
    sizes = materialize(same.groupBy(F.col("label").alias("of_label"), length).agg(F.count(F.lit(1)).alias("vectors")), "label-sizes")
    large = sizes.where(F.col("vectors") > window)
    some = same.join(large, (F.col("label") == F.col("of_label")) & (F.size("vector") == F.col("length"))).where(
        F.pmod(F.xxhash64("vec_id"), F.col("vectors")) < MEASURED
    )

    def measure(frame: pd.DataFrame) -> pd.DataFrame:
        out = frame[["of_label", "length"]].head(1)
        return out.assign(after=passes_needed(_unit(frame["vector"]), int(frame["vectors"].iat[0]), cosine, window, recall))

    label_type = same.schema["label"].dataType.simpleString()
    measured = some.select("of_label", "length", "vectors", "vector").groupBy("of_label", "length").applyInPandas(
        measure, f"of_label {label_type}, length int, after int"
    )
    return materialize(
        sizes.join(measured, ["of_label", "length"], "left").withColumn("after", F.coalesce("after", F.lit(1))), "label-passes"
    )


def _links_in_passes(same: DataFrame, passes: DataFrame, cosine: float, window: int, seed: int, id_type: str) -> DataFrame:
    """(a, b): links that join the vectors found near each other in the passes ``first`` to before ``after`` of their label."""

    @F.pandas_udf("array<bigint>")
    def signs(column: pd.Series, first: pd.Series, after: pd.Series) -> pd.Series:
        places = 1 << np.arange(SIGNS, dtype=np.int64)[::-1]
        keys = pd.Series(index=column.index, dtype=object)
        for (length, start, end), rows in column.groupby([column.map(len), first, after]):
            turns = [np.random.default_rng([seed, length, turn]).normal(size=(length, SIGNS)) for turn in range(start, end)]
            for at in range(0, len(rows), BLOCK):
                part = rows.iloc[at:at + BLOCK]
                vectors = np.stack(part)
                found = np.stack([(vectors @ directions > 0) @ places for directions in turns], axis=1)
                keys[part.index] = pd.Series(list(found), index=part.index)
        return keys

    # Vectors with equal keys stay in one task, so a label that fits in the window is compared as a whole.
    key = F.when(F.col("vectors") <= window, F.array(F.lit(0).cast("bigint"))).otherwise(signs("vector", "first", "after"))
    keyed = same.join(passes, (F.col("label") == F.col("of_label")) & (F.size("vector") == F.col("length"))).select(
        "vec_id", "label", "vector", "first", F.posexplode(key).alias("turn", "key")
    ).withColumn("turn", F.col("first") + F.col("turn")).drop("first")
    order = ["turn", "label", F.size("vector"), "key"]

    def compare(frames):
        carried = None
        for frame in frames:
            frame = frame if carried is None else pd.concat([carried, frame], ignore_index=True)
            runs = frame.groupby(["turn", "label", frame["vector"].map(len)], sort=False)
            for _, run in runs:
                yield _links_in_windows(run, cosine, window)
            carried = run.tail(window) if len(frame) else None

    return materialize(
        keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(compare, f"a {id_type}, b {id_type}")
        .distinct(), "vector-links"
    )


def _links_in_groups(same: DataFrame, groups: DataFrame, cosine: float, id_type: str, tasks: int) -> DataFrame:
    """(vec_id, linked): vectors linked with each distinct vector of a group, copies counted.

    A large group is dealt into parts of about BLOCK vectors, and every two parts
    meet in a task; many small groups share a task.
    """
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    members = same.join(groups.withColumnRenamed("id", "vec_id"), "vec_id").join(sizes, "component")
    parts = F.ceil(F.col("members") / BLOCK).cast("int")
    part = F.pmod(F.xxhash64("vec_id"), parts).cast("int")
    of_group = F.xxhash64("component")
    small = F.when(parts == 1, F.pmod(of_group, F.lit(tasks))).otherwise(of_group)
    dealt = members.withColumn("part", part).withColumn(
        "other", F.explode(F.sequence(F.lit(0), parts - 1))
    ).select("vec_id", "copies", "vector", "component", "part", small.alias("task"),
             F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, group in frame.groupby("component", sort=False):
            rows, part = _unit(group["vector"]), group["part"].to_numpy()
            across = part[:, None] != part[None, :] if group["low"].iat[0] != group["high"].iat[0] else True
            linked = (rows @ rows.T >= cosine) & across
            np.fill_diagonal(linked, False)
            out.append(pd.DataFrame({"vec_id": group["vec_id"], "linked": linked @ group["copies"].to_numpy()}))
        return pd.concat(out)

    return dealt.groupBy("task", "low", "high").applyInPandas(count, f"vec_id {id_type}, linked bigint").groupBy(
        "vec_id"
    ).agg(F.sum("linked").alias("linked"))
