"""Text quality scores from a kernel ridge classifier over document statistics.

Every text is reduced to a short vector of statistics (shares of kinds of
characters, word and line lengths, repetition). Random Fourier features turn
the vector into one whose inner products approximate a Gaussian kernel, so
that ridge regression on them is a kernel machine. Its normal equations are
sums over rows: each task adds up its own and hands on one small matrix.
Isotonic calibration on rows kept out of the regression turns its output into
the chance that a text is good.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from soundstage.session import materialize

FEATURES = 384
BANDWIDTH = 5.0
RIDGE = 0.1
# Labelled rows used at most; a hash picks them when there are more.
FIT_ROWS = 1_000_000
FIT_TASKS = 32
CALIBRATION_BINS = 1000
SIGNS = ".,!?:;|#$%&*<>{}=_/\\-\"'()"


def text_statistics(text: str) -> list[float]:
    """Numbers that describe how a text is written; all are finite, also for an empty one."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    seen = np.bincount(raw, minlength=256)
    words, lines = text.split(), text.split("\n")
    # A few characters and words are added to each denominator, so that one sign in a short text weighs little.
    size, count = len(raw) + 50, len(words) + 10
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    return [
        np.log1p(len(raw)),
        seen[65:91].sum() / size, seen[97:123].sum() / size, seen[48:58].sum() / size,
        seen[128:].sum() / size, seen[32] / size,
        len(words) / size, len(lines) / count, (len(lines) - len(set(lines))) / (len(lines) + 5),
        repeats / count, len(set(words)) / count,
        *(min(seen[ord(c)] / count, 2.0) for c in SIGNS),
    ]


def statistics_table(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, stats) for every row of ``docs``; a null text counts as empty."""
    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    @F.pandas_udf("array<double>")
    def stats(texts: pd.Series) -> pd.Series:
        return texts.map(text_statistics)

    return source.select("doc_id", stats("text").alias("stats"))


@dataclass
class QualityModel:
    """Scores rows of statistics; small enough to travel with the tasks."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos((stats - self.mean) / self.scale @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.knots, self.levels)


def isotonic(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Rising means closest to sums/counts: neighbours that fall are merged."""
    blocks: list[list[float]] = []
    for s, n in zip(sums, counts):
        blocks.append([s, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            s, n, k = blocks.pop()
            blocks[-1] = [blocks[-1][0] + s, blocks[-1][1] + n, blocks[-1][2] + k]
    return np.repeat([s / n for s, n, _ in blocks], [k for *_, k in blocks])


def fit_quality(labelled: DataFrame, features: int = FEATURES, bandwidth: float = BANDWIDTH, ridge: float = RIDGE,
                fit_rows: int = FIT_ROWS, seed: int = 5) -> QualityModel:
    """Fit on (doc_id, stats, label) with label 0 or 1; rows with another or no label are ignored.

    A fifth of the rows, picked by a hash of the id, is kept for calibration.
    With more than ``fit_rows`` rows a hash picks about that many. Without any
    row, or with one label only, every text scores the mean label (0.5 if none).
    """
    labelled = labelled.where(F.col("label").isin(0, 1))
    total = labelled.count()
    if total > fit_rows:
        labelled = labelled.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(total)) < fit_rows)
    rows = materialize(
        labelled.select("stats", F.col("label").cast("double").alias("label"),
                        (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("calibrates")), "labelled-statistics"
    ).coalesce(FIT_TASKS)
    fit = rows.where(~F.col("calibrates"))
    width = len(text_statistics(""))
    moments = fit.select(F.posexplode("stats")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).collect()
    mean, scale = np.zeros(width), np.ones(width)
    for pos, m, s in moments:
        mean[pos], scale[pos] = m, max(s, 1e-6)
    rng = np.random.default_rng(seed)
    model = QualityModel(
        mean, scale, rng.normal(size=(width, features)) / bandwidth, rng.uniform(0, 2 * np.pi, features),
        np.zeros(features + 1), np.array([0.0, 1.0]), np.array([0.5, 0.5]),
    )

    def add_up(frames):
        left, right = np.zeros((features + 1, features + 1)), np.zeros(features + 1)
        for frame in frames:
            if len(frame):
                z = model.features(np.stack(frame["stats"]))
                left += z.T @ z
                right += z.T @ frame["label"].to_numpy()
        yield pd.DataFrame({"sums": [np.vstack([left, right]).tobytes()]})

    # At most FIT_TASKS matrices of fixed size.
    parts = [np.frombuffer(r[0]).reshape(features + 2, -1) for r in fit.mapInPandas(add_up, "sums binary").collect()]
    sums = sum(parts, np.zeros((features + 2, features + 1)))
    model.weights = np.linalg.solve(sums[:-1] + ridge * np.eye(features + 1), sums[-1])

    @F.pandas_udf("double")
    def raw(stats: pd.Series) -> pd.Series:
        return pd.Series(model.raw(np.stack(stats)) if len(stats) else [], dtype="float64")

    place = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), raw("stats"))) * CALIBRATION_BINS)
    bins = rows.where("calibrates").groupBy(place.alias("bin")).agg(F.sum("label"), F.count("label")).orderBy("bin").collect()
    if bins:
        at, good, n = np.array(bins, float).T
        model.knots, model.levels = at / CALIBRATION_BINS, isotonic(good, n)
    return model


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``stats`` with ``score``, the chance between 0 and 1 that the text is good."""

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(values)) if len(values) else [], dtype="float64")

    return stats.withColumn("score", score("stats"))


def held_out(id_col: str = "doc_id") -> Column:
    """Rows never learnt from: those whose CRC-32 of the id's text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted (1 if score >= 0.5).

    ``labels`` has the id column and ``label_col`` (1 good, 0 bad, null unknown).
    Only the text is looked at. Null and empty texts get a score like others;
    repeated rows score alike. Other columns are not read.
    """
    stats = materialize(statistics_table(docs, id_col, text_col), "text-statistics")
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label"))
    model = fit_quality(stats.where(~held_out()).join(known, "doc_id"))
    return score_quality(stats, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those scored as bad; rows with a null id stay."""
    bad = quality_scores(docs, labels, id_col, text_col).where(F.col("predicted") == 0)
    return docs.join(bad.select(F.col("doc_id").alias(id_col)), id_col, "left_anti").select(docs.columns)
