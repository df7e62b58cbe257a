"""Predict the danceability band of tracks whose danceability is missing.

Staged tracks with a parseable danceability are the labelled set; the
features are the other audio measures plus key, mode and time signature.
A random forest from Spark ML is trained on the executors (a distributed
tree learner: per-partition histograms merged per split), then scores the
tracks whose danceability text is empty or unparseable. ``evaluate`` holds
out a share of the labelled rows and reports accuracy beside the
majority-band baseline.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from soundstage.functions.parsing import leading_float
from soundstage.operators.staging import keep_staged, parse_tracks

FEATURES = [
    "energy", "loudness", "speechiness", "acousticness", "instrumentalness",
    "liveness", "valence", "tempo", "key", "mode", "time_signature",
]


def _finite(c) -> F.Column:
    """A feature as double; missing or infinite values become 0."""
    x = F.col(c).cast("double")
    return F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), F.lit(0.0)).otherwise(x)


def labelled_tracks(raw_tracks: DataFrame) -> DataFrame:
    """Staged tracks with features, the band label and whether danceability was given."""
    with_value = raw_tracks.withColumn("_dance", leading_float("danceability"))
    staged = keep_staged(parse_tracks(with_value, keep=["_dance"]))
    return staged.select(
        "file_name", "line_no", "id",
        *[_finite(c).alias(c) for c in FEATURES],
        F.col("danceability").alias("band"), F.col("_dance").isNotNull().alias("labelled"),
    )


def _pipeline(seed: int = 7) -> Pipeline:
    indexer = StringIndexer(inputCol="band", outputCol="label", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=30,
                                    maxDepth=6, seed=seed)
    return Pipeline(stages=[indexer, assembler, forest])


def fit(labelled: DataFrame, seed: int = 7):
    """Train the band classifier on labelled tracks."""
    return _pipeline(seed).fit(labelled.where("labelled"))


def predict_missing(labelled: DataFrame, seed: int = 7) -> DataFrame:
    """Predicted band of every staged track whose danceability is missing."""
    model = fit(labelled, seed)
    labels = model.stages[0].labels
    scored = model.transform(labelled.where(~F.col("labelled")).withColumn("band", F.lit("Low")))
    to_band = IndexToString(inputCol="prediction", outputCol="predicted_band", labels=labels)
    return to_band.transform(scored).select(
        "file_name", "line_no", "id", "predicted_band",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def evaluate(labelled: DataFrame, test_share: float = 0.25, seed: int = 7) -> dict:
    """Held-out accuracy of the classifier and of always predicting the majority band."""
    data = labelled.where("labelled")
    train, test = data.randomSplit([1 - test_share, test_share], seed=seed)
    model = _pipeline(seed).fit(train)
    scored = model.transform(test)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).collect()[0][0]
    majority = train.groupBy("band").count().orderBy(F.desc("count")).first()["band"]
    base = test.agg(F.avg((F.col("band") == majority).cast("double"))).collect()[0][0]
    return {"accuracy": acc, "baseline": base, "majority_band": majority}
