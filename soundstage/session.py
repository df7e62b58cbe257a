"""Spark session settings and the shared folder for lineage cuts and job output."""

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that matter for the catalogue jobs at any scale: adaptive execution
# re-plans joins from runtime sizes (broadcasting only sides measured below the
# threshold) and splits skewed join partitions, such as the partition holding a
# prolific artist's credits.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master=None, app_name="soundstage", shuffle_partitions=None, conf=None):
    """Create (or return) a session with the engine's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Lineage cuts and intermediate tables go there, never to a machine-local
    folder. The setting must be present: a job that cannot find it fails
    instead of guessing a location.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's output."""
    return f"{shared_dir(spark)}/soundstage/{name}-{uuid.uuid4().hex[:12]}"


# Folders written within open ``scratch_tables`` blocks, innermost last.
_scratch: list = []


def materialize(df, name: str, keep: bool = False):
    """Write ``df`` as Parquet below the shared folder and return it read back.

    Used to cut lineage where one parsed input feeds several branches of a
    plan: the branches read the written columns (pruned per branch) instead
    of each re-running the scan and the parsing, and a lost executor costs a
    re-read rather than a recomputation. The application owns the folder: it
    is deleted when the application ends, or at the end of a ``scratch_tables``
    block unless ``keep`` is set.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    with shuffles_dropped(spark):
        df.write.mode("overwrite").parquet(path)
    _delete_at_exit(spark, path)
    if _scratch and not keep:
        _scratch[-1].append((spark, path))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_dropped(spark: SparkSession):
    """Delete the shuffle files of each query that ends within the block, instead of when their plan is forgotten.

    A job of many written steps then needs disk for one step's shuffles at a time.
    """
    with _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        yield


def unsorted_parts(spark: SparkSession):
    """Within the block, tasks that write few parts of a table keep a file open for each instead of sorting their rows by part."""
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "16")


@contextmanager
def _setting(spark: SparkSession, name: str, value: str):
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def scratch_tables():
    """Delete what ``materialize`` writes within the block at its end; a result to return is written with ``keep``."""
    made: list = []
    _scratch.append(made)
    try:
        yield
    finally:
        _scratch.remove(made)
        for spark, path in made:
            system, folder = _file_system(spark, path)
            system.delete(folder, True)


def _file_system(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def _delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have the file system delete a folder that this run made when the application ends."""
    system, folder = _file_system(spark, path)
    system.deleteOnExit(folder)


def spread(df):
    """Round-robin an input that arrives in fewer partitions than there are cores.

    A large input already arrives in many file splits and is left alone; a
    small one (a single file or row group) would otherwise run its per-row
    parsing in one task.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
