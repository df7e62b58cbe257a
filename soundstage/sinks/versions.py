"""Tables that change together: readers see one whole version of all of them.

Data folders are written first and are never changed afterwards. A version is
one small file that names the folders of every table; renaming it into place is
the single step that makes the version current. A load that stops before that
step leaves the current version as it was, and readers of an earlier version
can finish, since its folders stay.

A table may consist of parts (such as ranges of a hash of its key), so that a
new version writes the changed parts only and shares the others.
"""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from soundstage.session import shuffles_dropped, unsorted_parts

PART = "_part"


@dataclass
class WrittenParts:
    """Parts of a table that are written, but belong to no version until they are published."""

    rows: DataFrame  # read back, with the column _part
    schema: dict
    folders: dict


class VersionedTables:
    """The versions of the tables below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = lambda name: path(f"{self.root}/{name}")
        self._files = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """Numbers of the finished versions, ascending."""
        folder = self._path("_versions")
        names = [f.getPath().getName() for f in self._files.listStatus(folder)] if self._files.exists(folder) else []
        return sorted(int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdecimal())

    def tables(self, version: int | None = None) -> dict:
        """What a version (by default the current one) consists of: per table its schema and its folders by part."""
        found = self.versions()
        if version is None and not found:
            return {}
        path = f"{self.root}/_versions/{found[-1] if version is None else version}.json"
        return json.loads(self.spark.read.text(path, wholetext=True).first()[0])

    def read(self, name: str, parts=None, version: int | None = None, tables: dict | None = None) -> DataFrame | None:
        """A table of a version, or some parts of it; None if the version lacks the table.

        To read several tables of one version while others may be published,
        pass what ``tables`` returned.
        """
        table = (self.tables(version) if tables is None else tables).get(name)
        if table is None:
            return None
        folders = [f"{self.root}/{f}" for p, f in table["parts"].items() if parts is None or int(p) in parts]
        schema = StructType.fromJson(table["schema"])
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def write_parts(self, name: str, df: DataFrame, extra: tuple = ()) -> WrittenParts:
        """Write parts of a table ahead of publishing them, so that other tables can be made from the written rows.

        The rows of each part lie in few tasks. Columns named in ``extra`` are there for
        those other tables only; readers of a version don't see them.
        """
        target = self._new_folder(name)
        with shuffles_dropped(self.spark), unsorted_parts(self.spark):
            df.write.partitionBy(PART).option("compression", "zstd").parquet(f"{self.root}/{target}")
        names = [f.getPath().getName() for f in self._files.listStatus(self._path(target))]
        return WrittenParts(
            self.spark.read.schema(df.schema).parquet(f"{self.root}/{target}").select(df.columns),
            json.loads(df.drop(PART, *extra).schema.json()),
            {n.split("=")[1]: f"{target}/{n}" for n in names if n.startswith(f"{PART}=")},
        )

    def _new_folder(self, name: str) -> str:
        return f"data/{uuid.uuid4().hex}/{name}"

    def publish(self, tables: dict, parts: dict | None = None, together: bool = False) -> int:
        """Write a new version and make it current; returns its number.

        ``tables`` maps names to DataFrames, or to what ``write_parts`` returned. Those named in ``parts`` hold a column
        ``_part`` with whole numbers, and replace the parts listed there; their other
        parts stay as they are. Tables that are not given stay as they are too. With
        ``together``, the rows of each part already lie in few tasks and are written from there.
        """
        described = self.tables()
        for name, df in tables.items():
            if name in (parts or {}):
                new = df if isinstance(df, WrittenParts) else self.write_parts(name, df if together else df.repartition(PART))
                kept = {p: f for p, f in described.get(name, {"parts": {}})["parts"].items() if int(p) not in parts[name]}
                schema, kept = new.schema, kept | new.folders
            else:
                target = self._new_folder(name)
                df.write.parquet(f"{self.root}/{target}")
                schema, kept = json.loads(df.drop(PART).schema.json()), {"0": target}
            described[name] = {"schema": schema, "parts": kept}
        number = max(self.versions(), default=0) + 1
        draft, final = self._path(f"_versions/draft-{uuid.uuid4().hex}"), self._path(f"_versions/{number}.json")
        out = self._files.create(draft)
        out.write(bytearray(json.dumps(described).encode()))
        out.close()
        if self._files.exists(final) or not self._files.rename(draft, final):
            raise RuntimeError(f"version {number} of {self.root} was published by another load; run this one again")
        return number


def version_counts(store: VersionedTables, names) -> DataFrame:
    """Rows of each table in every version: version, table_name, row_count, is_current."""
    found = store.versions()
    listed = store.spark.createDataFrame(
        [(v, n, v == found[-1]) for v in found for n in names], "version int, table_name string, is_current boolean"
    )
    rows = None
    for version in found:
        tables = store.tables(version)
        for name in names:
            tagged = store.read(name, tables=tables).select(F.lit(version).alias("version"), F.lit(name).alias("table_name"))
            rows = tagged if rows is None else rows.unionAll(tagged)
    counts = rows.groupBy("version", "table_name").agg(F.count(F.lit(1)).alias("row_count"))
    return listed.join(counts, ["version", "table_name"], "left").select(
        "version", "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"), "is_current"
    )
