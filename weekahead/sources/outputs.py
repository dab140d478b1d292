"""Output storage for a run: named Parquet tables and CSV reports, each fully replaced on write."""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat_ws, count_if
from pyspark.sql.types import StructType

from weekahead.errors import MissingInputError
from weekahead.functions.text import string
from weekahead.sources.filesystem import FileSystem
from weekahead.sources.shared import generate_work_path
from weekahead.sources.versions import VersionedFolder

_LAYOUT_FILE = "_layout.json"
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_DIALECT}
# Nulls are written as empty fields and empty strings as "". With the default nullValue, both would be read as null.
_READ_OPTIONS = {"parquet": {}, "csv": {**_CSV_DIALECT, "nullValue": "\x00"}}


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing layout: rows are hashed by ``key`` into ``count`` files, each sorted by ``key`` and then ``order``.

    Spark uses this layout to run joins, aggregations and window functions on the key without a shuffle, and to
    prune a single-key lookup to one file.
    """

    count: int
    key: Sequence[str]
    order: Sequence[str] = ()

    @contextmanager
    def table(
        self, spark: SparkSession, path: str, schema: StructType
    ) -> Iterator[str]:
        """Yield the name of an external bucketed table over ``path``. It is dropped on exit; the files remain."""
        table_name = f"weekahead_{uuid.uuid4().hex}"
        key_sql = ", ".join(self.key)
        bucket_clause = f"CLUSTERED BY ({key_sql}) SORTED BY ({', '.join([key_sql, *self.order])}) INTO {self.count} BUCKETS"
        location = string(FileSystem(spark, path).qualified(path))
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {bucket_clause} LOCATION {location}"
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")


class Outputs:
    """Reads and writes outputs under ``path``, which defaults to a new directory in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else generate_work_path(spark)

    def folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return bool(self.folder(name).done)

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        validate: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Create or replace the named table with ``df``, and return it as read back from storage.

        ``validate`` runs on the written rows before they are committed. If it raises, the previous version stays current.
        """
        folder = self.folder(name)
        layout = {"format": file_format, "schema": df.schema.jsonValue()}
        string_columns = [
            column
            for column, dtype in df.dtypes
            if dtype == "string" and file_format == "csv"
        ]
        if string_columns:
            has_line_break = concat_ws("", *string_columns).rlike("[\\r\\n]")
            df = df.observe(
                observation := Observation(), count_if(has_line_break).alias("breaks")
            )
        with folder.replace() as path:
            writer = df.write.partitionBy(*partition_by).options(
                **_WRITE_OPTIONS[file_format]
            )
            writer.save(path, file_format, mode="append")
            # A CSV file is splittable across tasks only if none of its values contain a line break.
            layout["multi_line"] = (
                bool(string_columns) and observation.get.get("breaks") != 0
            )
            folder.files.create(f"{path}/{_LAYOUT_FILE}", json.dumps(layout))
            if validate:
                validate(self._load(path, layout))
        return self._load(folder.done[-1].path, layout)

    def write_bucketed(
        self, name: str, df: DataFrame, bucket_spec: BucketSpec
    ) -> DataFrame:
        """Like :meth:`write`, but write bucketed Parquet files whose bucketing is preserved across sessions."""
        folder = self.folder(name)
        layout = {
            "format": "parquet",
            "schema": df.schema.jsonValue(),
            "buckets": asdict(bucket_spec),
        }
        with folder.replace() as path, bucket_spec.table(
            self.spark, path, df.schema
        ) as table_name:
            # Repartitioning and bucketing use the same hash function, so each task writes exactly one file.
            df.repartition(bucket_spec.count, *bucket_spec.key).write.insertInto(
                table_name
            )
            folder.files.create(f"{path}/{_LAYOUT_FILE}", json.dumps(layout))
        return self._load(folder.done[-1].path, layout)

    def report(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as CSV with a header under ``reports/``."""
        return self.write(f"reports/{name}", df, "csv", partition_by)

    def read_report(self, name: str) -> DataFrame:
        return self.read(f"reports/{name}")

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table using the schema it was written with."""
        return self._load(*self._current(name))

    def buckets(self, name: str) -> BucketSpec | None:
        """Return the table's bucket spec, or ``None`` if it is not bucketed."""
        _, layout = self._current(name)
        return BucketSpec(**layout["buckets"]) if "buckets" in layout else None

    def _current(self, name: str) -> tuple[str, dict]:
        folder = self.folder(name)
        if not folder.done:
            raise MissingInputError(f"{folder.path} holds no finished output")
        path = folder.done[-1].path
        return path, json.loads(folder.files.read_text(f"{path}/{_LAYOUT_FILE}"))

    def _load(self, path: str, layout: dict) -> DataFrame:
        schema = StructType.fromJson(layout["schema"])
        if "buckets" in layout:
            with BucketSpec(**layout["buckets"]).table(
                self.spark, path, schema
            ) as table_name:
                return self.spark.table(table_name)
        reader = self.spark.read.option("multiLine", layout.get("multi_line", True))
        df = reader.load(
            path, layout["format"], schema, **_READ_OPTIONS[layout["format"]]
        )
        return df if df.columns == schema.names else df.selectExpr(*schema.names)
