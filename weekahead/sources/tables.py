"""Read input tables from ``<data_dir>/<name>.parquet``, either a single Parquet file or a folder of them."""

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from weekahead.sources.filesystem import FileSystem
from weekahead.sources.raw_files import scan_folder
from weekahead.study import FEATURES

log = logging.getLogger(__name__)

SCHEMAS = {
    "daily_bars": (
        "bar_id bigint, ticker string, trade_date date, open_price double, high_price double, "
        "low_price double, close_price double, volume bigint, fetched_at timestamp"
    ),
    "watchlist": "ticker string, company string, list_order bigint",
    "financials": (
        "filing_id bigint, ticker string, fiscal_year int, eps double, net_income double, "
        "total_revenue double, filed_at timestamp"
    ),
    "macro_symbols": "indicator_name string, symbol string",
    "macro_quotes": "quote_id bigint, symbol string, quote_date date, close_price double, fetched_at timestamp",
    "raw_files": "file_name string, modified_at timestamp, file_text string",
    "feature_rows": "ticker string, week_end date, "
    + ", ".join(f"{name} double" for name in FEATURES),
    "outcomes": "ticker string, week_end date, target_next_week double, reported_at timestamp",
    "forecasts": (
        "forecast_id bigint, model_name string, ticker string, week_end date, prediction double, "
        "issued_at timestamp"
    ),
    "model_terms": "model_name string, feature_name string, weight double",
}

# Approximate input size of each micro-batch when processing a backlog.
BYTES_PER_BATCH = 64 * 2**30

# The default maxFileAge ignores files over a week older than the latest one seen, which would skip backfills.
_UNLIMITED_FILE_AGE = "1000000d"


class InputReader:
    """Reads the tables in a data folder using their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def has(self, name: str) -> bool:
        return FileSystem(self.spark, self.data_dir).exists(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def read_optional(self, name: str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        if self.has(name):
            return self.read(name)
        log.warning("%s has no table %s; going on without it", self.data_dir, name)
        return create_small_dataframe(self.spark, [], SCHEMAS[name])

    def stream(self, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Read the table as a stream that picks up newly added Parquet files regardless of their age."""
        reader = self._stream_reader(bytes_per_batch).schema(SCHEMAS[name])
        # Use a glob so that the path can match either a single file or a folder.
        return reader.parquet(f"{self.data_dir}/{{{name}.parquet}}")

    def files(self) -> DataFrame:
        """Read whole files from the ``raw_files`` table, falling back to a line scan of the folder's CSV files."""
        if self.has("raw_files"):
            return self.read("raw_files")
        return scan_folder(self.spark.read, self.data_dir, "*.csv")

    def stream_files(self, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Return the rows of :meth:`files` as a stream."""
        if self.has("raw_files"):
            return self.stream("raw_files", bytes_per_batch)
        return scan_folder(self._stream_reader(bytes_per_batch), self.data_dir, "*.csv")

    def _stream_reader(self, bytes_per_batch: int) -> DataStreamReader:
        return self.spark.readStream.options(
            maxBytesPerTrigger=bytes_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
        )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a small, possibly empty list of rows so that the optimizer knows its exact size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
