"""Keyed tables that are updated incrementally, one batch at a time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from weekahead.functions.dates import Period
from weekahead.operators.frames import aggregate, latest_per_key, with_columns
from weekahead.sources.outputs import Outputs
from weekahead.sources.shared import cached
from weekahead.sources.tables import create_small_dataframe
from weekahead.sources.versions import Version

# Above this many live versions, the newer ones are compacted into one to limit how many a read has to merge.
COMPACTION_THRESHOLD = 32

# Label prefix of a compacted version, followed by the first version number in the range it supersedes.
_COMPACTED_PREFIX = "compacted-"


class KeyedTable:
    """A merge-on-read Parquet table with a unique key. Each batch writes only the rows it upserts.

    Each batch is committed as one version labelled with its batch ID, so its rows and commit record
    become visible atomically and replayed batches are skipped. The current row for a key is the one
    in the latest version. With ``date_column``, files are partitioned by year and sorted by date, so a
    batch reads only the dates it affects. With ``ticker_buckets``, they are also partitioned into that
    many buckets by ticker hash, so the history of a few tickers can be read without a full scan.
    """

    def __init__(
        self,
        out: Outputs,
        name: str,
        schema: str,
        key: Sequence[str],
        date_column: str | None = None,
        compaction_threshold: int = COMPACTION_THRESHOLD,
        ticker_buckets: int | None = None,
    ):
        self.spark = out.spark
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.key = list(key)
        self.date_column = date_column
        self._folder = out.folder(name)
        self._compact_after = compaction_threshold
        self._subfolders = (
            {"stored_year": f"year({date_column})"} if date_column else {}
        )
        if ticker_buckets:
            self._subfolders["ticker_bucket"] = f"pmod(hash(ticker), {ticker_buckets})"

    @property
    def batches(self) -> list[str]:
        """The IDs of the committed batches, oldest first."""
        return [
            version.label
            for version in self._folder.done
            if not version.label.startswith(_COMPACTED_PREFIX)
        ]

    def history(
        self, periods: Sequence[Period] | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the stored rows with their ``version``, including superseded rows not yet removed by compaction.

        ``periods`` filters the rows by date. ``matching`` contains some or all of the key columns and filters
        the rows with a semi join.
        """
        versions = self._live_versions()
        if not versions:
            return create_small_dataframe(self.spark, [], f"{self.schema}, version int")
        df = self._scan(versions)
        if periods is not None:
            df = df.filter(" OR ".join(map(self._within, periods)) or "false")
        if matching is None:
            return df
        if "ticker_bucket" in self._subfolders and "ticker" in matching.columns:
            buckets = matching.selectExpr(
                f"collect_set({self._subfolders['ticker_bucket']})"
            ).first()[0]
            df = df.filter(df.ticker_bucket.isin(buckets))
        return df.join(matching, matching.columns, "left_semi")

    def read(
        self, periods: Sequence[Period] | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key, filtered as in :meth:`history`."""
        history_df = self.history(periods, matching)
        return (
            self._newest(history_df) if len(self._live_versions()) > 1 else history_df
        ).selectExpr(*self.columns)

    def lookup(
        self, df: DataFrame, periods: Sequence[Period] | None = None
    ) -> DataFrame:
        """Return the current rows whose keys appear in ``df`` and whose dates fall within ``periods``."""
        if periods is None and self.date_column and self._folder.done:
            periods = get_yearly_periods(df, self.date_column)
        return self.read(periods, df.selectExpr(*self.key))

    def upsert(self, df: DataFrame, batch_id: str) -> None:
        """Insert or replace rows by key. ``df`` must have at most one row per key."""
        if batch_id in self.batches:
            return
        self._write(df, batch_id)
        if len(self._live_versions()) > self._compact_after:
            self._compact()

    def _compact(self) -> None:
        """Merge recent versions. Old versions larger than all newer ones combined are skipped to limit rewrites."""
        live_versions = self._live_versions()
        # Versions superseded by the last compaction have been unused for a full cycle, so no reader still needs them.
        for superseded in set(self._folder.done) - set(live_versions):
            self._folder.release(superseded)
        sizes = [self._folder.files.size(version.path) for version in live_versions]
        start = next(
            (
                index
                for index, size in enumerate(sizes[:-1])
                if size <= sum(sizes[index + 1 :])
            ),
            -2,
        )
        self._write(
            self._newest(self._scan(live_versions[start:])),
            f"{_COMPACTED_PREFIX}{live_versions[start].number}",
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, ["version"])

    def _live_versions(self) -> list[Version]:
        live_versions = []
        for version in self._folder.done:
            if version.label.startswith(_COMPACTED_PREFIX):
                first_superseded = int(version.label.removeprefix(_COMPACTED_PREFIX))
                live_versions = [
                    older for older in live_versions if older.number < first_superseded
                ]
            live_versions.append(version)
        return live_versions

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        partition_schema = ", ".join(
            f"{name} int" for name in ("version", *self._subfolders)
        )
        reader = self.spark.read.schema(f"{self.schema}, {partition_schema}").option(
            "basePath", self._folder.path
        )
        return reader.parquet(*(version.path for version in versions))

    def _within(self, period: Period) -> str:
        partition_filter = (
            f"stored_year BETWEEN {period.first.year} AND {period.last.year}"
        )
        return f"({partition_filter} AND {period.contains(self.date_column)})"

    def _write(self, df: DataFrame, label: str) -> None:
        df = df.selectExpr(*self.columns)
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "false":
            # The rebalance hint needs AQE, which a stateful stream disables in its own session. A union runs in
            # the session of its left side, so an empty DataFrame there moves the write to the table's session.
            df = create_small_dataframe(self.spark, [], self.schema).union(df)
        df = with_columns(df, **self._subfolders)
        if self._subfolders:
            sort_columns = [*self._subfolders, *filter(None, [self.date_column])]
            df = df.hint("rebalance", *self._subfolders).sortWithinPartitions(
                *sort_columns
            )
        with self._folder.publish(label) as path:
            df.write.partitionBy(*self._subfolders).parquet(path, mode="append")


class AppendTable(KeyedTable):
    """An append-only keyed table. Rows never change, so reads need no deduplication."""

    def insert_new(self, df: DataFrame, batch_id: str) -> DataFrame:
        """Insert the rows with new keys and return them as stored. ``df`` must have at most one row per key.

        A replayed batch returns the same rows, so downstream steps can be retried too.
        """
        if not self.batches:
            self.upsert(df, batch_id)
        elif batch_id not in self.batches:
            with cached(df):
                self.upsert(df.join(self.lookup(df), self.key, "left_anti"), batch_id)
        batch_versions = [
            version for version in self._folder.done if version.label == batch_id
        ]
        return self._scan(batch_versions).selectExpr(*self.columns)

    def _newest(self, df: DataFrame) -> DataFrame:
        return df


def get_yearly_periods(df: DataFrame, date_column: str) -> list[Period]:
    """Return the range from the earliest to the latest date for each calendar year in ``df``."""
    yearly_ranges_df = aggregate(
        df.selectExpr(date_column, f"year({date_column}) AS calendar_year"),
        ["calendar_year"],
        first_date=f"min({date_column})",
        last_date=f"max({date_column})",
    )
    return [Period(row.first_date, row.last_date) for row in yearly_ranges_df.collect()]
