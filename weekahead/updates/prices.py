"""A persisted price table, updated by merging the feed in yearly batches."""

import logging
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame

from weekahead.functions.dates import Period, utc_date
from weekahead.operators.bars import (
    BAR_VERSION,
    HAS_CLOSE,
    HAS_KEY,
    get_trading_days,
    filter_valid_bars,
)
from weekahead.operators.frames import aggregate, union_all, with_columns
from weekahead.sources.keyed import KeyedTable
from weekahead.sources.outputs import Outputs
from weekahead.sources.shared import scratch_folder
from weekahead.study import BAR_KEY

log = logging.getLogger(__name__)

_SCHEMA = (
    "ticker string, trade_date date, fetched_at timestamp, bar_id bigint, close_price double, volume bigint, "
    "first_batch int, last_batch int"
)
_INPUT_COLUMNS = (*BAR_KEY, *BAR_VERSION, "close_price", "volume")


class PriceTable:
    """Price table keyed by ticker and trade date, tracking the batch years that inserted and last updated each row."""

    def __init__(self, out: Outputs, name: str = "merged_prices"):
        self.table = KeyedTable(out, name, _SCHEMA, BAR_KEY, "trade_date")

    def merge_by_year(self, feed_df: DataFrame) -> None:
        """Merge the feed in one batch per UTC year of `fetched_at`, oldest first.

        The feed is scanned once and staged in yearly partitions, so each batch reads only its own rows.
        The batch ID combines the year with a checksum of its bar IDs: completed batches are skipped,
        but a year that has since received new rows is reprocessed.
        """
        batched_df = feed_df.selectExpr(
            *_INPUT_COLUMNS, f"year({utc_date('fetched_at')}) AS batch_year"
        )
        with scratch_folder(self.table.spark) as tmp_dir:
            staged_df = Outputs(self.table.spark, tmp_dir).write(
                "batches", batched_df, partition_by=["batch_year"]
            )
            for year, batch_id, periods in _iter_validated_batches(staged_df):
                self.merge(
                    staged_df.filter(f"batch_year = {year}"), year, batch_id, periods
                )

    def merge(
        self,
        batch_df: DataFrame,
        year: int,
        batch_id: str,
        periods: Sequence[Period] | None = None,
    ) -> None:
        """Upsert a batch, writing only new bars and newer versions of existing bars."""
        if batch_id in self.table.batches:
            return
        source_df = filter_valid_bars(batch_df).selectExpr(
            *_INPUT_COLUMNS, f"{year} AS first_batch", "false AS is_stored"
        )
        # The aggregation drops superseded versions, so the history does not need to be deduplicated first.
        history_df = self.table.history(periods, matching=get_trading_days(batch_df))
        target_df = history_df.selectExpr(
            *_INPUT_COLUMNS, "first_batch", "true AS is_stored"
        )
        merged_df = aggregate(
            union_all([source_df, target_df]),
            BAR_KEY,
            winner=f"max(struct({', '.join(BAR_VERSION)}, is_stored, close_price, volume))",
            first_batch="max_by(first_batch, is_stored)",
        )
        changes_df = merged_df.filter("NOT winner.is_stored")
        self.table.upsert(
            changes_df.selectExpr(
                *BAR_KEY, "winner.*", "first_batch", f"{year} AS last_batch"
            ),
            batch_id,
        )


def _iter_validated_batches(
    staged_df: DataFrame,
) -> Iterator[tuple[int, str, list[Period]]]:
    """Yield each batch's year, ID and the date ranges of its valid rows, scanning the staged data once."""
    stats_df = aggregate(
        with_columns(
            staged_df,
            trade_year=f"IF({HAS_KEY} AND {HAS_CLOSE}, year(trade_date), NULL)",
        ),
        ["batch_year", "trade_year"],
        row_count="count(*)",
        digest="sum(CAST(xxhash64(bar_id) AS DECIMAL(20)))",
        first_date="min(trade_date)",
        last_date="max(trade_date)",
    )
    get_batch_year = attrgetter("batch_year")
    for year, group in groupby(
        sorted(stats_df.collect(), key=get_batch_year), key=get_batch_year
    ):
        stats = list(group)
        rejected_count = sum(row.row_count for row in stats if row.trade_year is None)
        log.info(
            "batch %d: %d rows, %d rejected",
            year,
            sum(row.row_count for row in stats),
            rejected_count,
        )
        batch_id = f"{year}-{sum(int(row.digest) for row in stats) % 2**64:016x}"
        yield year, batch_id, [
            Period(row.first_date, row.last_date)
            for row in stats
            if row.trade_year is not None
        ]
