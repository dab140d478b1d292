"""Base class for streaming jobs that write to an output folder."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from weekahead.sources.keyed import KeyedTable
from weekahead.sources.outputs import Outputs


class StreamJob(ABC):
    """Writes a stream to the target ``table``, one micro-batch at a time."""

    name: str
    output_mode = "append"
    table: KeyedTable

    def __init__(self, out: Outputs):
        self.checkpoint = f"{out.path}/_streams/{self.name}"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before its micro-batches are passed to :meth:`apply`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        """Write one micro-batch to the job's tables. Implementations must be idempotent."""

    def run(self, stream_df: DataFrame, interval: str | None = None) -> DataFrame:
        """Process all data that has arrived since the last run and return the target table.

        With a trigger ``interval`` such as ``"1 minute"``, keep running until the query is stopped.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        query = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, f"batch-{batch_id}")
            )
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.table.read()
