"""Indexed WARC archives with random access, so read cost depends on the records selected, not the archive size.

Writing produces one index row per record, with its file, offset, length, URL and digest. To read, filter or join the
index like any DataFrame. Selected rows are sorted by offset, and nearby records are coalesced into one range read.

Each task attempt writes uniquely named files, and only the attempt that Spark commits is indexed, so files orphaned by
a lost executor are never read.
"""

import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weekahead.llm.batches import SLICE_BYTES, iter_slices
from weekahead.llm.files import create_file, open_file
from weekahead.llm.http_bodies import decode_body
from weekahead.llm.staging import compute_num_groups, stage
from weekahead.llm.warc_records import Capture, Record, payload_digest, scan_records
from weekahead.sources.shared import scratch_folder

_INDEX_SCHEMA = (
    "file_name string, offset long, length long, url string, payload_digest string, payload_bytes long, "
    "page_id long, record_type string, record_id string, response_id string"
)
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary"
)
_STORED_BYTES_PER_TASK = 2**27
_MAX_BROADCAST_BYTES = 2**25
# Approximate size of a row, excluding its URL or payload.
_ROW_BYTES = 256


@dataclass(frozen=True)
class ArchiveOptions:
    """Write options. Payloads of at least ``min_revisit_bytes`` are deduplicated; files roll over at ``file_bytes``."""

    min_revisit_bytes: int = 0
    file_bytes: int = 2**30
    compression: int = 3


@dataclass(frozen=True)
class ReadOptions:
    """Read options. A read spans gaps up to ``most_gap`` bytes, capped at ``most_bytes`` unless one record is larger.

    ``most_inflated_bytes`` limits the decompressed body size to protect task memory from decompression bombs.
    """

    most_gap: int = 2**16
    most_bytes: int = 2**23
    most_inflated_bytes: int = 2**27

    def byte_ranges(
        self, entries: Iterable[dict]
    ) -> Iterator[tuple[int, int, list[dict]]]:
        """Coalesce entries into ``(start, end, entries)`` ranges. Entries must be from one file, sorted by offset."""
        start, end, range_entries = 0, 0, []
        for entry in entries:
            entry_start = entry["offset"]
            entry_end = entry["offset"] + entry["length"]
            buffered_bytes = max(entry_end - start, _ROW_BYTES * len(range_entries))
            if range_entries and (
                entry_start - end > self.most_gap or buffered_bytes > self.most_bytes
            ):
                yield start, end, range_entries
                range_entries = []
            start = start if range_entries else entry_start
            end = entry_end
            range_entries.append(entry)
        if range_entries:
            yield start, end, range_entries


@dataclass(frozen=True)
class Archive:
    """A ``folder`` of ``*.warc.gz`` files and their ``index``.

    The index columns are ``file_name``, ``offset``, ``length``, ``url``, ``payload_digest``, ``payload_bytes``,
    ``page_id``, ``record_type``, ``record_id`` and ``response_id`` (the ID of the record that stores the payload).
    """

    folder: str
    index: DataFrame

    @classmethod
    def write(
        cls,
        pages_df: DataFrame,
        folder: str,
        options: ArchiveOptions = ArchiveOptions(),
        captured_at: datetime | None = None,
    ) -> "Archive":
        """Write one record per row of ``page_id``, ``url`` and ``html``. The folder must not already have an index.

        Among pages with identical payloads, the largest ID is written as a response and the rest as revisits. Null IDs
        sort lowest, and rows tied for the largest ID are all responses. Duplicate rows are each written. Null HTML
        becomes an empty payload, and a page without a URL gets a URI based on its ID. Each page is a single record
        regardless of size, with a few copies held in memory. Empty input produces no WARC files and an empty index.
        """
        date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )

        def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
            rows = (
                row
                for batch in iter_slices(batches, "payload")
                for row in batch.to_pylist()
            )
            for first_row in rows:
                file_name = f"pages-{uuid.uuid4().hex}.warc.gz"
                with create_file(f"{folder}/{file_name}") as sink:
                    offset = sink.write(
                        Record.file_info(file_name, date).pack(options.compression)
                    )
                    for row in chain([first_row], rows):
                        record, entry = _build_page_record(row, date)
                        length = sink.write(record.pack(options.compression))
                        yield {
                            "file_name": file_name,
                            "offset": offset,
                            "length": length,
                            **entry,
                        }
                        if (offset := offset + length) >= options.file_bytes:
                            break

        with scratch_folder(pages_df.sparkSession) as staging_folder:
            marked_df = _mark_revisits(
                pages_df, options.min_revisit_bytes, staging_folder
            )
            _map_to_rows(marked_df, write_files, _INDEX_SCHEMA).write.parquet(
                f"{folder}/index"
            )
        return cls.open(pages_df.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Archive":
        """Open an archive created by :meth:`write`."""
        return cls(folder, spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index"))

    @classmethod
    def scan(cls, spark: SparkSession, folder: str) -> "Archive":
        """Index the response and revisit records in external WARC files, which must use per-record compression."""

        def index_files(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
            for file_name in (
                file_name
                for batch in batches
                for file_name in batch["file_name"].to_pylist()
            ):
                with open_file(f"{folder}/{file_name}") as source:
                    for offset, length, record in scan_records(source):
                        yield {
                            **record.describe(),
                            "file_name": file_name,
                            "offset": offset,
                            "length": length,
                        }

        files_df = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc.gz")
        file_names_df = files_df.select(
            substring_index("path", "/", -1).alias("file_name")
        )
        entries_df = _map_to_rows(file_names_df, index_files, _INDEX_SCHEMA)
        return cls(
            folder, stage(entries_df.where("record_type IN ('response', 'revisit')"))
        )

    def records(
        self, selected_df: DataFrame | None = None, options: ReadOptions = ReadOptions()
    ) -> DataFrame:
        """Read the stored records for the selected index rows (all rows by default).

        Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page ID), ``payload_bytes``,
        ``payload_digest`` and ``payload``, which is null for revisits. A corrupt record fails the job.
        """
        return self._fetch(
            self.index if selected_df is None else selected_df,
            options,
            _RECORD_SCHEMA,
            _read_record,
        )

    def pages(
        self, selected_df: DataFrame | None = None, options: ReadOptions = ReadOptions()
    ) -> DataFrame:
        """Read ``page_id``, ``url`` and ``html`` for the selected index rows (all rows by default).

        A revisit resolves to its response's payload, or null if the response is missing. Payloads that were stored
        chunked, compressed or in another charset are decoded by :func:`weekahead.llm.http_bodies.decode_body`.
        """

        def read_page(member: memoryview, entry: dict) -> dict:
            record = _read_record(member, entry)
            html = decode_body(
                record["payload"], record["http_header"], options.most_inflated_bytes
            )
            return entry | {
                "payload": None if html is None else html.encode(errors="replace")
            }

        responses_df = self.index.where("record_type = 'response'").dropDuplicates(
            ["response_id"]
        )
        responses_df = stage(
            responses_df.select(
                "response_id", "file_name", "offset", "length", "payload_digest"
            )
        )
        requested_df = (self.index if selected_df is None else selected_df).select(
            "page_id", "url", "record_id", "response_id"
        )
        joined_df = stage(requested_df.join(responses_df, "response_id", "left"))
        schema = "page_id long, url string, payload binary"
        page_cols = ("page_id", "url")
        fetched_df = self._fetch(
            joined_df.where("file_name IS NOT NULL"),
            options,
            schema,
            read_page,
            *page_cols,
        )
        unmatched_df = joined_df.where("file_name IS NULL").select(*page_cols)
        html = col("payload").cast("string").alias("html")
        return fetched_df.unionByName(unmatched_df, allowMissingColumns=True).select(
            *page_cols, html
        )

    def _fetch(
        self,
        entries_df: DataFrame,
        options: ReadOptions,
        schema: str,
        parse_fn: Callable[[memoryview, dict], dict],
        *extra_cols: str,
    ) -> DataFrame:
        """Fetch each entry's stored bytes and pass them to ``parse_fn`` with its location, digest and ``extra_cols``."""
        folder = self.folder

        def read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for file_name, file_entries in groupby(rows, itemgetter("file_name")):
                with open_file(f"{folder}/{file_name}") as source:
                    for start, end, range_entries in options.byte_ranges(file_entries):
                        data = memoryview(source.read_at(end - start, start))
                        for entry in range_entries:
                            yield parse_fn(
                                data[entry["offset"] - start :][: entry["length"]],
                                entry,
                            )

        # Index rows are tiny, so size partitions by the bytes they will fetch. Including record_id in the
        # partition key avoids skew when many pages refer to the same record.
        stored_bytes = entries_df.agg(zeroifnull(F.sum("length"))).first()[0]
        num_partitions = compute_num_groups(
            entries_df.sparkSession, stored_bytes, _STORED_BYTES_PER_TASK
        )
        partitioned_df = entries_df.repartitionByRange(
            num_partitions, "file_name", "offset", "record_id"
        )
        partitioned_df = partitioned_df.select(
            "file_name", "offset", "length", "payload_digest", *extra_cols
        )
        return _map_to_rows(
            partitioned_df.sortWithinPartitions("file_name", "offset"),
            read_ranges,
            schema,
        )


def _mark_revisits(
    pages_df: DataFrame, min_revisit_bytes: int, staging_folder: str
) -> DataFrame:
    """Return ``page_id``, ``url``, ``payload`` and, for revisits, the ID and URL of the ``original`` page.

    The aggregation groups digests rather than payloads and combines map-side. Payloads are shuffled only when the
    table of duplicated digests is too large to broadcast, in a sort-merge join whose skewed partitions Spark splits.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_df = pages_df.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        # Use SHA-256 because the archive's SHA-1 digest is vulnerable to collision attacks.
        unhex(sha2(payload, 256)).alias("identity"),
    )
    by_digest = hashed_df.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "identity"
    )
    counts_df = by_digest.agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("copies")
    )
    originals_df = stage(counts_df.where("copies > 1").drop("copies"), staging_folder)
    size_expr = zeroifnull(F.sum(_ROW_BYTES + zeroifnull(octet_length("original.url"))))
    can_broadcast = originals_df.agg(size_expr).first()[0] <= _MAX_BROADCAST_BYTES
    joined_df = hashed_df.join(
        originals_df.hint("broadcast" if can_broadcast else "merge"), "identity", "left"
    )
    is_revisit = col("original").isNotNull() & ~col("original.page_id").eqNullSafe(
        col("page_id")
    )
    return joined_df.select(
        "page_id", "url", "payload", when(is_revisit, col("original")).alias("original")
    )


def _build_page_record(row: dict, date: str) -> tuple[Record, dict]:
    """Build the WARC record and index entry for a row from :func:`_mark_revisits`."""
    digest = payload_digest(row["payload"])
    page = Capture(row["page_id"], row["url"], digest)
    original = row["original"]
    record = Record.of_page(
        page, row["payload"], date, original and Capture(**original, digest=digest)
    )
    record_id = record.fields["WARC-Record-ID"]
    return record, {
        "url": page.url,
        "payload_digest": digest,
        "payload_bytes": len(row["payload"]),
        "page_id": page.page_id,
        "record_type": record.fields["WARC-Type"],
        "record_id": record_id,
        "response_id": record.fields.get("WARC-Refers-To", record_id),
    }


def _read_record(member: memoryview, entry: dict) -> dict:
    try:
        record = Record.unpack(member).describe()
        if record["payload_digest"] != entry["payload_digest"]:
            raise ValueError("its payload is not the indexed one")
    except (ValueError, zlib.error) as error:
        raise ValueError(
            f"the record at byte {entry['offset']} of {entry['file_name']} is damaged: {error}"
        ) from error
    return record


def _map_to_rows(
    df: DataFrame,
    partition_fn: Callable[[Iterable[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's batches, buffering its output rows into batches of a few megabytes."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in partition_fn(batches):
            rows.append(row)
            if (
                buffered_bytes := buffered_bytes
                + _ROW_BYTES
                + len(row.get("payload") or b"")
            ) >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(map_partition, schema)
