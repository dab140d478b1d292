"""Store token ids as Arrow stream files of fixed-length sequences, which a trainer can memory-map for random access.

Documents are concatenated in a given order, each terminated by an EOS id, and split into sequences. A document never
spans files. Each file has one row per sequence:

- ``input_ids``, ``attention_mask``: fixed-size lists. The mask is false on the padding of a file's last sequence.
- ``doc_ids``, ``doc_starts``: the documents that start in the sequence, and their offsets within it.

The Parquet table ``manifest`` lists the files in order. Each task attempt writes uniquely named files, and only the
attempt that Spark commits is recorded in the manifest, so files orphaned by a lost executor are never read.
"""

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, spark_partition_id
from tokenizers import Tokenizer

from weekahead.llm.arrays import Ragged, lengths_to_offsets
from weekahead.llm.batches import cache_per_worker, iter_slices
from weekahead.llm.chunks import ChunkCache, join_chunks, read_byte_level_tokenizer
from weekahead.llm.files import create_file, resolve_filesystem
from weekahead.llm.staging import stage
from weekahead.sources.shared import scratch_folder

_SEQUENCES_PER_BATCH = 1024
_DOCUMENTS_PER_BATCH = 512


@dataclass(frozen=True)
class TokenFileLayout:
    """Token file settings. A file is closed after the batch of documents in which it reaches ``tokens_per_file``."""

    sequence_length: int = 1024
    end_id: int = 0
    tokens_per_file: int = 2**23


class TokenFile:
    """Reader for one token file. Local files are memory-mapped, and their sequences are zero-copy views."""

    def __init__(self, path: str):
        filesystem, name = resolve_filesystem(path)
        source = (
            pa.memory_map(name)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_stream(name)
        )
        with source:
            self._table = pa.ipc.open_stream(source).read_all()

    def __len__(self) -> int:
        return self._table.num_rows

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Return the token ids and attention mask of one sequence, without copying either."""
        return (
            self._table["input_ids"][index].values,
            self._table["attention_mask"][index].values,
        )

    def documents(self) -> tuple[pa.Array, Ragged]:
        """Return each document's ``doc_id`` and token ids, including the EOS id."""
        ids, mask, doc_ids = (
            self._table[name].combine_chunks().flatten()
            for name in ("input_ids", "attention_mask", "doc_ids")
        )
        relative_starts = Ragged.from_arrow(self._table["doc_starts"])
        starts = relative_starts.values + np.repeat(
            np.arange(0, len(ids), len(ids) // len(self)), relative_starts.lengths
        )
        return doc_ids, Ragged(ids.to_numpy(), np.append(starts, mask.true_count))


class _Encoder:
    """Wraps a ``tokenizers`` tokenizer with a cache, so each distinct chunk is encoded once."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Model tokens use one character per byte, whereas added tokens are stored verbatim.
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        self._token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )
        self._memo = ChunkCache(self._encode_chunks)

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        ids = self._memo(texts)
        id_type = (
            np.uint16 if max(len(self._token_bytes) - 1, end_id) < 2**16 else np.uint32
        )
        ids_with_eos = np.insert(ids.values.astype(id_type), ids.offsets[1:], end_id)
        return Ragged(ids_with_eos, ids.offsets + np.arange(len(ids) + 1))

    def _encode_chunks(self, chunks: list[str]) -> Ragged:
        """Encode concatenated chunks, as the library is fastest on long texts, then split the ids by byte offset."""
        encodings = self._tokenizer.encode_batch_fast(
            join_chunks(chunks), add_special_tokens=False
        )
        ids = Ragged.from_lists(
            [encoding.ids for encoding in encodings], np.int32
        ).values
        chunk_offsets = Ragged.from_arrow(pa.array(chunks, pa.large_string())).offsets
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), chunk_offsets),
        )


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    layout: TokenFileLayout = TokenFileLayout(),
    order_by: str = "doc_id",
) -> DataFrame:
    """Tokenize every text in full and write the ids to ``folder``, which must not already contain a manifest.

    Returns the manifest: ``file_name``, ``n_documents``, ``n_sequences``, ``n_tokens``, plus ``first_sequence`` and
    ``first_token``, the running totals over preceding files. A null or empty text encodes to just the EOS id. Every row
    is written, sorted by the ``order_by`` column (e.g. its position in a data mix) with nulls first and ties broken by
    id and text. A very long text is never split across files, so it enlarges its file. Empty input gives an empty
    manifest.
    """
    spark = docs.sparkSession
    get_encoder = cache_per_worker(
        spark, read_byte_level_tokenizer(tokenizer_path), _Encoder
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index, (rows, ids) in enumerate(
            _iter_file_contents(batches, get_encoder(), layout)
        ):
            partition_id = rows["part"][0].as_py()
            name = (
                f"tokens-{partition_id:05d}-{file_index:04d}-{uuid.uuid4().hex}.arrows"
            )
            sequences = _pack_sequences(rows["doc_id"].combine_chunks(), ids, layout)
            _write_stream(f"{folder}/{name}", sequences)
            counts = {
                "n_documents": len(ids),
                "n_sequences": len(sequences),
                "n_tokens": len(ids.values),
            }
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "part": partition_id,
                        "number": file_index,
                        "file_name": name,
                        **counts,
                    }
                ]
            )

    text = make_valid_utf8("text").alias("text")
    texts = docs.select(col("doc_id").cast("long"), text, docs[order_by].alias("turn"))
    sorted_texts = (
        texts.repartitionByRange("turn", "doc_id")
        .sortWithinPartitions("turn", "doc_id", "text")
        .drop("turn")
    )
    entries = sorted_texts.withColumn("part", spark_partition_id()).mapInArrow(
        write_partition,
        "part long, number long, file_name string, n_documents long, n_sequences long, n_tokens long",
    )
    # An unpartitioned window is acceptable here because there is only one row per file.
    window = Window.orderBy("part", "number")
    totals = {
        f"first_{unit}": F.sum(f"n_{unit}s").over(window) - col(f"n_{unit}s")
        for unit in ("sequence", "token")
    }
    with scratch_folder(spark) as scratch:
        stage(entries, scratch).withColumns(totals).drop(
            "part", "number"
        ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers, including the EOS id.
    """

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            doc_ids, ids = TokenFile(f"{folder}/{entry['file_name']}").documents()
            for batch_start in range(0, len(ids), _DOCUMENTS_PER_BATCH):
                offsets = ids.offsets[
                    batch_start : batch_start + _DOCUMENTS_PER_BATCH + 1
                ]
                id_bytes = (
                    ids.values[offsets[0] : offsets[-1]].astype("<u4").view(np.uint8)
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.slice(batch_start, _DOCUMENTS_PER_BATCH),
                        "start": entry["first_token"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": Ragged(id_bytes, 4 * (offsets - offsets[0])).to_binary(),
                    }
                )

    entries = read_manifest(spark, folder).select("file_name", "first_token")
    n_partitions = min(
        max(entries.count(), 1), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return entries.repartition(n_partitions).mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def _iter_file_contents(
    batches: Iterable[pa.RecordBatch], encoder: _Encoder, layout: TokenFileLayout
) -> Iterator[tuple[pa.Table, Ragged]]:
    """Yield the rows (without ``text``) and token ids for each output file."""
    buffered_batches, ids = [], None
    for batch in iter_slices(batches):
        encoded = encoder.encode(batch["text"], layout.end_id)
        ids = ids.extend(encoded) if buffered_batches else encoded
        buffered_batches.append(batch.drop_columns("text"))
        if len(ids.values) >= layout.tokens_per_file:
            yield pa.Table.from_batches(buffered_batches), ids
            buffered_batches = []
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches), ids


def _pack_sequences(
    doc_ids: pa.Array, ids: Ragged, layout: TokenFileLayout
) -> pa.Table:
    length = layout.sequence_length
    padding = (0, -len(ids.values) % length)
    padded = np.pad(ids.values, padding, constant_values=layout.end_id)
    mask = np.pad(np.ones(len(ids.values), bool), padding)
    starts = ids.offsets[:-1]
    list_offsets = pa.array(
        np.searchsorted(starts, np.arange(0, len(padded) + 1, length)), pa.int32()
    )
    return pa.table(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, length),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_starts": pa.ListArray.from_arrays(
                list_offsets, pa.array(starts % length, pa.int32())
            ),
        }
    )


def _write_stream(path: str, sequences: pa.Table) -> None:
    with create_file(path) as sink, pa.ipc.new_stream(sink, sequences.schema) as writer:
        writer.write_table(sequences, _SEQUENCES_PER_BATCH)
