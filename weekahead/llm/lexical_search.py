"""Exact BM25 search that prunes nearly all documents using bit-sliced Bloom signatures.

The index is a table of document blocks, built without a shuffle. A document's signature contains each of its terms
once for every term frequency level reached. A weighted sum of a query's bit slices gives an upper bound on each
document's score. Documents are then scored exactly, highest bound first, until the remaining bounds fall below the
current top-k threshold. Each task maintains its top-k results across blocks.

Queries are broadcast in rounds of bounded size. Only query term frequencies and each task's top-k results are shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from weekahead.llm.arrays import Ragged, parent_indices, mix64
from weekahead.llm.batches import Columns, map_slices, iter_single_rows
from weekahead.llm.bit_slices import BitSlices
from weekahead.llm.staging import LARGE_ROW_WRITE_OPTIONS, top_k_per_key, stage
from weekahead.llm.words import TokenizedBatch
from weekahead.sources.shared import scratch_folder

BLOCK_BYTES = 2**22
TERMS_PER_ROUND = 2**19

# A term is a run of ASCII letters, digits and non-ASCII characters.
_IS_TERM_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
# Term frequency thresholds that each add a signature entry. Bounds assume the highest frequency below the next level.
_TF_LEVELS = np.array([1, 2, 3, 6, 16])
_TERMS_AT_ONCE, _DOCUMENTS_AT_ONCE = 128, 16

_BLOCK_SCHEMA = (
    "n_documents long, n_terms long, terms array<string>, holders array<int>, doc_ids array<long>, widths array<byte>, "
    "slices binary, posting_counts array<int>, posted_terms array<int>, posted_repeats array<int>"
)


@dataclass(frozen=True)
class BM25Config:
    """BM25 with integer arithmetic for reproducible scores and ties. ``k1`` is in tenths and ``b`` in percent.

    Given ``N`` documents with ``L`` terms in total, document frequency ``df``, term frequency ``tf`` and document
    length ``n``, each occurrence of a term in the query adds ``w * (10**9 * tf // (1000 * tf + k1 * m))``, where
    ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and ``m = 100 - b + b * n * N // L``.
    """

    k1: int = 8
    b: int = 75

    def __post_init__(self):
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError("k1 must not be negative, and b must be from 0 to 100")

    def length_norms(
        self, lengths: np.ndarray, num_docs: int, total_terms: int
    ) -> np.ndarray:
        return np.array(
            [
                100 - self.b + self.b * length * num_docs // total_terms
                for length in lengths.tolist()
            ]
        )

    def saturation(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return 10**9 * term_freqs // np.maximum(1000 * term_freqs + self.k1 * norms, 1)


@dataclass(frozen=True)
class SignatureIndex:
    """A search index with one row per block. ``blocks`` can be saved like any table, or unioned to merge indexes."""

    blocks: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "SignatureIndex":
        """Index each full text, lowercasing ASCII letters, in blocks of about ``block_bytes`` of text.

        Rows with a null id or no terms (including null texts) are skipped. Duplicate rows count as separate documents.
        A text larger than a block is indexed without splitting, using tens of bytes of memory per input byte.
        """
        texts = docs.select(col("doc_id").cast("long"), "text").filter(
            "doc_id IS NOT NULL"
        )
        blocks = map_slices(
            texts, _build_index_block, _BLOCK_SCHEMA, size=block_bytes
        ).filter("n_documents > 0")
        return cls(stage(blocks, **LARGE_ROW_WRITE_OPTIONS))

    def search(
        self,
        queries: DataFrame,
        count: int,
        bm25: BM25Config = BM25Config(),
        terms_per_round: int = TERMS_PER_ROUND,
    ) -> DataFrame:
        """Return the top ``count`` documents per ``item_id`` and ``text``: ``item_id``, ``rank``, ``doc_id``, ``score``.

        Only positive scores are returned, so a query may have fewer rows or none (e.g. a null text or an empty index).
        Ties go to the smaller id. Queries are deduplicated; different texts with the same id, including a null id, are
        ranked separately.
        """
        with scratch_folder(queries.sparkSession) as folder:
            corpus_size = tuple(
                self.blocks.agg(
                    *(zeroifnull(F.sum(name)) for name in ("n_documents", "n_terms"))
                ).first()
            )
            weighted_queries = stage(
                self._weighted(queries, corpus_size[0], folder), folder
            )
            num_rounds = (
                weighted_queries.agg(zeroifnull(F.sum(size("terms")))).first()[0]
                // terms_per_round
                + 1
            )
            round_id = pmod(xxhash64("query"), num_rounds)
            round_hits = [
                self._ask(
                    weighted_queries.filter(round_id == i),
                    count,
                    bm25,
                    corpus_size,
                    folder,
                )
                for i in range(num_rounds)
            ]
            hits = reduce(DataFrame.union, round_hits).join(
                weighted_queries.select("query", "item_id"), "query"
            )
            return stage(hits.select("item_id", "rank", "doc_id", "score"))

    def _weighted(self, queries: DataFrame, documents: int, folder: str) -> DataFrame:
        """Return one row per ``query`` that can match, with its ``terms`` weighted by IDF times query term frequency."""

        def tokenize(batch: pa.RecordBatch) -> Columns:
            vocabulary, rows, term_ids, term_freqs = _postings(batch["text"])
            id_columns = {name: batch[name].take(rows) for name in ("query", "item_id")}
            return {
                **id_columns,
                "term": vocabulary.take(term_ids),
                "repeats": term_freqs,
            }

        distinct_queries = queries.select(
            col("item_id").cast("long"), "text"
        ).distinct()
        keyed_queries = distinct_queries.withColumn(
            "query", monotonically_increasing_id()
        )
        query_terms = stage(
            map_slices(
                keyed_queries,
                tokenize,
                "query long, item_id long, term string, repeats long",
            ),
            folder,
        )
        doc_freqs = self.blocks.selectExpr(
            "inline(arrays_zip(terms, holders)) AS (term, holders)"
        )
        idf = floor(
            1000 * log(lit(2.0 * documents + 2) / (2 * F.sum("holders") + 1))
        ).alias("rarity")
        term_idfs = (
            doc_freqs.join(query_terms.select("term").distinct(), "term")
            .groupBy("term")
            .agg(idf)
        )
        entry = struct("term", (col("rarity") * col("repeats")).alias("weight"))
        scoring_terms = query_terms.join(
            stage(term_idfs.filter("rarity > 0"), folder), "term"
        )
        return scoring_terms.groupBy("query", "item_id").agg(
            collect_list(entry).alias("terms")
        )

    def _ask(
        self,
        queries: DataFrame,
        count: int,
        bm25: BM25Config,
        corpus_size: tuple[int, int],
        folder: str,
    ) -> DataFrame:
        """Run one round of queries in a single pass over the index."""
        queries_bc = queries.sparkSession.sparkContext.broadcast(queries.toArrow())

        def search_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entries = pc.list_flatten(queries_bc.value["terms"]).combine_chunks()
            terms = entries.field("term")
            weights = entries.field("weight").to_numpy()
            keys = _signature_keys(terms)
            ends = np.cumsum(pc.list_value_length(queries_bc.value["terms"]).to_numpy())
            rankings = [
                (slice(start, end), _TopK(count))
                for start, end in zip([0, *ends], ends)
            ]
            for row in iter_single_rows(batches):
                block = _IndexBlock(row, bm25, *corpus_size)
                term_ids = block.codes_of(terms)
                for span, top_k in rankings:
                    block.improve(top_k, keys[:, span], term_ids[span], weights[span])
            for query_id, (_, top_k) in zip(
                queries_bc.value["query"].to_numpy(), rankings
            ):
                query_ids = np.full(len(top_k.ids), query_id)
                yield pa.record_batch(
                    {"query": query_ids, "doc_id": top_k.ids, "score": top_k.scores}
                )

        partition_hits = self.blocks.drop("holders").mapInArrow(
            search_blocks, "query long, doc_id long, score long"
        )
        top_hits = stage(
            top_k_per_key(partition_hits, ["query"], [desc("score"), "doc_id"], count),
            folder,
        )
        queries_bc.destroy()
        return top_hits


class _TopK:
    """Running top-k results for one query. Documents scoring below ``floor`` are rejected."""

    def __init__(self, count: int):
        self._count, self.floor = count, 1
        self.ids = self.scores = np.empty(0, np.int64)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        qualifies = scores >= self.floor
        ids = np.append(self.ids, ids[qualifies])
        scores = np.append(self.scores, scores[qualifies])
        order = np.lexsort([ids, -scores])[: self._count]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self._count > 0:
            self.floor = self.scores[-1]


class _IndexBlock:
    """An index block loaded into a task's memory."""

    def __init__(
        self, row: pa.RecordBatch, bm25: BM25Config, documents: int, terms: int
    ):
        def read_column(name: str) -> np.ndarray:
            return Ragged.from_arrow(row[name]).values

        self._ranking = bm25
        self._terms = row["terms"].flatten()
        self._ids = read_column("doc_ids")
        self._slices = BitSlices(read_column("widths"), read_column("slices"))
        doc_indices = parent_indices(read_column("posting_counts"))
        self._postings = doc_indices << 32 | read_column("posted_terms")
        self._repeats = read_column("posted_repeats").astype(np.int64)
        posting_offsets = np.searchsorted(doc_indices, np.arange(len(self._ids)))
        self._norms = bm25.length_norms(
            np.add.reduceat(self._repeats, posting_offsets), documents, terms
        )
        max_tf = np.maximum.reduceat(self._repeats, posting_offsets)
        tf_bounds = np.vstack([np.minimum(_TF_LEVELS[1:, None] - 1, max_tf), max_tf])
        self._level_gains = np.diff(
            bm25.saturation(tf_bounds, self._norms), axis=0, prepend=0
        )

    def codes_of(self, terms: pa.StringArray) -> np.ndarray:
        """Return each term's index in the block's vocabulary, or the vocabulary size for unknown terms."""
        return pc.index_in(terms, self._terms).fill_null(len(self._terms)).to_numpy()

    def improve(
        self, top_k: _TopK, keys: np.ndarray, term_ids: np.ndarray, weights: np.ndarray
    ) -> None:
        """Update ``top_k`` by scoring every document whose upper bound meets the current threshold."""
        bounds = self.upper_bounds(keys, weights)
        candidates = np.flatnonzero(bounds >= top_k.floor)
        candidates = candidates[np.argsort(-bounds[candidates])]
        while len(candidates):
            rows = candidates[:_DOCUMENTS_AT_ONCE]
            candidates = candidates[_DOCUMENTS_AT_ONCE:]
            top_k.offer(self._ids[rows], self.scores(rows, term_ids, weights))
            candidates = candidates[bounds[candidates] >= top_k.floor]

    def upper_bounds(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        chunks = (
            slice(start, start + _TERMS_AT_ONCE)
            for start in range(0, len(weights), _TERMS_AT_ONCE)
        )
        level_sums = sum(
            self._slices.weighted_sums(keys[:, chunk], weights[chunk])
            for chunk in chunks
        )
        return (level_sums * self._level_gains).sum(axis=0)

    def scores(
        self, rows: np.ndarray, term_ids: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        lookup_keys = rows[:, None] << 32 | term_ids
        positions = np.minimum(
            self._postings.searchsorted(lookup_keys), len(self._postings) - 1
        )
        term_freqs = self._repeats[positions] * (
            self._postings[positions] == lookup_keys
        )
        return self._ranking.saturation(term_freqs, self._norms[rows, None]) @ weights


def _postings(
    texts: pa.Array,
) -> tuple[pa.StringArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and each posting's row index, term id and term frequency, sorted by row and term id."""
    words = TokenizedBatch(texts, ascii_lower=True, word_bytes=_IS_TERM_BYTE)
    term_ids, vocabulary = words.coded()
    pairs, term_freqs = np.unique(
        parent_indices(words.counts) << 32 | term_ids, return_counts=True
    )
    return vocabulary, pairs >> 32, pairs & 0xFFFFFFFF, term_freqs


def _signature_keys(terms: pa.StringArray) -> np.ndarray:
    """Return a hash for each combination of frequency level and term."""
    return mix64(
        TokenizedBatch(terms, word_bytes=_IS_TERM_BYTE).hashes()
        + _TF_LEVELS[:, None].astype(np.uint64)
    )


def _build_index_block(batch: pa.RecordBatch) -> Columns:
    vocabulary, posting_rows, term_ids, term_freqs = _postings(batch["text"])
    doc_rows, posting_counts = np.unique(posting_rows, return_counts=True)
    levels, postings = np.nonzero(term_freqs >= _TF_LEVELS[:, None])
    slices = BitSlices.of(
        _signature_keys(vocabulary)[levels, term_ids[postings]],
        parent_indices(posting_counts)[postings],
        len(doc_rows),
    )
    list_columns = {
        "terms": vocabulary,
        "holders": np.bincount(term_ids),
        "doc_ids": batch["doc_id"].take(doc_rows),
        "widths": slices.widths,
        "posting_counts": posting_counts,
        "posted_terms": term_ids,
        "posted_repeats": term_freqs,
    }
    return {
        "n_documents": [len(doc_rows)],
        "n_terms": [term_freqs.sum()],
        "slices": [slices.bits.tobytes()],
        **{
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_columns.items()
        },
    }
