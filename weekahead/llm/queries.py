"""Queries that run each operator on a full table in a data directory and return compact results to compare across runs."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from weekahead.llm import bpe, quality_rules, token_counts, token_files
from weekahead.llm.cotraining import classify_quality
from weekahead.llm.jaccard_join import cluster_documents
from weekahead.llm.lexical_search import SignatureIndex
from weekahead.llm.mixing import compute_mixture_shares
from weekahead.llm.neighbours import CollisionIndex
from weekahead.llm.periodic_runs import detect_runs
from weekahead.llm.staging import stage, workspace
from weekahead.llm.substring_dedup import remove_duplicate_spans
from weekahead.llm.toxicity import ToxicityModel
from weekahead.llm.warc import Archive
from weekahead.llm.words import WHITESPACE_PATTERN
from weekahead.sources.shared import generate_work_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
NUM_NEIGHBOURS = 20
QUERY_ID_STRIDE = 20
NUM_SEARCH_RESULTS = 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_vocabulary_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the file's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name))


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are never used for training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and the SHA-256 of its decimal ids and decoded bytes."""
    round_trip_df = bpe.round_trip(
        read_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(RANKS_FILE, tokenizer_dir),
    )
    return round_trip_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files and read them back; return each document's start offset, token count and CRC-32 of its ids."""
    output_path = output_dir or generate_work_path(spark)
    documents = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        documents, resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir), output_path
    )
    stored_df = token_files.read_documents(spark, output_path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 80% Jaccard similarity on five-word shingles."""
    return cluster_documents(read_table(spark, data_dir, "documents"))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds the context window, and how many characters fit."""
    documents = read_table(spark, data_dir, "documents")
    return token_counts.with_prefix_counts(
        documents, resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    ).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        token_counts.token_count().alias("n_tokens"),
        (token_counts.token_count() > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.max_prefix_length(CONTEXT_TOKENS).alias("fitting_chars"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mixture with source weights 1, 2, 3, 1, ..."""
    return compute_mixture_shares(read_table(spark, data_dir, "documents"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, how much line cleaning removes, and whether it passes the filter."""
    evaluated_df = quality_rules.evaluate_documents(
        read_table(spark, data_dir, "documents")
    )
    return evaluated_df.drop("clean_text").withColumn(
        "failed_rules", array_join("failed_rules", ",")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with the grammar-based model, using insults learned from the training labels."""
    documents = read_table(spark, data_dir, "documents")
    scored_df = ToxicityModel.fit(
        documents, read_training_labels(spark, data_dir)
    ).score(documents)
    return scored_df.select(*_prediction_columns(), "n_clauses")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overall and per-view quality probabilities from co-training, and whether it is kept."""
    scored_df = classify_quality(
        read_table(spark, data_dir, "documents"), read_training_labels(spark, data_dir)
    )
    return scored_df.select(
        *_prediction_columns(),
        (col("score") >= 0.5).alias("kept"),
        "content_score",
        "page_score",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector id, excluding the query vector itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    with workspace(spark):
        neighbours_df = CollisionIndex.build(vectors).search(
            vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0), NUM_NEIGHBOURS
        )
        return stage(neighbours_df, generate_work_path(spark))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages; return total and removed word counts and the SHA-256 of the space-joined remainder."""
    deduplicated_df = remove_duplicate_spans(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", _normalised_text_digest().alias("kept_sha256")
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive and read it back; return each record's payload size, payload digest and type."""
    archive = Archive.write(
        read_table(spark, data_dir, "pages"), output_dir or generate_work_path(spark)
    )
    return archive.records().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 for each benchmark item, to detect benchmark contamination."""
    with workspace(spark):
        index = SignatureIndex.build(read_table(spark, data_dir, "documents"))
        return stage(
            index.search(read_table(spark, data_dir, "benchmark"), NUM_SEARCH_RESULTS),
            generate_work_path(spark),
        )


def summarise_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and SHA-256 digests of all runs and the retained words."""
    longest_run = get(F.filter("runs", lambda run: run.length == col("most_words")), 0)
    run_lines = transform(
        "runs",
        lambda run: concat(
            concat_ws(",", run.start, run.length, run.period), lit("\n")
        ),
    )
    runs_df = detect_runs(docs).withColumn("most_words", array_max("runs.length"))
    return runs_df.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        *(longest_run[name].alias(name) for name in ("start", "length", "period")),
        call_function("div", 1000 * longest_run["length"], longest_run["period"]).alias(
            "exponent_milli"
        ),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        _normalised_text_digest().alias("collapsed_sha256"),
    )


def _normalised_text_digest() -> Column:
    return sha2(
        trim(regexp_replace(coalesce("text", lit("")), WHITESPACE_PATTERN, " ")), 256
    )


def _prediction_columns() -> list[Column | str]:
    return [
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    ]
