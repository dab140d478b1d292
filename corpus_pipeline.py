"""Build a tokenized training mix from raw documents: toxicity filtering, deduplication, source mixing and BPE encoding.

Each stage takes a session, the previous stage's output and the data directory. All but the last preserve the columns
of ``documents``. Stage outputs are materialized as Parquet in the cluster's shared directory, and only the final output
is retained. Every stage processes texts of any length without truncation and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from weekahead.llm import bpe
from weekahead.llm.jaccard_join import drop_near_duplicates
from weekahead.llm.mixing import mix_documents
from weekahead.llm.queries import (
    RANKS_FILE,
    read_table,
    read_training_labels,
    resolve_vocabulary_path,
)
from weekahead.llm.staging import stage, workspace, write_order_key
from weekahead.llm.substring_dedup import deduplicate_substrings
from weekahead.llm.toxicity import ToxicityModel
from weekahead.sources.shared import scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.5. Duplicate rows and null or empty texts are preserved."""
    return ToxicityModel.fit(docs, read_training_labels(spark, sf_dir)).drop_toxic(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of exact and near duplicates.

    Null and empty texts are kept once per id.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen substrings and recompute ``n_chars``, dropping documents that lose all their words.

    Rows with a null text or id are unchanged. Duplicate rows count as one document and all get the same result.
    """
    return deduplicate_substrings(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times according to the source mixture, and return the rows in mixture order.

    Texts that are null or have no words are dropped. A null source is treated as its own source, and duplicate rows
    count as separate documents.
    """
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode every row, including duplicates, returning ``doc_id``, ``ids``, ``n_tokens`` and ``position``.

    Sorting by ``position`` restores the mixture order. A null text produces no token ids.
    """
    positioned_df = docs.select(
        "doc_id", "text", write_order_key(docs).alias("position")
    )
    encoded_df = bpe.encode(
        positioned_df, resolve_vocabulary_path(RANKS_FILE), keep=["doc_id", "position"]
    )
    return encoded_df.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), "position"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", keep_one_of_each_class),
    ("substring_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_transform) = STAGES
    with scratch_folder(spark) as staging_dir:
        for _, transform in intermediate_stages:
            with workspace(spark):
                docs = stage(transform(spark, docs, sf_dir), staging_dir)
        return stage(final_transform(spark, docs, sf_dir))
