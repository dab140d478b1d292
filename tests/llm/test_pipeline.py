"""End-to-end tests that the encoded mix reflects every pipeline stage. All toxic text is synthetic."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    generate_prose,
    with_conflicting_columns,
    words_of,
)
from weekahead.llm import bpe
from weekahead.llm.mixing import mix_documents
from weekahead.llm.staging import stage, write_order_key
from weekahead.sources.tables import create_small_dataframe

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_pipeline_removes_bad_documents_and_keeps_clean_ones(
    spark, data_dir, ranks_path, monkeypatch
):
    rng = random.Random(1)
    clean_texts = [
        generate_prose(rng, n_sentences) for n_sentences in (30, 5000, 30, 30)
    ]
    unique_text = generate_prose(rng, 30)
    passage = " ".join(words_of(clean_texts[2])[50:110])
    bad_texts = [
        f"{generate_prose(rng, 5)} You stupid idiot.",
        clean_texts[0],
        clean_texts[1] + " More.",
        f"{passage} {unique_text}",
        None,
        "",
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean_texts, *bad_texts, clean_texts[3]], [*range(10), 3])
    )

    def with_input_checks(stage_fn):
        def wrapper(spark, input_df, input_dir):
            assert (
                input_df.dtypes == docs.dtypes
                and input_df.filter("n_chars != length(text)").isEmpty()
            )
            return stage_fn(spark, input_df, input_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            (name, with_input_checks(stage_fn))
            for name, stage_fn in corpus_pipeline.STAGES
        ],
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    tables_before = set(checkpoint_dir.glob("*/*/_SUCCESS"))
    encoded_df = corpus_pipeline.run(
        spark,
        data_dir(
            documents=docs, labels=create_small_dataframe(spark, [], LABELS_SCHEMA)
        ),
    )
    decoded_rows = sorted(
        (row.doc_id, row.decoded.decode())
        for row in bpe.decode(encoded_df, ranks_path).collect()
    )
    assert decoded_rows == [*enumerate(clean_texts), (7, unique_text)]
    assert len(set(checkpoint_dir.glob("*/*/_SUCCESS")) - tables_before) == 1

    ids, texts = zip(*decoded_rows)
    expected_order = [
        row.doc_id for row in mix_documents(documents(spark, texts, ids)).collect()
    ]
    assert (
        [row.doc_id for row in encoded_df.sort("position").collect()]
        == expected_order
        != list(ids)
    )


def test_staged_table_preserves_row_order(spark):
    skewed_df = spark.range(0, 300, 1, 12).selectExpr(
        "id", "repeat(sha2(string(id), 256), int(id)) AS text"
    )
    for df in (skewed_df, stage(skewed_df)):
        positions_df = df.select("id", write_order_key(df).alias("position"))
        assert [row.id for row in positions_df.sort("position").collect()] == list(
            range(300)
        )


def test_concurrent_staging_leaves_spark_conf_unchanged(spark):
    original_value = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(lambda size: stage(spark.range(size)).count(), range(8))
        ) == list(range(8))
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_value
        == "false"
    )


def test_empty_corpus_produces_empty_mix(spark, data_dir):
    input_dir = data_dir(
        documents=documents(spark, []),
        labels=create_small_dataframe(spark, [], LABELS_SCHEMA),
    )
    assert corpus_pipeline.run(spark, input_dir).collect() == []
