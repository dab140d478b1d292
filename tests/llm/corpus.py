"""Small synthetic corpora with edge-case rows for operator tests."""

import random
import re
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from weekahead.sources.tables import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "group",
    "key",
    "digest",
    "version",
    "start",
    "size",
    "score",
    "ids",
    "spans",
    "bucket",
    "verdict",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "one",
    "ONE two",
    "  lead and trail \n",
    "É é ß İ 日本語 😀 á no break wide　space \x1c \x85 \x00",
    "it's they're we'll 'r ''s 12 345.6",
    "a<|endoftext|> <|endoftext|>\n <|endo b",
    "x" * 3000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    syllables = ["ba", "ke", "li", "mo", "ru", "sen", "ta", "vor", "wi", "zel"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def generate_prose(rng: random.Random, n_sentences: int) -> str:
    sentences = (
        " ".join(generate_words(rng, rng.randint(5, 14))).capitalize() + "."
        for _ in range(n_sentences)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    sources: Sequence[str | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame from ``texts`` in shuffled row order. Ids default to a sequence starting at 0."""
    ids = ids or range(len(texts))
    sources = sources or [None] * len(texts)
    lengths = [None if text is None else len(text) for text in texts]
    rows = list(zip(ids, texts, [None] * len(texts), sources, lengths))
    random.Random(0).shuffle(rows)
    return create_small_dataframe(spark, rows, SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "dotted.name"))
    )


def assert_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert result_df.select(*CONFLICTING_COLUMNS).distinct().collect() == [
        ("mine",) * len(CONFLICTING_COLUMNS)
    ]


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def run_sql(sql: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
