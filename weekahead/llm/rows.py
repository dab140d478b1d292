"""Pass a document's columns through an operator in one struct, avoiding name collisions with the operator's columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct


def pack_row_without_text() -> Column:
    """Pack all columns into a ``row`` struct. Its ``text`` is set to null because the text is passed separately."""
    return struct("*").withField("text", lit(None).cast("string")).alias("row")


def unpack_rows(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Expand the ``row`` struct into columns, taking ``text`` from ``text_col``."""
    return df.select(col("row").withField("text", col(text_col)).alias("row")).select(
        "row.*"
    )
