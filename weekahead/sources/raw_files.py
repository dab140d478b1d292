"""Read text files as numbered lines with access to each file's header. Supports LF and CRLF line endings.

Two input formats are accepted, both with a ``file_name`` column to filter on. A whole-file table has one ``file_text``
row per file. A folder scan has one ``line`` row per line, so large files are read in parallel splits and no task has
to load an entire file. Line numbering relies on scan order: rows may be filtered or materialized, but must not be
shuffled before they are numbered.
"""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from weekahead.operators.frames import aggregate, join_summary
from weekahead.sources.shared import materialize

_NORMALIZED_TEXT_EXPR = r"replace(file_text, '\r\n', '\n')"
_HEADER_EXPR = rf"substring_index({_NORMALIZED_TEXT_EXPR}, '\n', 1) AS header"
_SPLIT_KEY = ["file_name", "split_start"]


def scan_folder(
    reader: DataFrameReader | DataStreamReader, folder: str, pattern: str
) -> DataFrame:
    """Read the files matching the glob ``pattern``, one row per line. Filtering on ``file_name`` prunes whole files."""
    return reader.text(folder, lineSep="\n", pathGlobFilter=pattern).selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_size AS file_bytes",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )


def is_whole_file_scan(files_df: DataFrame) -> bool:
    return "file_text" in files_df.columns


def extract_headers(files_df: DataFrame) -> DataFrame:
    """Return each ``file_name`` with its first line as ``header``."""
    if is_whole_file_scan(files_df):
        return files_df.selectExpr("file_name", _HEADER_EXPR)
    return (
        _summarize_splits(_add_line_position(files_df))
        .filter("lines_before = 0")
        .select("file_name", "header")
    )


def extract_data_lines(files_df: DataFrame, **header_exprs: str) -> DataFrame:
    """Return ``file_name``, ``line_number`` and ``line`` for each non-empty line after the header.

    ``header_exprs`` maps extra column names to SQL expressions over ``header``. They are evaluated at the file level
    rather than for every line.
    """
    header_columns = [
        f"{expression} AS {name}" for name, expression in header_exprs.items()
    ]
    if is_whole_file_scan(files_df):
        with_header_df = files_df.selectExpr(
            "file_name", "file_text", _HEADER_EXPR
        ).selectExpr("file_name", "file_text", *header_columns)
        lines_df = with_header_df.selectExpr(
            "*", rf"posexplode(split({_NORMALIZED_TEXT_EXPR}, '\n')) AS (place, line)"
        )
        line_number_expr = "bigint(place + 1)"
        line_expr = "line"
    else:
        # Materialize the lines before counting them, since a second scan could use different split boundaries.
        positioned_df = materialize(_add_line_position(files_df))
        splits_df = _summarize_splits(positioned_df).selectExpr(
            *_SPLIT_KEY, "first_place", "lines_before", "open_place", *header_columns
        )
        lines_df = join_summary(positioned_df, splits_df, _SPLIT_KEY)
        line_number_expr = "lines_before + place - first_place + 1"
        line_expr = _strip_carriage_return_expr("line", "place <=> open_place")
    numbered_df = lines_df.selectExpr(
        "file_name",
        f"{line_number_expr} AS line_number",
        f"{line_expr} AS line",
        *header_exprs,
    )
    return numbered_df.filter("line_number > 1 AND line != ''")


def _add_line_position(files_df: DataFrame) -> DataFrame:
    """Add a position column, ``place``, that is consecutive within each split."""
    return files_df.selectExpr("*", "monotonically_increasing_id() AS place")


def _summarize_splits(positioned_df: DataFrame) -> DataFrame:
    """Return one row per split with ``first_place``, ``lines_before``, ``open_place`` and the file's ``header``.

    ``first_place`` is the position of the split's first line, and ``lines_before`` counts the lines in the file's
    earlier splits. ``open_place`` is the position of the file's last line if it has no trailing line feed.
    """
    split_stats_df = aggregate(
        positioned_df,
        [*_SPLIT_KEY, "file_bytes"],
        first_place="min(place)",
        first_line="min_by(line, place)",
        line_count="count(*)",
        bytes_if_ended="sum(octet_length(line) + 1)",
    )
    cumulative_window = "OVER (PARTITION BY file_name ORDER BY split_start)"
    offsets_df = split_stats_df.selectExpr(
        "*",
        f"sum(line_count) {cumulative_window} - line_count AS lines_before",
        f"IF(sum(bytes_if_ended) {cumulative_window} > file_bytes, first_place + line_count - 1, NULL) AS open_place",
    )
    first_line_expr = _strip_carriage_return_expr(
        "first_line", "first_place <=> open_place"
    )
    return offsets_df.selectExpr(
        "*", f"first({first_line_expr}) {cumulative_window} AS header"
    )


def _strip_carriage_return_expr(line: str, is_unterminated: str) -> str:
    """Build SQL that strips a trailing carriage return only if it was part of a CRLF line ending."""
    return rf"IF(endswith({line}, '\r') AND NOT ({is_unterminated}), left({line}, length({line}) - 1), {line})"
