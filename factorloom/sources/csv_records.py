"""Parallel reads of large CSV files whose quoted fields may contain line breaks.

A task that starts mid-file cannot tell whether it is inside a quoted field, so files are first split into blocks
of lines. Under RFC 4180, only a line with an odd number of quotes starts or ends a multiline record. Counting these
quote transitions in all preceding blocks gives each block's initial state. Blocks with no multiline records are
never shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.expressions import alias_exprs, with_columns
from factorloom.functions.windows import TimeSeriesWindow
from factorloom.sources.scratch import materialize

# Longer quoted fields are treated as corrupt, so an unclosed quote cannot pull the rest of a file into one task.
MAX_QUOTED_BYTES = 2**28

_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_FIELD_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PREFIX_PATTERN}"|(?!")[^,]*+),)*+{_QUOTED_PREFIX_PATTERN}\z'
)
_WELL_FORMED_PATTERN = rf'\A(?:(?:{_QUOTED_PREFIX_PATTERN}"|[^,"\n]*+)(?:,|\r?\z))*+\z'


def has_large_files(spark: SparkSession, path: str, min_bytes: int) -> bool:
    """Return whether any file is larger than ``min_bytes``, without opening the smaller files."""
    return not _read_large_file_lines(spark, path, min_bytes).isEmpty()


def has_quoted_line_breaks(spark: SparkSession, path: str, min_bytes: int) -> bool:
    """Return whether any file larger than ``min_bytes`` contains a multiline field."""
    lines = _read_large_file_lines(spark, path, min_bytes)
    return not lines.filter(
        F.col("value").contains('"') & F.col("value").rlike(_UNCLOSED_FIELD_PATTERN)
    ).isEmpty()


def read_large_file_records(
    spark: SparkSession, path: str, min_bytes: int
) -> DataFrame:
    """Read the records of files larger than ``min_bytes`` as ``place``, ``is_header`` and ``text`` columns.

    ``place`` sorts by file and position. Lines end with LF or CRLF, and blank lines between records are skipped. A
    stray quote in an unquoted field fails the job, unless its file has no multiline fields.
    """
    raw_df = _read_large_file_lines(spark, path, min_bytes, line_end="\n")
    lines = raw_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS line",
        "value AS text",
    )
    has_odd_quotes = F.col("text").contains('"') & (
        F.size(F.split("text", '"')) % 2 == 0
    )
    # File splits depend on the available cores, so materialize to give every downstream read the same splits.
    lines = materialize(
        lines.withColumns(
            {
                "is_odd": has_odd_quotes,
                "opens": has_odd_quotes & F.col("text").rlike(_UNCLOSED_FIELD_PATTERN),
            }
        )
    )

    positioned_df = lines.join(
        _summarize_blocks(lines), ["file_path", "file_block_start"]
    )
    positioned_df = with_columns(
        positioned_df, place="struct(file_path, file_block_start, line)"
    )
    is_single_line_block = F.expr("n_turns = 0 AND turns_before % 2 = 0")
    records_df = (
        positioned_df.filter(is_single_line_block)
        .select("place", "header", "text")
        .union(_rejoined(positioned_df.filter(~is_single_line_block)))
    )
    return records_df.filter(r"text NOT IN ('', '\r')").selectExpr(
        "place",
        "place.line = header AS is_header",
        r"trim(TRAILING '\r' FROM text) AS text",
    )


def _read_large_file_lines(
    spark: SparkSession, path: str, min_bytes: int, line_end: str | None = None
) -> DataFrame:
    return spark.read.text(path, lineSep=line_end).filter(
        f"_metadata.file_size > {min_bytes}"
    )


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Return, for each block, its file's ``header`` line ID and the quote transition counts within and before it."""
    blocks_df = lines.groupBy("file_path", "file_block_start").agg(
        *alias_exprs(
            n_odd="count_if(is_odd)",
            opens="bool_or(opens)",
            n_bytes="sum(octet_length(text))",
            first_line=r"min(line) FILTER (WHERE text NOT IN ('', '\r'))",
        )
    )
    file_window = TimeSeriesWindow("file_block_start", ["file_path"])
    transitions_df = with_columns(
        blocks_df, n_turns=f"IF(bool_or(opens) {file_window.whole}, n_odd, 0)"
    )
    blocks_df = materialize(
        with_columns(
            transitions_df,
            turns_before=f"sum(n_turns) {file_window.so_far} - n_turns",
            header=f"first(first_line, true) {file_window.whole}",
        )
    )
    fully_quoted_blocks = blocks_df.filter(
        "n_turns = 0 AND turns_before % 2 = 1"
    ).groupBy("file_path", "turns_before")
    if (
        oversized_field := fully_quoted_blocks.agg(*alias_exprs(n_bytes="sum(n_bytes)"))
        .filter(f"n_bytes > {MAX_QUOTED_BYTES}")
        .first()
    ):
        raise ValueError(
            f"Broken quotes in {oversized_field.file_path}: one stays open for {oversized_field.n_bytes} bytes"
        )
    return blocks_df.select(
        "file_path", "file_block_start", "header", "n_turns", "turns_before"
    )


def _rejoined(lines: DataFrame) -> DataFrame:
    """Reassemble lines into records. The nth multiline record spans quote transitions 2n - 1 to 2n."""
    block_window = TimeSeriesWindow("line", ["file_path", "file_block_start"])
    transitions_df = with_columns(
        lines, turns=f"turns_before + count_if(is_odd) {block_window.so_far}"
    )
    is_fragment = F.expr("is_odd OR turns % 2 = 1")
    fragments_by_record = transitions_df.filter(is_fragment).groupBy(
        "file_path", "header", F.expr("(turns + 1) DIV 2")
    )
    sorted_lines_expr = (
        "sort_array(collect_list(struct(file_block_start, line, text))).text"
    )
    multiline_df = fragments_by_record.agg(
        *alias_exprs(place="min(place)", text=rf"array_join({sorted_lines_expr}, '\n')")
    )

    error_expr = F.expr(
        "raise_error(concat('Broken quotes in ', file_path, ': ', left(text, 200)))"
    )
    validated_text = F.when(
        F.col("text").rlike(_WELL_FORMED_PATTERN), F.col("text")
    ).otherwise(error_expr)
    return (
        transitions_df.filter(~is_fragment)
        .select("place", "header", "text")
        .union(multiline_df.select("place", "header", validated_text))
    )
