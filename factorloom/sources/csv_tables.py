"""Read and write market-wide tables as CSV, the format researchers use to exchange them."""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.dates import ISO_DATE_FORMAT, parse_date
from factorloom.functions.expressions import alias_exprs, require_columns, with_columns
from factorloom.functions.numbers import finite_or_null
from factorloom.sources.csv_records import (
    has_large_files,
    has_quoted_line_breaks,
    read_large_file_records,
)

# Files up to this size are read by a single task. Larger files are split across multiple tasks.
MAX_WHOLE_FILE_BYTES = 16 * 2**20

# Escape quotes by doubling them (RFC 4180) and preserve leading and trailing whitespace in fields.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers and ISO dates, overwriting existing output.

    Sort order is preserved when the part files are read in file name order.
    """
    df.write.csv(
        path, mode="overwrite", header=True, dateFormat=ISO_DATE_FORMAT, **CSV_OPTIONS
    )


def scan_table_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    date_pattern: str = ISO_DATE_FORMAT,
    line_breaks: bool = True,
    optional: Mapping[str, str] | None = None,
    order_as: str | None = None,
) -> DataFrame:
    """Read the declared columns of a CSV table by header name. All files must have the same header.

    Large files are read in parallel. Set ``line_breaks=False`` to skip the scan for multiline fields when the input
    is known to have none. ``optional`` columns are read if present in the header. ``order_as`` names an extra sort
    key column that orders rows by file name and position; its ``line`` field is unique and increases monotonically
    within each file. A record whose field count differs from the header's fails the job.
    """
    # Use a null marker that never occurs in the data, so an empty field is null but "" is an empty string.
    options = {**CSV_OPTIONS, "nullValue": uuid.uuid4().hex, "mode": "FAILFAST"}
    read = partial(
        spark.read.options(columnPruning=False, **options).csv,
        path,
        header=True,
        enforceSchema=False,
    )
    raw_df = read(multiLine=line_breaks)
    require_columns(raw_df, column_types, path)
    column_types = {
        **column_types,
        **{
            name: dtype
            for name, dtype in (optional or {}).items()
            if name in raw_df.columns
        },
    }

    def select_with_position(df: DataFrame, parity: int) -> DataFrame:
        return df.select(
            *column_types,
            *alias_exprs(
                _place=_position_expr(
                    "_metadata", f"2 * monotonically_increasing_id() + {parity}"
                )
            ),
        )

    large_file_args = (spark, path, MAX_WHOLE_FILE_BYTES)
    is_large = F.col("_metadata.file_size") > MAX_WHOLE_FILE_BYTES
    if not (line_breaks and has_large_files(*large_file_args)):
        cells_df = select_with_position(raw_df, 0)
    elif has_quoted_line_breaks(*large_file_args):
        multiline_df = _extract_cells(
            read_large_file_records(*large_file_args),
            raw_df.columns,
            list(column_types),
            options,
        )
        cells_df = select_with_position(raw_df.filter(~is_large), 0).union(multiline_df)
    else:
        single_line_df = read(schema=raw_df.schema, multiLine=False).filter(is_large)
        cells_df = select_with_position(raw_df.filter(~is_large), 0).union(
            select_with_position(single_line_df, 1)
        )
    untyped_df = (
        cells_df.withColumnRenamed("_place", order_as)
        if order_as
        else cells_df.drop("_place")
    )
    return parse_cells(untyped_df, column_types, date_pattern)


def _position_expr(block_col: str, line_expr: str) -> str:
    return f"struct({block_col}.file_path, {block_col}.file_block_start, {line_expr} AS line)"


def _extract_cells(
    records_df: DataFrame,
    header: Sequence[str],
    columns: Sequence[str],
    options: Mapping,
) -> DataFrame:
    """Extract the requested columns and the position (``_place``) of each record.

    The job fails unless every file's header has these columns at the same indices.
    """
    schema = ", ".join(f"cell_{i} STRING" for i in range(len(header)))
    parsed_df = records_df.withColumn("cells", F.from_csv("text", schema, options))
    cell_cols = [F.col(f"cells.cell_{header.index(name)}") for name in columns]
    header_error = F.expr(
        "raise_error(concat('The header of ', place.file_path, ' differs from the others'))"
    )
    is_data = (
        F.when(~F.col("is_header"), True)
        .when(F.array(*cell_cols) == F.lit(list(columns)), False)
        .otherwise(header_error)
    )
    return parsed_df.filter(is_data).select(
        *cell_cols, F.expr(_position_expr("place", "2 * place.line + 1"))
    )


def parse_cells(
    df: DataFrame, column_types: Mapping[str, str], date_pattern: str
) -> DataFrame:
    """Cast string columns to their declared types. NaN and infinity become null; malformed values fail the job."""
    cast_exprs = {
        name: _parse_cell_expr(f"`{name}`", dtype, date_pattern)
        for name, dtype in column_types.items()
    }
    finite_exprs = {
        name: finite_or_null(f"`{name}`")
        for name, dtype in column_types.items()
        if dtype == "double"
    }
    return with_columns(with_columns(df, **cast_exprs), **finite_exprs)


def _parse_cell_expr(cell_expr: str, dtype: str, date_pattern: str) -> str:
    if dtype == "string":
        return cell_expr
    if dtype == "date":
        parsed_expr = parse_date(cell_expr, date_pattern)
    else:
        error_expr = f"raise_error(concat('Malformed {dtype}: ', {cell_expr}))"
        parsed_expr = f"coalesce(try_cast({cell_expr} AS {dtype}), {error_expr})"
    return f"IF({cell_expr} <> '', {parsed_expr}, NULL)"
