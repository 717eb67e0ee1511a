"""Build the monthly factor table from a set of vendor extracts."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from factorloom.columns import FACTOR_COLUMNS, MONTH_KEY
from factorloom.operators.fundamentals import fundamental_factors
from factorloom.operators.resample import (
    REPORT_EXTRA_MONTHS,
    ResampleSource,
    daily_to_monthly,
    quarterly_to_monthly,
    resample_together,
)
from factorloom.operators.technical import technical_factors
from factorloom.sources.catalog import (
    BALANCE_SHEETS,
    DAILY_BARS,
    FIN_INDICATORS,
    INCOME_STATEMENTS,
    STATEMENT_TABLES,
    VALUATION_RATIOS,
    Table,
)

Extracts = Mapping[Table, DataFrame]

# The fields used to compute factors. The other extracts only determine which months are kept for each symbol.
FACTOR_INPUTS = (
    "close",
    *VALUATION_RATIOS,
    *FIN_INDICATORS.fields,
    *INCOME_STATEMENTS.fields,
    *BALANCE_SHEETS.fields,
)


def resample_extract_monthly(df: DataFrame, table: Table) -> DataFrame:
    """Resample one extract to month-end frequency."""
    resample = quarterly_to_monthly if table in STATEMENT_TABLES else daily_to_monthly
    return resample(df, table.fields)


def join_monthly_extracts(
    extracts: Extracts, only: Collection[str] | None = None
) -> DataFrame:
    """Resample and inner-join the extracts on symbol and month, keeping all fields or just those in ``only``.

    If daily bars are included, ``trade_date`` is the date of the symbol's latest bar as of that month. It is
    forward-filled like any other field, which avoids a second pass over the bars.
    """
    sources = []
    for table, df in extracts.items():
        fields = [field for field in table.fields if only is None or field in only]
        if table is DAILY_BARS:
            fields.append("trade_date")
        extra_months = REPORT_EXTRA_MONTHS if table in STATEMENT_TABLES else 0
        sources.append(ResampleSource(df, fields, table.date_column, extra_months))
    return resample_together(sources)


def build_factor_table(joined_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the key, any passthrough columns, the 29 factors and the label for each joined monthly row."""
    factors = fundamental_factors(technical_factors(joined_df))
    return factors.selectExpr(*MONTH_KEY, *passthrough_cols, *FACTOR_COLUMNS)
