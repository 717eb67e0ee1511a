"""Value, growth, financial and leverage factors from valuation ratios and statements."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from factorloom.functions.expressions import array_of, alias_exprs, with_columns
from factorloom.operators.resample import MONTHS

EQUITY = "total_assets - total_liab"

_GROWTH_FORMULAS = {"eps_yoy": "basic_eps_yoy"}
_SIZE_FORMULAS = {"total_liabilities": "total_liab", "equity": EQUITY}


@dataclass(frozen=True)
class RatioFallback:
    """A vendor ratio, the column whose nulls trigger its fallback, and the fallback's numerator and denominator."""

    vendor_column: str
    deciding_column: str
    numerator: str
    denominator: str


# The fallbacks are fractions, although most vendor ratios are percentages. Nulls in roa also trigger the
# roe fallback, the current ratio falls back to its inverse, and the gross margin to an operating margin.
# These rules are part of the factor definitions; ``fallback_usage`` reports the affected symbols.
FALLBACKS = {
    "roa": RatioFallback("roa", "roa", "n_income", "total_assets"),
    "roe": RatioFallback("roe", "roa", "n_income", EQUITY),
    "current_ratio": RatioFallback(
        "current_ratio", "current_ratio", "total_cur_liab", "total_cur_assets"
    ),
    "grossprofit_margin": RatioFallback(
        "grossprofit_margin", "grossprofit_margin", "operate_profit", "revenue"
    ),
    "netprofit_margin": RatioFallback(
        "netprofit_margin", "netprofit_margin", "n_income", "revenue"
    ),
    "debt_ratio": RatioFallback(
        "debt_to_assets", "debt_to_assets", "total_liab", "total_assets"
    ),
    "debt_to_equity_ratio": RatioFallback(
        "debt_to_eqt", "debt_to_eqt", "total_liab", EQUITY
    ),
}


def apply_ratio_fallbacks(monthly_df: DataFrame, *factors: str) -> DataFrame:
    """Set each factor to the vendor ratio, or to its fallback if the symbol has any null in ``deciding_column``.

    The choice applies to all of a symbol's rows, so no time series mixes two definitions.
    """
    factor_exprs = {}
    for factor in factors:
        rule = FALLBACKS[factor]
        has_nulls = f"bool_or({rule.deciding_column} IS NULL) {MONTHS.whole}"
        fallback_expr = f"try_divide({rule.numerator}, {rule.denominator})"
        factor_exprs[factor] = f"IF({has_nulls}, {fallback_expr}, {rule.vendor_column})"
    return with_columns(monthly_df, **factor_exprs)


def fallback_usage(monthly_df: DataFrame) -> DataFrame:
    """Report the null count and whether the fallback applies, for each symbol and factor in ``FALLBACKS``."""
    null_counts_expr = array_of(
        f"struct('{factor}' AS factor, count_if({rule.deciding_column} IS NULL) AS n_missing)"
        for factor, rule in FALLBACKS.items()
    )
    return (
        monthly_df.groupBy("ts_code")
        .agg(*alias_exprs(n_months="count(*)", gaps=null_counts_expr))
        .selectExpr("ts_code", "n_months", "inline(gaps)")
        .selectExpr(
            "ts_code",
            "factor",
            "n_months",
            "n_missing",
            "n_missing > 0 AS uses_fallback",
        )
    )


def value_factors(df: DataFrame) -> DataFrame:
    """Add earnings, book, sales and dividend yields, and profit growth times P/E."""
    return with_columns(
        df,
        ep="try_divide(1, pe)",
        ep_cut="try_divide(1, pe_ttm)",
        bp="try_divide(1, pb)",
        sp="try_divide(1, ps_ttm)",
        dp="dv_ratio",
        g_pe="netprofit_yoy * pe",
    )


def growth_factors(monthly_df: DataFrame) -> DataFrame:
    """Add EPS growth, ROE and ROA. Profit growth passes through from the input."""
    return apply_ratio_fallbacks(
        with_columns(monthly_df, **_GROWTH_FORMULAS), "roe", "roa"
    )


def financial_factors(monthly_df: DataFrame) -> DataFrame:
    """Add size, liquidity and margin factors."""
    with_size_df = with_columns(monthly_df, **_SIZE_FORMULAS)
    return apply_ratio_fallbacks(
        with_size_df, "current_ratio", "grossprofit_margin", "netprofit_margin"
    )


def leverage_factors(monthly_df: DataFrame) -> DataFrame:
    """Add the debt-to-assets and debt-to-equity ratios."""
    return apply_ratio_fallbacks(monthly_df, "debt_ratio", "debt_to_equity_ratio")


def fundamental_factors(monthly_df: DataFrame) -> DataFrame:
    """Add value, growth, financial and leverage factors, using a single window for all fallbacks."""
    return apply_ratio_fallbacks(
        with_columns(value_factors(monthly_df), **_GROWTH_FORMULAS, **_SIZE_FORMULAS),
        *FALLBACKS,
    )
