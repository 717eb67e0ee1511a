"""Column names of the factor table and the subset used as model features."""

VALUE_FACTORS = ("ep", "ep_cut", "bp", "sp", "dp", "g_pe")
GROWTH_FACTORS = ("netprofit_yoy", "eps_yoy", "roe", "roa")
FINANCIAL_FACTORS = (
    "total_assets",
    "total_liabilities",
    "equity",
    "current_ratio",
    "grossprofit_margin",
    "netprofit_margin",
)
LEVERAGE_FACTORS = ("debt_ratio", "debt_to_equity_ratio")
MOVING_AVERAGES = ("ma3", "ma6", "ma9", "ma12")
TECHNICAL_FACTORS = (*MOVING_AVERAGES, "momentum", "volatility", "rsi")
FLAGS = ("ma3_cross_ma9", "ma3_cross_ma12")

# Next month's return (the prediction target) and last month's return, both in percent.
LABEL = "predict_value"
TRAILING_RETURN = "shift_predict_value"

_CONTINUOUS_FACTORS = (
    *VALUE_FACTORS,
    *GROWTH_FACTORS,
    *FINANCIAL_FACTORS,
    *LEVERAGE_FACTORS,
    *TECHNICAL_FACTORS,
)

MONTH_KEY = ("ts_code", "month_end")
FACTOR_COLUMNS = (*_CONTINUOUS_FACTORS, *FLAGS, LABEL, TRAILING_RETURN, "close")
PANEL_COLUMNS = (*MONTH_KEY, "trade_date", *FACTOR_COLUMNS)

# All factor columns except the flags are imputed and standardized, including the label.
SCALED_COLUMNS = (*_CONTINUOUS_FACTORS, LABEL, TRAILING_RETURN, "close")

# The model inputs, in feature vector order.
FEATURES = (
    "close",
    TRAILING_RETURN,
    *VALUE_FACTORS,
    *GROWTH_FACTORS,
    *FINANCIAL_FACTORS,
    "debt_ratio",
    *TECHNICAL_FACTORS,
)
