"""Equity factor research on Spark: from vendor extracts to factors, forecasts and backtests."""

from factorloom.settings import Study, Terms

__all__ = ["Study", "Terms"]
