"""Batch backtesting of rebalance tables using joins, aggregations and window functions."""
