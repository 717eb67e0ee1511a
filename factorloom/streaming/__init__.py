"""Streaming jobs that incrementally update stored tables as files arrive.

Corrections can arrive years late, so the jobs use no watermarks and never drop late rows. Merges are
idempotent and order-independent, so Spark can safely replay a micro-batch after a restart.
"""
