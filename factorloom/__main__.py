"""Entry point for ``python -m factorloom`` and spark-submit."""

from factorloom.cli import main

main()
