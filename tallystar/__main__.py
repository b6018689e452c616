"""Entry point for ``python -m tallystar`` and ``spark-submit``."""

from tallystar.cli import main

main()
