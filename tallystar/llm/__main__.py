"""Entry point for ``python -m tallystar.llm``, the CLI for the corpus queries."""

from tallystar.cli import main

main(packages=["llm"])
