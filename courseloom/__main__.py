"""CLI entry point for `python -m courseloom` and spark-submit."""

from courseloom.cli import main

main()
