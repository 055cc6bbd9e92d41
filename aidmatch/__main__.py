"""CLI entry point for ``python -m aidmatch`` and ``spark-submit``."""

from aidmatch.cli import main

main()
