"""CLI entry point for ``python -m techtide`` and ``spark-submit``."""

from techtide.cli import main

main()
