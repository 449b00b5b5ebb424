"""CLI entry point for ``python -m hirestream`` and ``spark-submit``."""

from hirestream.cli import main

main()
