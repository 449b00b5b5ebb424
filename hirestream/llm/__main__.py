"""Run one operator with ``python -m hirestream.llm`` or through ``spark-submit``."""

from hirestream.llm.cli import main

main()
