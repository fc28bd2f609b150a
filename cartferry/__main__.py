"""Entry point for ``python -m cartferry`` and for ``spark-submit``."""

from cartferry.cli import main

main()
