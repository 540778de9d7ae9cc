"""CLI entry point; also the application script for ``spark-submit``."""

from fundlake.cli import main

main()
