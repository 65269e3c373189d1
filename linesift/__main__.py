"""CLI entry point for ``python -m linesift`` and ``spark-submit``."""

from linesift.cli import main

if __name__ == "__main__":
    main()
