"""CLI entry point for ``python -m tabreg`` and ``spark-submit``."""

from tabreg.cli import main

if __name__ == "__main__":
    main()
