"""CLI entry point for ``python -m rowferry`` and ``spark-submit``."""

from rowferry.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
