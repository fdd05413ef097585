"""CLI entry point for ``python -m rateflow`` and ``spark-submit``."""

from rateflow.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
