"""CLI entry point for ``python -m stationml`` and ``spark-submit``."""

from stationml.cli import main

if __name__ == "__main__":
    main()
