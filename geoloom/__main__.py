"""CLI entry point for ``python -m geoloom`` and ``spark-submit``."""

from geoloom.cli import main

if __name__ == "__main__":
    main()
