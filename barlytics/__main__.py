"""CLI entry point for ``python -m barlytics`` and ``spark-submit``."""

from barlytics.cli import main

if __name__ == "__main__":
    main()
