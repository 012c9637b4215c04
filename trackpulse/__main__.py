"""CLI entry point for ``python -m trackpulse`` and ``spark-submit``."""

from trackpulse.cli import main

if __name__ == "__main__":
    main()
