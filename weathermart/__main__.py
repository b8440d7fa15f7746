"""CLI entry point: run ``python -m weathermart`` or pass this file to ``spark-submit``."""

from weathermart.cli import main

if __name__ == "__main__":
    main()
