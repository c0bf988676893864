"""CLI entry point for ``python -m rulesift`` and ``spark-submit``."""

from rulesift.cli import main

if __name__ == "__main__":
    main()
