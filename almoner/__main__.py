"""CLI entry point for ``python -m almoner`` and ``spark-submit``."""

from almoner.cli import main

if __name__ == "__main__":
    main()
