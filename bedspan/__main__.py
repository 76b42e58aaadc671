"""CLI entry point for `python -m bedspan` and spark-submit."""

from bedspan.cli import main

if __name__ == "__main__":
    main()
