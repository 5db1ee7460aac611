"""CLI entry point for ``python -m tunemill`` and spark-submit."""

from tunemill.cli import main

if __name__ == "__main__":
    main()
