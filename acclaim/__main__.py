"""CLI entry point for `python -m acclaim` and spark-submit."""

from acclaim.cli import main

if __name__ == "__main__":
    main()
