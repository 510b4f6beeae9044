"""CLI entry point for `python -m litsieve` and spark-submit."""

from litsieve.cli import main

if __name__ == "__main__":
    main()
