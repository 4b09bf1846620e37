"""CLI entry point for `python -m feedtally` and `spark-submit`."""

from feedtally.cli import main

if __name__ == "__main__":
    main()
