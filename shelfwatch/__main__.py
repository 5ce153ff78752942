"""CLI entry point: run `python -m shelfwatch`, or pass this file to `spark-submit`."""

from shelfwatch.cli import main

if __name__ == "__main__":
    main()
