"""CLI entry point for `python -m tripyard` and `spark-submit`."""

from tripyard.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
