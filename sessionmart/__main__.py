"""CLI entry point for `python -m sessionmart` and `spark-submit`."""

import sys

from sessionmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
