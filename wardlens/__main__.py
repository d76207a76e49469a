"""CLI entry point for `python -m wardlens` and `spark-submit`."""

import sys

from wardlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
