"""CLI entry point for the text preprocessing jobs: python -m wardlens.llm JOB --source FOLDER."""

import sys

from wardlens.cli import main
from wardlens.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
