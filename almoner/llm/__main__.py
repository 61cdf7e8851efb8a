"""CLI entry point for the corpus jobs: ``python -m almoner.llm <job> --source <tables> [--output <folder>]``."""

import sys

from almoner.cli import main
from almoner.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
