"""The command line of the corpus jobs: ``python -m playledger.llm <job> <corpus folder>``."""

import sys

from playledger.cli import main
from playledger.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
