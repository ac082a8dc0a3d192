"""Entry point for corpus jobs: ``python -m riskloom.llm JOB DATA_DIR [options]``."""

import sys

from riskloom.cli import main
from riskloom.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs], program="riskloom.llm"))
