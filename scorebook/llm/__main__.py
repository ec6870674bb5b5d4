"""Entry point for ``python -m scorebook.llm`` and for ``spark-submit``."""

import sys

from scorebook.cli import main
from scorebook.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
