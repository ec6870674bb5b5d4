"""Entry point for ``python -m scorebook`` and for ``spark-submit``."""

import sys

from scorebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
