"""CLI entry point for ``python -m fieldtally`` and ``spark-submit``."""

import sys

from fieldtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
