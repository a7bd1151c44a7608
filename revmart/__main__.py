"""CLI entry point for ``python -m revmart`` and ``spark-submit``."""

import sys

from revmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
