"""CLI entry point for ``python -m farebox`` and ``spark-submit``."""

import sys

from farebox.cli import main

if __name__ == "__main__":
    sys.exit(main())
