"""CLI entry point for ``python -m accountwatch`` and ``spark-submit``."""

import sys

from accountwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
