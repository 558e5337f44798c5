"""CLI entry point for ``python -m rankmill`` and ``spark-submit``."""

import sys

from rankmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
