"""Entry point for ``python -m logloom`` and for spark-submit."""

import sys

from logloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
