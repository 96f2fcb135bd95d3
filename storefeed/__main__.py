"""CLI entry point: run ``python -m storefeed``, or pass this file to ``spark-submit``."""

import sys

from storefeed.cli import main

if __name__ == "__main__":
    sys.exit(main())
