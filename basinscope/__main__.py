"""CLI entry point for `python -m basinscope` and spark-submit."""

import sys

from basinscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
