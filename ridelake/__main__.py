"""Run as ``python -m ridelake``, or pass this file to ``spark-submit``."""

import sys

from ridelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
