"""Entry point for ``python -m curbcast`` and ``spark-submit``."""

import sys

from curbcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
