"""Entry point for ``python -m shelfwork`` and for ``spark-submit``."""

import sys

from shelfwork.cli import main

if __name__ == "__main__":
    sys.exit(main())
