"""Entry point for ``python -m twinsift`` and ``spark-submit``."""

import sys

from twinsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
