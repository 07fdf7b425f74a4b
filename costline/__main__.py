"""Entry point for ``python -m costline`` and ``spark-submit``."""

import sys

from costline.cli import main

if __name__ == "__main__":
    sys.exit(main())
