"""Entry point for ``python -m reviewmill`` and for ``spark-submit``."""

import sys

from reviewmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
