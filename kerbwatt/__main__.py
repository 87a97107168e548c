"""Entry point for ``python -m kerbwatt`` and for ``spark-submit``."""

import sys

from kerbwatt.cli import main

if __name__ == "__main__":
    sys.exit(main())
