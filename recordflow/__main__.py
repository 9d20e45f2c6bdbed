"""Command-line entry point for ``python -m recordflow``."""

import sys

from recordflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
