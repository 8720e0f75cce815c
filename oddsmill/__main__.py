"""Command-line entry point."""

import sys

from oddsmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
