"""Entry point for ``python -m feedwharf``."""

import sys

from feedwharf.cli import main

if __name__ == "__main__":
    sys.exit(main())
