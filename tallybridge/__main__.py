"""Entry point for `python -m tallybridge` and `spark-submit tallybridge/__main__.py`."""

import sys

from tallybridge.cli import main

if __name__ == "__main__":
    sys.exit(main())
