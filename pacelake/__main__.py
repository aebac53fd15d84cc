"""CLI entry point: `python -m pacelake` or `spark-submit pacelake/__main__.py`."""

import sys

from pacelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
