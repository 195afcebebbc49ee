"""CLI entry point for `python -m fieldbook` and `spark-submit`."""

import sys

from fieldbook.cli import main

sys.exit(main())
