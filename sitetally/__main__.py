"""CLI entry point for `python -m sitetally` and `spark-submit`."""

import sys

from sitetally.cli import main

sys.exit(main())
