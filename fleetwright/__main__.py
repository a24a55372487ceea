"""CLI entry point for ``python -m fleetwright`` and ``spark-submit``."""

import sys

from fleetwright.cli import main

sys.exit(main())
