"""CLI entry point. Run ``python -m freightstar`` or pass this file to ``spark-submit``."""

import sys

from freightstar.cli import main

sys.exit(main())
