"""CLI entry point for ``python -m gavelpost`` and ``spark-submit``."""

import sys

from gavelpost.cli import main

sys.exit(main())
