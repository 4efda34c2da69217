"""Entry point for ``python -m tallywheel`` and ``spark-submit``."""

import sys

from tallywheel.cli import main

sys.exit(main())
