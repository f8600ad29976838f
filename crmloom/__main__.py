"""Entry point for ``python -m crmloom`` and ``spark-submit``."""

import sys

from crmloom.cli import main

sys.exit(main())
