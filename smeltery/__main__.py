"""Entry point for `python -m smeltery` and `spark-submit`."""

import sys

from smeltery.cli import main

sys.exit(main())
