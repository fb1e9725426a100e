"""Entry point for `python -m smeltery.llm`."""

import sys

from smeltery.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
