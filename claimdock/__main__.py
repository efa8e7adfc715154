"""CLI entry point for ``python -m claimdock``."""

import sys

from claimdock.cli import main

sys.exit(main())
