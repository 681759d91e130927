"""Run ``python -m lakeledger --help`` for the command line."""

import sys

from lakeledger.cli import main

sys.exit(main())
