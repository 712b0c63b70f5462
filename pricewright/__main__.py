"""Entry point for `python -m pricewright` and `spark-submit`."""

import sys

from pricewright.cli import main

sys.exit(main())
