"""Entry point for ``python -m staycurve`` and for ``spark-submit``."""

import sys

from staycurve.cli import main

if __name__ == "__main__":
    sys.exit(main())
