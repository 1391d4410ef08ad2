"""Entry point for ``python -m tidewire`` and for ``spark-submit``."""

import sys

from tidewire.cli import main

if __name__ == "__main__":
    sys.exit(main())
