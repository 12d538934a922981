"""Entry point for `python -m kerbline` and `spark-submit`."""

import sys

from kerbline.cli import main

sys.exit(main())
