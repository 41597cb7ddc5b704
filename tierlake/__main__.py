"""``python -m tierlake``: see :mod:`tierlake.cli`."""

import sys

from tierlake.cli import main

sys.exit(main())
