"""``python -m tonearm``: the command line of ``tonearm.cli``."""

import sys

from tonearm.cli import main

sys.exit(main())
