"""``python -m tablewright <job> ...``: the maintenance jobs' command line."""

import sys

from tablewright.cli import main

sys.exit(main())
