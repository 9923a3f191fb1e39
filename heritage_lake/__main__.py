"""``python -m heritage_lake <job> ...`` runs the command line."""

import sys

from heritage_lake.cli import main

sys.exit(main())
