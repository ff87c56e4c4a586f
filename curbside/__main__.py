"""Run a job: `python -m curbside <job> <data_dir> [options]`."""

import sys

from curbside.cli import main

sys.exit(main())
