"""Run a corpus job: `python -m curbside.llm <job> <data_dir> [options]`."""

import sys

from curbside.cli import main
from curbside.llm import queries
from curbside.plans.registry import get_module_jobs

sys.exit(main(jobs=get_module_jobs(queries)))
