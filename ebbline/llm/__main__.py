"""CLI entry point for the corpus jobs: `python -m ebbline.llm JOB DATA_DIR [options]`."""

import sys

from ebbline.catalog import get_module_jobs
from ebbline.cli import main
from ebbline.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=get_module_jobs(jobs)))
