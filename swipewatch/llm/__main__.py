"""Command-line entry point for the training data jobs: ``python -m swipewatch.llm JOB DATA_DIR``."""

from swipewatch.cli import main
from swipewatch.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
