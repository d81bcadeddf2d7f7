"""CLI entry point for the corpus jobs: ``python -m fitloom.llm JOB DATA_DIR --result-dir DIR``."""

from fitloom.cli import main
from fitloom.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
