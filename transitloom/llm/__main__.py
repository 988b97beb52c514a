"""Run one corpus job: ``python -m transitloom.llm JOB TABLES [options]``."""

from transitloom.cli import main
from transitloom.jobs import discover_jobs
from transitloom.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
