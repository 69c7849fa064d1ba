"""Command-line entry point for the corpus jobs: ``python -m beatbook.llm``."""

from beatbook.catalog import discover_jobs
from beatbook.cli import main
from beatbook.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
