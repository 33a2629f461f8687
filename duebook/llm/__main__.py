"""Command-line interface: ``python -m duebook.llm <job> <data_dir> [options]``."""

from duebook.catalog import discover_jobs
from duebook.cli import main
from duebook.llm import jobs

if __name__ == "__main__":
    main(catalog=discover_jobs([jobs]))
