"""Entry point for corpus jobs: ``python -m panelspark.llm JOB DATA_DIR [NAME=VALUE ...]``."""

from panelspark.__main__ import main
from panelspark.llm import jobs
from panelspark.plans.catalog import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
