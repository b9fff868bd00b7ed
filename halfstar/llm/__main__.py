"""The command line for the text jobs: ``python -m halfstar.llm list`` and ``run JOB INPUT``."""

from halfstar.cli import get_module_jobs, main
from halfstar.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
