"""The command line of the corpus jobs: ``python -m salescast.llm JOB DATA_DIR``."""

from salescast.cli import main
from salescast.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
