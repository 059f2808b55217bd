"""Run a job or a query: ``python -m spokeflow --help``."""

from spokeflow.cli import main

if __name__ == "__main__":
    main()
