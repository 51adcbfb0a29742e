"""CLI entry point for ``python -m jobsift`` and ``spark-submit``."""

from jobsift.cli import main

if __name__ == "__main__":
    main()
