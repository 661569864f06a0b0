"""CLI entry point. Run with `python -m tillworks`, or pass this file to spark-submit."""

from tillworks.cli import main

if __name__ == "__main__":
    main()
