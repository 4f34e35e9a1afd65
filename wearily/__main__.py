"""CLI entry point. Run with ``python -m wearily`` or pass this file to spark-submit."""

from wearily.cli import main

if __name__ == "__main__":
    main()
