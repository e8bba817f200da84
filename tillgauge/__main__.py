"""CLI entry point for ``python -m tillgauge`` and spark-submit."""

from tillgauge.cli import main

if __name__ == "__main__":
    main()
