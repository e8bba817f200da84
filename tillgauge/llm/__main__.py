"""Command-line entry point for the corpus jobs: ``python -m tillgauge.llm JOB TABLES [OUTPUT]``."""

from tillgauge.cli import build_parser, main
from tillgauge.llm import jobs

if __name__ == "__main__":
    main(
        parser=build_parser(
            [jobs], "Prepare a text corpus for language-model training."
        )
    )
