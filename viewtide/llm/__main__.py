"""Command-line entry point for the corpus jobs: ``python -m viewtide.llm``."""

from collections.abc import Sequence

from viewtide import cli
from viewtide.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected corpus job."""
    cli.main(argv, JOBS)


if __name__ == "__main__":
    main()
