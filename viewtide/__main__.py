"""Entry point for ``python -m viewtide`` and ``spark-submit``."""

from viewtide.cli import main

if __name__ == "__main__":
    main()
