"""Entry point for ``python -m mediatally`` and ``spark-submit``."""

from mediatally.cli import main

if __name__ == "__main__":
    main()
