"""Entry point for ``python -m embank`` and ``spark-submit``."""

from embank.cli import main

if __name__ == "__main__":
    main()
