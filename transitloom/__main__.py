"""Entry point for ``python -m transitloom`` and ``spark-submit``."""

from transitloom.cli import main

if __name__ == "__main__":
    main()
