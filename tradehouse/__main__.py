"""Entry point for ``python -m tradehouse`` and ``spark-submit``."""

from tradehouse.cli import main

if __name__ == "__main__":
    main()
