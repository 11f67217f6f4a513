"""Entry point for ``python -m headwater`` and ``spark-submit``."""

from headwater.cli import main

if __name__ == "__main__":
    main()
