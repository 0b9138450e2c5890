"""Entry point for ``python -m tablon`` and ``spark-submit``."""

from tablon.cli import main

if __name__ == "__main__":
    main()
