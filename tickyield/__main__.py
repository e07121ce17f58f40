"""Entry point for ``python -m tickyield`` and for ``spark-submit``."""

from tickyield.cli import main

if __name__ == "__main__":
    main()
