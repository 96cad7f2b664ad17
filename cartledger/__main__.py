"""Entry point for ``python -m cartledger`` and ``spark-submit``."""

from cartledger.cli import main

if __name__ == "__main__":
    main()
