"""Entry point for ``python -m fleetmill`` and for ``spark-submit``."""

from fleetmill.cli import main

if __name__ == "__main__":
    main()
