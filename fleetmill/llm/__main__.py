"""Entry point for ``python -m fleetmill.llm`` and for ``spark-submit``."""

from fleetmill.llm.cli import main

if __name__ == "__main__":
    main()
