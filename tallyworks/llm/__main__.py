"""CLI entry point. Run ``python -m tallyworks.llm`` or pass this file to ``spark-submit``."""

from tallyworks.llm.cli import main

if __name__ == "__main__":
    main()
