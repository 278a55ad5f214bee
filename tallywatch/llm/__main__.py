"""Entry point for ``python -m tallywatch.llm``; see ``cli``."""

from tallywatch.llm.cli import main

if __name__ == "__main__":
    main()
