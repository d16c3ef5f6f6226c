"""CLI entry point for the corpus jobs."""

from ridelake.llm.cli import main

if __name__ == "__main__":
    main()
