"""Command-line entry point for the corpus jobs."""

from nextpick.cli import main
from nextpick.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
