"""Entry point for ``python -m nextpick`` and for ``spark-submit``."""

from nextpick.cli import main

if __name__ == "__main__":
    main()
