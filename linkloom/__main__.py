"""CLI entry point for ``python -m linkloom`` and ``spark-submit linkloom/__main__.py``."""

from linkloom.cli import main

if __name__ == "__main__":
    main()
