"""CLI entry point for ``python -m farelake`` and ``spark-submit farelake/__main__.py``."""

from farelake.cli import main

if __name__ == "__main__":
    main()
