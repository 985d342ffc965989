"""CLI entry point for ``python -m retailmart`` and ``spark-submit retailmart/__main__.py``."""

from retailmart.cli import main

main()
