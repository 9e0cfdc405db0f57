"""Entry point for ``python -m firmmatch`` and ``spark-submit firmmatch/__main__.py``."""

from firmmatch.cli import main

if __name__ == "__main__":
    main()
