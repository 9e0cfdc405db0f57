"""Entry point for ``python -m firmmatch.llm``; exposes each job in ``queries`` as a command."""

from firmmatch.cli import main
from firmmatch.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
