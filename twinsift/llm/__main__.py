"""List the built-in corpus jobs, or run one on a corpus directory."""

from twinsift.llm import queries
from twinsift.queries.catalog import main

if __name__ == "__main__":
    main(topics=[queries], program="python -m twinsift.llm")
