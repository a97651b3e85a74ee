"""``python -m twinsift.queries --help`` lists the built-in checks."""

from twinsift.queries.catalog import main

if __name__ == "__main__":
    main()
