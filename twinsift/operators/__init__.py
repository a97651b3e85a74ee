"""DataFrame operators: the row diff, its variants, and their skew-resistant building blocks."""
