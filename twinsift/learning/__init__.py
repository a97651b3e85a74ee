"""Models for ranking, clustering and describing differences, and for record linkage without a join key."""
