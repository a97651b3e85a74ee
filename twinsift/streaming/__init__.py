"""Streaming comparisons that persist their results to stored tables."""
