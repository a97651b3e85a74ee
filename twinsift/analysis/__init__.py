"""Analyze differences by column, segment, key and amount, and measure their magnitude."""
