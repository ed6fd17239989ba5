"""Clean raw text exports into strictly typed, consistently named tables."""
