"""General-purpose DataFrame operators. None of them processes an unbounded group in a single task."""
