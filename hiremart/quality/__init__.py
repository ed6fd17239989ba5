"""Data quality checks, reconciliations and the quality gate that a build must pass to be published."""
