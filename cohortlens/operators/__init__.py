"""operators of the cohortlens engine."""
