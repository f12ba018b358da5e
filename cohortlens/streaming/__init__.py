"""streaming of the cohortlens engine."""
