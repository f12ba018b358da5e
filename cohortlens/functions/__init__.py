"""functions of the cohortlens engine."""
