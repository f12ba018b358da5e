"""sources of the cohortlens engine."""
