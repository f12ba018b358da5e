"""plans of the cohortlens engine."""
