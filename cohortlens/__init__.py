"""cohortlens: cohort building, binary risk models and group-fairness audits on Spark.

Subpackages:

* ``sources``   — readers for text exports and Parquet, stage-table writers and
  versioned keyed tables.
* ``functions`` — lenient text-to-type readers and safe rate arithmetic.
* ``operators`` — DataFrame-in, DataFrame-out building blocks: cohort, current
  versions, scoring, fairness metrics, exact curves, features, splits,
  classifiers and mitigations.
* ``plans``     — jobs over an input folder that compose the operators.
* ``streaming`` — Structured Streaming jobs for cohort ingest and live audits.
"""

__version__ = "0.1.0"
