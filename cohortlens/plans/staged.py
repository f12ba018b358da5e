"""The staged run (cohort -> features -> models) that resumes after a stop.

Each stage writes its output under the shared folder before the next one
starts, and records which files it was built from.  On a new start, a stage
whose output is finished and whose input has not changed since is reused, so a
run continues from the first stage that is missing or out of date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans import cohort_jobs, training_jobs
from cohortlens.session import configure
from cohortlens.sources.provenance import built_from, files_state
from cohortlens.sources.tables import read_table


def staged_run_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run or reuse each stage; one row per stage: stage, status, rows, path."""
    configure(spark)
    cohort_path = cohort_jobs.cohort_path(spark, data_dir)
    features_path = training_jobs.features_path(spark, data_dir)
    predictions_path = training_jobs.predictions_path(spark, data_dir)
    stages = [
        ("cohort", cohort_jobs.build_cohort, cohort_path, None),
        ("features", training_jobs.featurize_stage, features_path, cohort_path),
        ("models", training_jobs.train_stage, predictions_path, features_path),
    ]
    report = []
    for name, run, path, source in stages:
        state = files_state(spark, source) if source else cohort_jobs.cohort_inputs(spark, data_dir)
        reused = built_from(spark, path, state)
        if not reused:
            run(spark, data_dir)
        report.append((name, "reused" if reused else "ran", read_table(spark, path).count(), path))
    return spark.createDataFrame(report, "stage string, status string, rows bigint, path string")
