"""Session settings the engine relies on, and the shared folder it writes to.

Every time in the engine is UTC, so jobs pin the session time zone before they
read any text timestamps.  Stored stage outputs (cohort, features, models,
stream checkpoints) live under the shared folder that the cluster names in
``spark.checkpoint.dir``; a local session without that setting gets a fresh
folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin UTC and make sure adaptive execution can re-plan skewed joins."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, the same in every session.

    The configured value itself is used, since the session's own checkpoint
    folder below it changes with each start.  Only a local-mode session with no
    setting gets a new folder, which then becomes its setting.
    """
    sc = spark.sparkContext
    found = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; a cluster run needs a shared folder for stage outputs"
        )
    path = tempfile.mkdtemp(prefix="cohortlens-")
    spark.conf.set(_CHECKPOINT_KEY, path)
    return path


def workspace(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder for stored tables derived from the input folder ``data_dir``.

    Outputs of different inputs never share a folder, so stage tables of one
    data set are not read back for another.  A path without a scheme is made
    absolute first; a URI is taken as it is.
    """
    place = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return "/".join([shared_dir(spark), "cohortlens", tag, *parts])
