"""Seeded, repeatable splits and folds that do not depend on partitioning.

A row's side is a function of its key and the seed alone: the first 32 bits of
``md5("<seed>:<key>")`` modulo 10,000, compared with the test share.  Unlike a
random sample, the marks survive repartitioning, re-runs and lost executors.
Keying on the stay gives a row-level split; keying on the person keeps all of
a person's stays on one side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10000


def key_draw(key: Column | str, seed: int = 42) -> Column:
    """A number in [0, 10000) drawn from the key and the seed."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(k.cast("string"), F.lit(""))))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(BUCKETS))


def is_test(key: Column | str, test_fraction: float = 0.2, seed: int = 42) -> Column:
    """True for the test side of a hash split with share ``test_fraction``."""
    return key_draw(key, seed) < F.lit(int(round(BUCKETS * test_fraction)))


def mark_split(df: DataFrame, key: str = "hadm_id", test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``is_test`` from a hash split on ``key``."""
    return df.withColumn("is_test", is_test(key, test_fraction, seed))


def split(df: DataFrame, key: str = "hadm_id", test_fraction: float = 0.2, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(train, test) of a hash split on ``key``; every row falls on exactly one side."""
    marked = is_test(key, test_fraction, seed)
    return df.where(~marked), df.where(marked)


def three_way(
    df: DataFrame, key: str = "hadm_id", calibration_fraction: float = 0.2, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``part``: 'test', 'calibration' or 'train', from one hash draw."""
    draw = key_draw(key, seed)
    t = int(round(BUCKETS * test_fraction))
    c = t + int(round(BUCKETS * calibration_fraction))
    return df.withColumn(
        "part", F.when(draw < t, "test").when(draw < c, "calibration").otherwise("train")
    )


def fold_of(key: Column | str, folds: int = 5, seed: int = 42) -> Column:
    """Fold number 0..folds-1 from the same hash draw."""
    return F.pmod(key_draw(key, seed), F.lit(folds)).cast("int")
