"""A copy of the cohort without original keys, original dates or rare combinations of traits.

Keys and date shifts come from a keyed hash (HMAC-SHA-256) of the ids, so they
are stable for one secret and cannot be recomputed without it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.features import age_bucket_column

TRAITS = ("gender", "age_bucket", "race")
RELEASE_COLUMNS = (
    "person_key", "stay_key", "gender", "age_bucket", "race", "admittime", "dischtime", "label", "los_hours",
)
#: Dates move back by 1 to this many days.
MAX_SHIFT = 3650
HASH_BLOCK = 64


def keyed_hash(text: Column, secret: str) -> Column:
    """HMAC-SHA-256 of ``text`` as lowercase hex; NULL for NULL."""
    key = secret.encode()
    if len(key) > HASH_BLOCK:
        raise ValueError(f"the secret is longer than {HASH_BLOCK} bytes")
    key = key.ljust(HASH_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def deidentified(cohort: DataFrame, secret: str) -> DataFrame:
    """Cohort rows with keyed hashes for ids and all times of a person moved back by the same number of days."""
    if not secret:
        raise ValueError("a release needs a secret")

    def hashed(kind: str, name: str) -> Column:
        return keyed_hash(F.concat(F.lit(f"{kind}:"), F.col(name)), secret)

    number = F.conv(F.substring(hashed("shift", "subject_id"), 1, 12), 16, 10).cast("bigint")
    back = F.make_dt_interval(days=(1 + number % MAX_SHIFT).cast("int"))
    return cohort.select(
        hashed("person", "subject_id").alias("person_key"), hashed("stay", "hadm_id").alias("stay_key"),
        "gender", age_bucket_column("age").alias("age_bucket"), "race",
        (F.col("admittime") - back).alias("admittime"), (F.col("dischtime") - back).alias("dischtime"),
        "label", "los_hours",
    )


def cell_persons(rows: DataFrame) -> DataFrame:
    """``persons``: the distinct persons who share the traits, for each cell of traits; NULL is a value of its own."""
    # The hash as bytes is half as long as its text, which is most of what the count shuffles.
    return rows.groupBy(*TRAITS).agg(F.count_distinct(F.unhex("person_key")).alias("persons"))


def with_persons(rows: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """``rows`` with the ``persons`` of their cell.

    ``cells`` is a stored result of ``cell_persons``: Spark knows the size of a
    stored table, so it does not shuffle the rows to join a small one.
    """
    cells = (cell_persons(rows) if cells is None else cells).withColumnsRenamed({name: f"cell_{name}" for name in TRAITS})
    same = [F.col(name).eqNullSafe(F.col(f"cell_{name}")) for name in TRAITS]
    return rows.join(cells, same).select(*rows.columns, "persons")


def without_rare_races(rows: DataFrame, k: int, cells: DataFrame | None = None) -> DataFrame:
    """``rows`` whose race is NULL where fewer than ``k`` persons share the traits."""
    race = F.when(F.col("persons") >= k, F.col("race"))
    return with_persons(rows, cells).withColumn("race", race).select(*rows.columns)
