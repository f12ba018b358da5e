"""Current-version merges: one row per key, the most recent load or score wins.

The merge is an aggregation, not a sort: ``max`` over a struct led by the
ordering columns picks the newest row per key, so partial aggregation combines
copies on the map side and no task has to sort a whole key group.  Because
``max`` is order-free, merging the loads in any order, one batch at a time or
all at once, gives the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PICK = "__pick"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each ``keys`` value the row that is greatest by ``order``, then by its other columns.

    Columns keep their names, types and order.  NULLs in ``order`` sort lowest.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = F.struct(*[F.col(c) for c in order + rest])
    picked = df.groupBy(*keys).agg(F.max(ranked).alias(_PICK))
    return picked.select(
        *[F.col(k) if k in keys else F.col(f"{_PICK}.{k}").alias(k) for k in df.columns]
    )


def latest_admission_versions(admissions: DataFrame) -> DataFrame:
    """One current row per stay: the load with the greatest ``ingested_at``."""
    return latest_per_key(admissions, ["hadm_id"], ["ingested_at"])


def latest_scores(scores: DataFrame) -> DataFrame:
    """One current score per (stay, model): latest ``scored_at``, then highest ``score_id``."""
    return latest_per_key(scores, ["hadm_id", "model_name"], ["scored_at", "score_id"])
