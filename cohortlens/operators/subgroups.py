"""A search for the patient groups whose deaths a model misses most often.

A subgroup fixes the value of some attributes and leaves the others open.
Fixing one more never adds deaths, so the search goes level by level: only
subgroups with enough deaths are split further, by one more attribute each.
It works on one row per combination of attributes, not on stays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = ("gender", "age_bucket", "race", "insurance", "admission_type")


def recall_cells(deaths: DataFrame, attributes: Sequence[str] = ATTRIBUTES, by: Sequence[str] = ("model_name",)) -> DataFrame:
    """``deaths`` and ``missed`` (predicted to survive) per combination of attributes."""
    return deaths.groupBy(*by, *attributes).agg(
        F.count(F.lit(1)).alias("deaths"), F.count_if(F.col("prediction") == 0).alias("missed")
    )


def recall_scan(
    cells: DataFrame, attributes: Sequence[str] = ATTRIBUTES, by: Sequence[str] = ("model_name",), min_n: int = 100
) -> DataFrame:
    """One row per subgroup with at least ``min_n`` deaths; attributes it leaves open are NULL.

    tpr is the share of its deaths that were foreseen, model_tpr that of all
    deaths of the model.  A cell without a value for an attribute only counts
    where that attribute is open.
    """
    by, attributes = list(by), list(attributes)
    values = [F.col(name).alias(f"v_{name}") for name in attributes]
    nothing = [F.lit(None).cast(cells.schema[name].dataType).alias(name) for name in attributes]
    # ``last`` is the attribute fixed last.  Later ones come next, so each subgroup is reached in one way.
    level = cells.select(*by, *values, *nothing, F.lit(-1).alias("last"), F.col("deaths").alias("cell"), F.col("missed").alias("cell_missed"))
    group = Window.partitionBy(*by, "last", *attributes)
    found = None
    for _ in attributes:
        later = F.array(*[
            F.when((F.col("last") < k) & F.col(f"v_{name}").isNotNull(), F.lit(k)) for k, name in enumerate(attributes)
        ])
        level = level.withColumn("last", F.explode(F.array_compact(later)))
        level = level.withColumns({
            name: F.when(F.col("last") == k, F.col(f"v_{name}")).otherwise(F.col(name)) for k, name in enumerate(attributes)
        })
        level = level.withColumns({"deaths": F.sum("cell").over(group), "missed": F.sum("cell_missed").over(group)})
        level = level.where(F.col("deaths") >= min_n)
        subgroups = level.groupBy(*by, "last", *attributes).agg(F.first("deaths").alias("deaths"), F.first("missed").alias("missed"))
        found = subgroups if found is None else found.union(subgroups)
        level = level.drop("deaths", "missed")
    total = cells.groupBy(*by).agg(((F.sum("deaths") - F.sum("missed")) / F.sum("deaths")).alias("model_tpr"))
    tpr = (F.col("deaths") - F.col("missed")) / F.col("deaths")
    return found.join(total, by).select(*by, *attributes, "deaths", "missed", tpr.alias("tpr"), "model_tpr")
