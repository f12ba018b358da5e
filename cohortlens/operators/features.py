"""Feature engineering: age bands, categorical indexes, one-hot vectors, assembly.

Two forms of the same recipe exist.  Plain column expressions produce the
stored feature table (``featurize``), so the table is built inside generated
code.  The Spark ML recipe (``feature_recipe``) produces the same vector for
training; it is fitted on training rows and saved with each classifier, and it
tags the age band as a nominal feature so trees split it as a category.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import Bucketizer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.joins import join_small

# Age band edges: [18, 30), [30, 45), [45, 60), [60, 75), [75, 95].
AGE_SPLITS = (18.0, 30.0, 45.0, 60.0, 75.0, 95.0)
FEATURE_COLUMNS = ("subject_id", "hadm_id", "gender", "age", "label", "los_hours", "age_bucket", "features")


def age_bucket_column(age: Column | str, splits: Sequence[float] = AGE_SPLITS) -> Column:
    """Band index as a double; the last band is closed; outside the edges gives NULL."""
    a = F.col(age) if isinstance(age, str) else age
    expr = None
    last = len(splits) - 2
    for i in range(len(splits) - 1):
        lo, hi = splits[i], splits[i + 1]
        cond = (a >= lo) & ((a <= hi) if i == last else (a < hi))
        expr = F.when(cond, F.lit(float(i))) if expr is None else expr.when(cond, F.lit(float(i)))
    return expr


def featurize(cohort: DataFrame, protected: str = "gender") -> DataFrame:
    """The feature table: cohort rows with a length of stay, plus age band and vector.

    ``features`` is ``[age_bucket, los_hours]``, unscaled.  The protected
    column is carried for audits but is never part of the vector.
    """
    bucket = age_bucket_column("age")
    return cohort.where(F.col("los_hours").isNotNull()).select(
        "subject_id", "hadm_id", protected, "age", "label", "los_hours",
        bucket.alias("age_bucket"),
        F.array(bucket, F.col("los_hours").cast("double")).alias("features"),
    )


def feature_recipe(
    categorical: Sequence[str] = (), numeric: Sequence[str] = ("los_hours",), protected: str = "gender"
) -> Pipeline:
    """Spark ML stages that build the ``features`` vector from cohort columns.

    Order: one-hot vectors of ``categorical``, the age band, then ``numeric``.
    Rows with a NULL or NaN input are skipped by the assembler.
    """
    categorical = list(categorical)
    if protected in categorical or protected in numeric:
        raise ValueError(f"the protected column {protected!r} cannot be a feature")
    stages = []
    inputs = []
    if categorical:
        idx = [f"{c}_idx" for c in categorical]
        enc = [f"{c}_enc" for c in categorical]
        stages.append(
            StringIndexer(
                inputCols=categorical, outputCols=idx, handleInvalid="keep", stringOrderType="frequencyDesc"
            )
        )
        stages.append(OneHotEncoder(inputCols=idx, outputCols=enc))
        inputs.extend(enc)
    stages.append(
        Bucketizer(splits=list(AGE_SPLITS), inputCol="age", outputCol="age_bucket", handleInvalid="keep")
    )
    inputs.append("age_bucket")
    inputs.extend(numeric)
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="skip"))
    return Pipeline(stages=stages)


def admission_recipe() -> Pipeline:
    """Spark ML stages that build ``features`` from what is known at admission.

    Categories of admission_type are learned when the recipe is fitted; NULL
    and unseen ones take none of them.  Counts and hours count on a log scale,
    and a mark tells a first stay from a recent discharge, so no row is lost.
    """
    known = SQLTransformer(
        statement="SELECT *, ln(1 + prior_stays) AS log_prior_stays, "
        "CAST(hours_since_discharge IS NOT NULL AS DOUBLE) AS discharged_before, "
        "coalesce(ln(1 + hours_since_discharge), 0.0) AS log_hours_since_discharge FROM __THIS__"
    )
    index = StringIndexer(inputCol="admission_type", outputCol="admission_type_idx", handleInvalid="keep")
    encode = OneHotEncoder(inputCol="admission_type_idx", outputCol="admission_type_enc")
    inputs = ["admission_type_enc", "age_bucket", "log_prior_stays", "discharged_before", "log_hours_since_discharge"]
    return Pipeline(stages=[known, index, encode, VectorAssembler(inputCols=inputs, outputCol="features")])


def category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, n_rows, idx) for each distinct non-NULL value of each column.

    ``idx`` ranks values by row count descending, ties by value in code-point
    order.  The rank window holds one column's distinct values only.
    """
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("t")
    ).select("t.*")
    counts = pairs.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    rank = Window.partitionBy("column_name").orderBy(F.desc("n_rows"), F.asc("value"))
    return counts.withColumn("idx", (F.row_number().over(rank) - 1).cast("int"))


def one_hot(df: DataFrame, index: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_idx`` (double) and ``<column>_enc`` (array of k doubles).

    NULL and values missing from ``index`` take index k and an all-zero
    vector.  k, the number of known values, is read once as a number; the
    value lookup holds one row per known value, and rows are not shuffled by
    their value unless there are very many.
    """
    mine = index.where(F.col("column_name") == column)
    k = mine.count()
    icol, vcol = f"__i_{column}", f"__v_{column}"
    lookup = mine.select(F.col("value").alias(vcol), F.col("idx").alias(icol))
    joined = join_small(df.withColumn(vcol, F.col(column)), lookup, [vcol])
    idx = F.coalesce(F.col(icol), F.lit(k)).cast("double")
    enc = F.transform(
        F.array_repeat(F.lit(0.0), k),
        lambda _, i: F.when(i == F.col(icol), F.lit(1.0)).otherwise(F.lit(0.0)),
    )
    return joined.withColumn(f"{column}_idx", idx).withColumn(f"{column}_enc", enc).drop(icol, vcol)
