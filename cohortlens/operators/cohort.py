"""Cohort building: validate, type, join and filter patients and admissions.

The cohort has one row per eligible stay: the admissions row joined to the
patients row of the same person (keys compared as exact text), kept when the
person's gender is exactly ``M`` or ``F`` and the age reads as 18 to 95.
Nothing is deduplicated; a person registered twice doubles their stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.parsing import hours_between, lenient_int, lenient_timestamp
from cohortlens.operators.joins import hot_keys, skew_split_join

PATIENT_COLUMNS = ("subject_id", "gender", "anchor_age")
ADMISSION_COLUMNS = ("subject_id", "hadm_id", "admittime", "dischtime", "hospital_expire_flag")
GROUPS = ("M", "F")
AGE_RANGE = (18, 95)
COHORT_COLUMNS = (
    "subject_id", "hadm_id", "gender", "age", "admittime", "dischtime", "label", "los_hours",
)


def required_columns(patients: DataFrame, admissions: DataFrame) -> list[tuple[str, str, int, bool]]:
    """(table, column, 1-based position, present) for every column the cohort needs.

    Names compare case-sensitively; types and extra columns are ignored.  Only
    the schemas are read.
    """
    out = []
    for table, df, needed in (
        ("patients", patients, PATIENT_COLUMNS),
        ("admissions", admissions, ADMISSION_COLUMNS),
    ):
        have = set(df.columns)
        out.extend((table, c, i + 1, c in have) for i, c in enumerate(needed))
    return out


def assert_required_columns(patients: DataFrame, admissions: DataFrame) -> None:
    """Raise ``ValueError`` naming the missing columns, patients first."""
    found = required_columns(patients, admissions)
    missing = {table: [c for t, c, _, present in found if t == table and not present] for table in ("patients", "admissions")}
    if any(missing.values()):
        raise ValueError("; ".join(f"{t} is missing required columns: {names}" for t, names in missing.items() if names))


def required_columns_table(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """``required_columns`` as a DataFrame: table_name, column_name, position, present."""
    spark = patients.sparkSession
    return spark.createDataFrame(
        required_columns(patients, admissions),
        "table_name string, column_name string, position int, present boolean",
    )


def typed_patients(patients: DataFrame) -> DataFrame:
    """subject_id and gender as text, ``age`` read leniently from anchor_age."""
    return patients.select("subject_id", "gender", lenient_int("anchor_age").alias("age"))


def eligible_patients(
    patients: DataFrame, groups: Sequence[str] = GROUPS, age_range: tuple[int, int] = AGE_RANGE
) -> DataFrame:
    """Patients rows whose gender is one of ``groups`` exactly and whose age is in range."""
    lo, hi = age_range
    return typed_patients(patients).where(
        F.col("gender").isin(*groups) & F.col("age").between(lo, hi)
    )


def typed_admissions(admissions: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """Stay times and outcome read leniently; keys copied as text, never trimmed."""
    return admissions.select(
        "subject_id",
        "hadm_id",
        lenient_timestamp("admittime").alias("admittime"),
        lenient_timestamp("dischtime").alias("dischtime"),
        lenient_int("hospital_expire_flag").alias("label"),
        *carry,
    )


def stay_durations(admissions: DataFrame) -> DataFrame:
    """Length of stay in hours on whole seconds, with a flag for negative stays."""
    typed = typed_admissions(admissions)
    los = hours_between("admittime", "dischtime")
    return typed.select(
        "hadm_id", "admittime", "dischtime", los.alias("los_hours"), (los < 0).alias("negative")
    )


def admissions_with_patients(patients: DataFrame, admissions: DataFrame, hot: Mapping | None = None) -> DataFrame:
    """Raw inner join on the person key as exact text, before any filtering."""
    a = admissions.select("subject_id", "hadm_id", "admittime", "dischtime", "hospital_expire_flag")
    p = patients.select("subject_id", "gender", "anchor_age")
    joined = skew_split_join(a, p, "subject_id", hot=hot, spread_by=["hadm_id"])
    return joined.select(
        "subject_id", "hadm_id", "gender", "anchor_age", "admittime", "dischtime", "hospital_expire_flag"
    )


def build_cohort(
    patients: DataFrame,
    admissions: DataFrame,
    carry: Iterable[str] = (),
    hot: Mapping | None = None,
    groups: Sequence[str] = GROUPS,
    age_range: tuple[int, int] = AGE_RANGE,
) -> DataFrame:
    """One row per eligible (stay, patients row) pair.

    ``carry`` names extra admissions columns to keep after the cohort columns
    (for example ``race`` for audits or ``ingested_at`` for incremental loads).
    ``hot`` maps person keys to spread over many tasks to their row counts; None finds them.
    Raises ``ValueError`` when a required column is missing.
    """
    assert_required_columns(patients, admissions)
    carry = list(carry)
    stays = typed_admissions(admissions, carry)
    people = eligible_patients(patients, groups, age_range)
    joined = skew_split_join(stays, people, "subject_id", hot=hot, spread_by=["hadm_id"])
    return joined.select(
        "subject_id",
        "hadm_id",
        "gender",
        "age",
        "admittime",
        "dischtime",
        "label",
        hours_between("admittime", "dischtime").alias("los_hours"),
        *carry,
    )


def cohort_exclusions(patients: DataFrame, admissions: DataFrame, hot: Mapping | None = None) -> DataFrame:
    """Every admissions row or joined pair the cohort drops, with its first failing rule.

    ``null_subject`` and ``no_patient`` give one row per admissions row;
    ``bad_gender`` and ``bad_age`` give one row per dropped joined pair.
    """
    a = admissions.select("hadm_id", "subject_id")
    hot = hot_keys(a, "subject_id") if hot is None else hot
    p = patients.select("subject_id", "gender", "anchor_age")
    null_subject = a.where(F.col("subject_id").isNull()).select(
        "hadm_id", "subject_id", F.lit(None).cast("string").alias("gender"),
        F.lit(None).cast("string").alias("anchor_age"), F.lit("null_subject").alias("reason"),
    )
    known = p.select("subject_id").distinct()
    named = a.where(F.col("subject_id").isNotNull())
    no_patient = skew_split_join(named, known, "subject_id", hot=hot, spread_by=["hadm_id"], how="left_anti").select(
        "hadm_id", "subject_id", F.lit(None).cast("string").alias("gender"),
        F.lit(None).cast("string").alias("anchor_age"), F.lit("no_patient").alias("reason"),
    )
    lo, hi = AGE_RANGE
    age = lenient_int("anchor_age")
    bad_people = p.withColumn(
        "reason",
        F.when(~F.coalesce(F.col("gender").isin(*GROUPS), F.lit(False)), F.lit("bad_gender"))
        .when(age.isNull() | ~age.between(lo, hi), F.lit("bad_age")),
    ).where(F.col("reason").isNotNull())
    dropped_pairs = skew_split_join(a, bad_people, "subject_id", hot=hot, spread_by=["hadm_id"]).select(
        "hadm_id", "subject_id", "gender", "anchor_age", "reason"
    )
    return null_subject.unionByName(no_patient).unionByName(dropped_pairs)


def death_signs(admissions: DataFrame) -> DataFrame:
    """What three columns say about a death in hospital: ``by_flag``, ``by_time`` and ``by_location``.

    Each is true, false or NULL for unknown.  No time of death means false, and
    text that is no time is unknown; no discharge location is unknown.
    """
    flag = lenient_int("hospital_expire_flag")
    died = F.col("deathtime")
    return admissions.select(
        "hadm_id",
        "subject_id",
        F.when(flag.isin(0, 1), flag == 1).alias("by_flag"),
        F.when(died.isNull(), False).when(lenient_timestamp(died).isNotNull(), True).alias("by_time"),
        F.col("discharge_location").rlike(r"^ *[Dd][Ii][Ee][Dd] *\z").alias("by_location"),
    )


def outcome_conflicts(admissions: DataFrame) -> DataFrame:
    """Stays of which one sign says death in hospital and another says survival; unknown signs say neither."""
    signs = [F.col(name) for name in ("by_flag", "by_time", "by_location")]
    died, survived = (
        reduce(or_, (F.coalesce(sign == value, F.lit(False)) for sign in signs)) for value in (True, False)
    )
    return death_signs(admissions).where(died & survived)


def group_sizes(cohort: DataFrame, group: str = "gender") -> DataFrame:
    """Rows per group plus a total row whose group is NULL."""
    return cohort.rollup(group).agg(F.count(F.lit(1)).alias("rows"))


def base_rates(cohort: DataFrame, group: str = "gender") -> DataFrame:
    """Per group: all rows, labelled rows, positives, other labels and the base rate."""
    label = F.col("label")
    return cohort.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(label.isin(0, 1)).alias("labelled"),
        F.count_if(label == 1).alias("pos"),
        F.count_if(label.isNull() | ~label.isin(0, 1)).alias("other_label"),
    ).withColumn("base_rate", F.try_divide(F.col("pos").cast("double"), F.col("labelled").cast("double")))


def patient_duplicates(patients: DataFrame) -> DataFrame:
    """Persons with two or more patients rows, and whether the rows disagree.

    Rows are compared over all columns with NULL equal to NULL, and gender and
    age texts exactly.  Aggregating per person avoids any self-join.
    """
    cols = patients.columns
    # A NULL-safe fingerprint of each whole row: the JSON text of its columns.
    row_text = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    gender_text = F.coalesce(F.concat(F.lit("v:"), F.col("gender")), F.lit("null"))
    age_text = F.coalesce(F.concat(F.lit("v:"), F.col("anchor_age")), F.lit("null"))
    return (
        patients.groupBy("subject_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(row_text).alias("n_distinct"),
            F.count_distinct(gender_text).alias("n_gender"),
            F.count_distinct(age_text).alias("n_age"),
        )
        .where(F.col("n_rows") >= 2)
        .select(
            "subject_id", "n_rows", "n_distinct",
            ((F.col("n_gender") > 1) | (F.col("n_age") > 1)).alias("conflicting"),
        )
    )


def stay_length_profile(cohort: DataFrame, group: str = "gender", accuracy: int = 10000) -> DataFrame:
    """Per group and age band: stays with a length of stay, their mean and approximate quartiles.

    Shows whether the main feature is distributed alike across groups.  The
    quartiles are approximate (``percentile_approx``), so each group is one
    mergeable sketch rather than a sort of its rows.
    """
    from cohortlens.operators.features import age_bucket_column

    los = F.col("los_hours")
    rows = cohort.where(los.isNotNull()).withColumn("age_bucket", age_bucket_column("age"))
    quart = F.percentile_approx(los, [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy(group, "age_bucket").agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg(los).alias("mean_los_hours"),
        quart.alias("q"),
    ).select(
        group, "age_bucket", "stays", "mean_los_hours",
        F.col("q")[0].alias("q1_los_hours"), F.col("q")[1].alias("median_los_hours"), F.col("q")[2].alias("q3_los_hours"),
    )
