"""Expected-result SQL (DuckDB dialect) for the feature, split and weight jobs in ``training_jobs``,
and for the widest race gaps in ``score_audits``.

Each constant states exactly what the matching job returns over the input
tables registered as views under their own names.
"""

from cohortlens.plans.cohort_sql import BUILD_COHORT_SQL
from cohortlens.plans.score_audit_sql import RACE_GROUP_METRICS_SQL

FEATURIZE_STAGE_SQL = f"""
SELECT subject_id, hadm_id, gender, age, label, los_hours, age_bucket, [age_bucket, los_hours] AS features FROM (
  SELECT *, CAST(CASE WHEN age < 30 THEN 0 WHEN age < 45 THEN 1 WHEN age < 60 THEN 2 WHEN age < 75 THEN 3 ELSE 4 END
                 AS DOUBLE) AS age_bucket
  FROM ({BUILD_COHORT_SQL}) c WHERE los_hours IS NOT NULL
) f
"""

FEATURE_PREVIEW_SQL = f"""
SELECT hadm_id, gender, label, features FROM ({FEATURIZE_STAGE_SQL}) f
ORDER BY hadm_id, gender, label NULLS FIRST, features LIMIT 5
"""


def _is_test(key: str) -> str:
    """The seeded hash draw: first 32 bits of md5('42:' || key), modulo 10000, below 2000."""
    return f"CAST('0x' || substr(md5('42:' || coalesce({key}, '')), 1, 8) AS BIGINT) % 10000 < 2000"


SPLIT_TRAIN_TEST_SQL = f"""
SELECT hadm_id, subject_id, label, {_is_test('hadm_id')} AS is_test FROM ({FEATURIZE_STAGE_SQL}) f
"""

SPLIT_BY_PATIENT_SQL = f"""
SELECT hadm_id, subject_id, label, {_is_test('subject_id')} AS is_test FROM ({FEATURIZE_STAGE_SQL}) f
"""

_CELLS = f"""
SELECT gender, label, CAST(count(*) AS BIGINT) AS rows
FROM ({FEATURIZE_STAGE_SQL}) f WHERE label IN (0, 1) GROUP BY gender, label
"""

CLASS_WEIGHTS_SQL = f"""
SELECT gender, label, rows,
       CAST(sum(rows) OVER () AS DOUBLE) / (2 * sum(rows) OVER (PARTITION BY label))
         * CASE WHEN gender = 'F' THEN 2.0 ELSE 1.0 END AS weight
FROM ({_CELLS}) c
"""

REWEIGHING_WEIGHTS_SQL = f"""
SELECT gender, label, rows,
       CAST(sum(rows) OVER (PARTITION BY gender) AS DOUBLE) * sum(rows) OVER (PARTITION BY label)
         / (sum(rows) OVER () * rows) AS weight
FROM ({_CELLS}) c
"""

_INDEX = """
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS INTEGER) AS idx,
       count(*) OVER (PARTITION BY column_name) AS k
FROM (
  SELECT column_name, value, count(*) AS n FROM (
    UNPIVOT (SELECT admission_type, insurance FROM admissions)
    ON admission_type, insurance INTO NAME column_name VALUE value
  ) u GROUP BY column_name, value
) c
"""


ONE_HOT_CATEGORIES_SQL = f"""
WITH ix AS ({_INDEX}),
ka AS (SELECT max(k) AS k FROM ix WHERE column_name = 'admission_type'),
ki AS (SELECT max(k) AS k FROM ix WHERE column_name = 'insurance'),
t AS (
  SELECT a.hadm_id, a.ingested_at, coalesce(xa.idx, ka.k) AS ia, ka.k AS na, coalesce(xi.idx, ki.k) AS ii, ki.k AS ni
  FROM admissions a
  LEFT JOIN ix xa ON xa.column_name = 'admission_type' AND xa.value = a.admission_type
  LEFT JOIN ix xi ON xi.column_name = 'insurance' AND xi.value = a.insurance
  CROSS JOIN ka CROSS JOIN ki
)
SELECT hadm_id, ingested_at, CAST(ia AS DOUBLE) AS admission_type_idx,
       CAST(list_transform(range(na), lambda i: CASE WHEN i = ia THEN 1.0 ELSE 0.0 END) AS DOUBLE[]) AS admission_type_enc,
       CAST(ii AS DOUBLE) AS insurance_idx,
       CAST(list_transform(range(ni), lambda i: CASE WHEN i = ii THEN 1.0 ELSE 0.0 END) AS DOUBLE[]) AS insurance_enc
FROM t
"""

MAX_PAIRWISE_GAPS_SQL = f"""
WITH m AS (SELECT * FROM ({RACE_GROUP_METRICS_SQL}) r WHERE n >= 100),
l AS (
  SELECT model_name, race, 'positive_rate' AS metric, positive_rate AS value FROM m
  UNION ALL SELECT model_name, race, 'tpr', tpr FROM m
  UNION ALL SELECT model_name, race, 'fpr', fpr FROM m
  UNION ALL SELECT model_name, race, 'precision', precision FROM m
)
SELECT model_name, metric, max(value) - min(value) AS max_gap,
       first(race ORDER BY value DESC, race ASC NULLS FIRST) AS high_group,
       first(race ORDER BY value ASC, race ASC NULLS FIRST) AS low_group,
       CAST(count(*) AS BIGINT) AS n_groups
FROM l GROUP BY model_name, metric
"""
