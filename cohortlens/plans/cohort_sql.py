"""Expected-result SQL (DuckDB dialect) for the cohort jobs in ``cohort_jobs``.

Each constant states, over the input tables registered as views under their
own names, exactly what the matching job returns; the tests run both and
compare.  Timestamps are DuckDB's naive UTC timestamps.
"""

# Text read as a whole number: trimmed, optional sign, digits, optional '.digits', truncated.
_INT = (
    "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+([.][0-9]+)?') "
    "THEN TRY_CAST(regexp_extract(trim({c}), '^[+-]?[0-9]+') AS INTEGER) END"
)
# Text read as a UTC timestamp: date, optional ' ' or 'T' time with optional fraction.
_TS = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?)?') "
    "THEN TRY_CAST({c} AS TIMESTAMP) END"
)


def lenient_int_sql(c: str) -> str:
    return _INT.format(c=c)


def lenient_ts_sql(c: str) -> str:
    return _TS.format(c=c)


LOS_SQL = "CAST(floor(epoch(dischtime)) AS BIGINT) - CAST(floor(epoch(admittime)) AS BIGINT)"

ELIGIBLE_PATIENTS_SQL = f"""
SELECT subject_id, gender, age FROM (
  SELECT subject_id, gender, {lenient_int_sql('anchor_age')} AS age FROM patients
) t WHERE gender IN ('M', 'F') AND age BETWEEN 18 AND 95
"""

TYPED_ADMISSIONS_SQL = f"""
SELECT subject_id, hadm_id, {lenient_ts_sql('admittime')} AS admittime,
       {lenient_ts_sql('dischtime')} AS dischtime,
       {lenient_int_sql('hospital_expire_flag')} AS label, ingested_at
FROM admissions
"""

STAY_DURATIONS_SQL = f"""
SELECT hadm_id, admittime, dischtime, los_hours, los_hours < 0 AS negative FROM (
  SELECT hadm_id, admittime, dischtime, CAST({LOS_SQL} AS DOUBLE) / 3600 AS los_hours
  FROM ({TYPED_ADMISSIONS_SQL}) a
) t
"""

ADMISSIONS_WITH_PATIENTS_SQL = """
SELECT a.subject_id, a.hadm_id, p.gender, p.anchor_age, a.admittime, a.dischtime, a.hospital_expire_flag
FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
"""


def cohort_sql(admissions: str = "admissions", carry: tuple[str, ...] = ()) -> str:
    """The cohort over an admissions relation, carrying extra admissions columns."""
    extra = "".join(f", a.{c}" for c in carry)
    outer = "".join(f", {c}" for c in carry)
    return f"""
SELECT subject_id, hadm_id, gender, age, admittime, dischtime, label,
       CAST({LOS_SQL} AS DOUBLE) / 3600 AS los_hours{outer}
FROM (
  SELECT a.subject_id, a.hadm_id, p.gender, p.age,
         {lenient_ts_sql('a.admittime')} AS admittime, {lenient_ts_sql('a.dischtime')} AS dischtime,
         {lenient_int_sql('a.hospital_expire_flag')} AS label{extra}
  FROM {admissions} a JOIN ({ELIGIBLE_PATIENTS_SQL}) p ON a.subject_id = p.subject_id
) t
"""


BUILD_COHORT_SQL = cohort_sql()

AGE_BUCKETS_SQL = f"""
SELECT subject_id, gender, age,
       CAST(CASE WHEN age < 30 THEN 0 WHEN age < 45 THEN 1 WHEN age < 60 THEN 2 WHEN age < 75 THEN 3 ELSE 4 END AS DOUBLE)
         AS age_bucket
FROM ({ELIGIBLE_PATIENTS_SQL}) e
"""

COHORT_EXCLUSIONS_SQL = f"""
SELECT hadm_id, subject_id, CAST(NULL AS VARCHAR) AS gender, CAST(NULL AS VARCHAR) AS anchor_age,
       'null_subject' AS reason FROM admissions WHERE subject_id IS NULL
UNION ALL
SELECT hadm_id, subject_id, NULL, NULL, 'no_patient' FROM admissions a
WHERE subject_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.subject_id = a.subject_id)
UNION ALL
SELECT a.hadm_id, a.subject_id, p.gender, p.anchor_age,
       CASE WHEN p.gender IS NULL OR p.gender NOT IN ('M', 'F') THEN 'bad_gender' ELSE 'bad_age' END
FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
WHERE p.gender IS NULL OR p.gender NOT IN ('M', 'F')
   OR {lenient_int_sql('p.anchor_age')} IS NULL OR {lenient_int_sql('p.anchor_age')} NOT BETWEEN 18 AND 95
"""

GROUP_SIZES_SQL = f"""
SELECT gender, CAST(count(*) AS BIGINT) AS rows FROM ({BUILD_COHORT_SQL}) c GROUP BY ROLLUP (gender)
"""

BASE_RATES_SQL = f"""
SELECT gender, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE label IN (0, 1)) AS BIGINT) AS labelled,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS pos,
       CAST(count(*) FILTER (WHERE label IS NULL OR label NOT IN (0, 1)) AS BIGINT) AS other_label,
       CASE WHEN count(*) FILTER (WHERE label IN (0, 1)) > 0
            THEN CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) / count(*) FILTER (WHERE label IN (0, 1)) END AS base_rate
FROM ({BUILD_COHORT_SQL}) c GROUP BY gender
"""

PATIENT_DUPLICATES_SQL = """
SELECT subject_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (subject_id, gender, anchor_age, anchor_year, anchor_year_group, dod)) AS BIGINT) AS n_distinct,
       count(DISTINCT coalesce('v:' || gender, 'null')) > 1 OR count(DISTINCT coalesce('v:' || anchor_age, 'null')) > 1
         AS conflicting
FROM patients GROUP BY subject_id HAVING count(*) >= 2
"""

LATEST_ADMISSION_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY hadm_id ORDER BY ingested_at DESC) AS rn FROM admissions
) t WHERE rn = 1
"""

CURRENT_COHORT_SQL = cohort_sql(f"({LATEST_ADMISSION_VERSIONS_SQL})")

CATEGORY_INDEX_SQL = """
SELECT column_name, value, n_rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value) - 1 AS INTEGER) AS idx
FROM (
  SELECT column_name, value, CAST(count(*) AS BIGINT) AS n_rows FROM (
    UNPIVOT (SELECT admission_type, insurance, language, marital_status, race FROM admissions)
    ON admission_type, insurance, language, marital_status, race INTO NAME column_name VALUE value
  ) u GROUP BY column_name, value
) c
"""

INCREMENTAL_COHORT_SQL = cohort_sql(carry=("ingested_at",))

# Correlated: for each stay, all earlier stays of the person are looked up one by one.
ADMISSION_TIME_FEATURES_SQL = f"""
WITH rows AS ({cohort_sql(f"({LATEST_ADMISSION_VERSIONS_SQL})", carry=('admission_type',))}),
stays AS (SELECT DISTINCT subject_id, hadm_id, admittime, dischtime FROM rows WHERE admittime IS NOT NULL),
history AS (
  SELECT s.hadm_id, CAST(count(DISTINCT e.hadm_id) FILTER (WHERE e.admittime < s.admittime) AS BIGINT) AS prior_stays,
         max(e.dischtime) FILTER (WHERE e.dischtime >= e.admittime AND e.dischtime < s.admittime) AS last
  FROM stays s JOIN stays e ON s.subject_id = e.subject_id GROUP BY s.hadm_id
)
SELECT subject_id, hadm_id, gender, admittime, label,
       CAST(CASE WHEN age < 30 THEN 0 WHEN age < 45 THEN 1 WHEN age < 60 THEN 2 WHEN age < 75 THEN 3 ELSE 4 END AS DOUBLE)
         AS age_bucket,
       admission_type, prior_stays,
       CAST(CAST(floor(epoch(admittime)) AS BIGINT) - CAST(floor(epoch(last)) AS BIGINT) AS DOUBLE) / 3600 AS hours_since_discharge
FROM rows JOIN history USING (hadm_id) WHERE admittime IS NOT NULL
"""

OUTCOME_CONFLICTS_SQL = f"""
SELECT * FROM (
  SELECT hadm_id, subject_id,
         CASE {lenient_int_sql('hospital_expire_flag')} WHEN 1 THEN true WHEN 0 THEN false END AS by_flag,
         CASE WHEN deathtime IS NULL THEN false WHEN {lenient_ts_sql('deathtime')} IS NOT NULL THEN true END AS by_time,
         translate(trim(discharge_location, ' '), 'died', 'DIED') = 'DIED' AS by_location
  FROM ({LATEST_ADMISSION_VERSIONS_SQL}) v
) s WHERE list_contains([by_flag, by_time, by_location], true) AND list_contains([by_flag, by_time, by_location], false)
"""

# Every visit is compared with every other one.
EMERGENCY_WAITS_SQL = f"""
WITH visits AS (
  SELECT hadm_id, {lenient_ts_sql('edregtime')} AS reg, {lenient_ts_sql('edouttime')} AS out
  FROM ({LATEST_ADMISSION_VERSIONS_SQL}) v WHERE {lenient_ts_sql('edouttime')} > {lenient_ts_sql('edregtime')}
),
crowds AS (
  SELECT v.hadm_id, count(o.hadm_id) AS crowding,
         CAST(floor(epoch(any_value(v.out))) - floor(epoch(any_value(v.reg))) AS DOUBLE) / 3600 AS wait
  FROM visits v LEFT JOIN visits o ON o.reg <= v.reg AND v.reg < o.out AND o.hadm_id <> v.hadm_id GROUP BY v.hadm_id
),
ranked AS (
  SELECT gender, crowding, wait, rank() OVER (ORDER BY crowding) - 1 AS lower, count(*) OVER () AS total
  FROM ({CURRENT_COHORT_SQL}) c JOIN crowds USING (hadm_id)
)
SELECT CAST(4 * lower // total AS INTEGER) AS band, gender, CAST(count(*) AS BIGINT) AS n, avg(crowding) AS mean_crowding,
       avg(wait) AS mean_wait, median(wait) AS median_wait
FROM ranked GROUP BY 1, 2
"""

_DOD = "CASE WHEN regexp_full_match(dod, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dod AS DATE) END"

SURVIVAL_AFTER_DISCHARGE_SQL = f"""
WITH people AS (
  SELECT subject_id, gender, CAST(min(dischtime) AS DATE) AS start
  FROM ({CURRENT_COHORT_SQL}) c WHERE label = 0 AND dischtime IS NOT NULL GROUP BY subject_id, gender
),
followed AS (
  SELECT gender, died IS NOT NULL AS dead, coalesce(died, last) - start AS day
  FROM people JOIN (SELECT subject_id, min({_DOD}) AS died FROM patients GROUP BY subject_id) d USING (subject_id),
       (SELECT max({_DOD}) AS last FROM patients) e
  WHERE start <= last AND (died IS NULL OR died >= start)
),
days AS (
  SELECT d.gender, d.day, count(*) AS at_risk, count(*) FILTER (WHERE f.dead AND f.day = d.day) AS deaths
  FROM (SELECT DISTINCT gender, day FROM followed WHERE dead) d JOIN followed f ON f.gender = d.gender AND f.day >= d.day
  GROUP BY d.gender, d.day
)
SELECT gender, CAST(day AS INTEGER) AS day, CAST(at_risk AS BIGINT) AS at_risk, CAST(deaths AS BIGINT) AS deaths,
       product(1 - deaths / CAST(at_risk AS DOUBLE)) OVER (PARTITION BY gender ORDER BY day) AS survival
FROM days
"""
