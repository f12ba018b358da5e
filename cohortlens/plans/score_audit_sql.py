"""Expected-result SQL (DuckDB dialect) for the stored-score audits in ``score_audits``.

Each constant states exactly what the matching job returns over the input
tables registered as views under their own names.  The curve queries use a
window over each whole group, which is fine for a single-machine check.
"""

from cohortlens.plans.cohort_sql import cohort_sql

LATEST_SCORES_SQL = """
SELECT score_id, hadm_id, model_name, model_version, score, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY hadm_id, model_name ORDER BY scored_at DESC, score_id DESC) AS rn
  FROM risk_scores
) t WHERE rn = 1
"""

UPSERT_LATEST_SCORES_SQL = LATEST_SCORES_SQL

APPLY_THRESHOLD_SQL = f"""
SELECT l.model_name, c.hadm_id, c.subject_id, c.gender, c.race, c.age, c.admittime, c.label, c.los_hours,
       l.score, CASE WHEN l.score > 0.5 THEN 1 ELSE 0 END AS prediction
FROM ({cohort_sql(carry=('race',))}) c JOIN ({LATEST_SCORES_SQL}) l ON c.hadm_id = l.hadm_id
WHERE l.score IS NOT NULL AND NOT isnan(l.score)
"""

_COUNTS = """
CAST(count(*) AS BIGINT) AS n,
CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS pos,
CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp,
CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn,
CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn,
CAST(count(*) FILTER (WHERE prediction = 1) AS BIGINT) AS pp
"""


def _rate(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE CAST({num} AS DOUBLE) / ({den}) END"


_RATES = f"""
CAST(pp AS DOUBLE) / n AS positive_rate,
{_rate('tp', 'tp + fn')} AS tpr,
{_rate('fp', 'fp + tn')} AS fpr,
{_rate('tp', 'tp + fp')} AS precision
"""


def counts_sql(keys: str, source: str = APPLY_THRESHOLD_SQL) -> str:
    return f"SELECT {keys}, {_COUNTS} FROM ({source}) s GROUP BY {keys}"


def metrics_sql(keys: str, source: str = APPLY_THRESHOLD_SQL) -> str:
    return f"SELECT {keys}, n, tp, fp, fn, tn, {_RATES} FROM ({counts_sql(keys, source)}) c"


CONFUSION_COUNTS_SQL = f"""
SELECT model_name, gender, n, pos, tp, fp, fn, tn FROM ({counts_sql('model_name, gender')}) c
"""

GROUP_METRICS_SQL = metrics_sql("model_name, gender")
RACE_GROUP_METRICS_SQL = metrics_sql("model_name, race")
INTERSECTIONAL_GROUP_METRICS_SQL = metrics_sql("model_name, gender, race")

GROUP_ERROR_RATES_SQL = f"""
SELECT model_name, gender, tp, fp, fn, tn, {_rate('fn', 'tp + fn')} AS fnr,
       {_rate('tp + tn', 'tp + fp + fn + tn')} AS accuracy
FROM (
  SELECT model_name, gender, {_COUNTS} FROM ({APPLY_THRESHOLD_SQL}) s GROUP BY GROUPING SETS ((model_name, gender), (model_name))
) c
"""


def gaps_sql(keys: str, metrics: str) -> str:
    cols = []
    for rate, name in (("positive_rate", "demographic_parity_gap"), ("tpr", "equal_opportunity_gap"),
                       ("fpr", "fpr_gap"), ("precision", "precision_gap")):
        cols.append(
            f"abs(max(CASE WHEN gender = 'M' THEN {rate} END) - max(CASE WHEN gender = 'F' THEN {rate} END)) AS {name}"
        )
    return f"SELECT {keys}, {', '.join(cols)} FROM ({metrics}) m GROUP BY {keys}"


FAIRNESS_GAPS_SQL = gaps_sql("model_name", GROUP_METRICS_SQL)

EQUALIZED_ODDS_GAP_SQL = f"""
SELECT model_name, greatest(equal_opportunity_gap, fpr_gap) AS equalized_odds_gap FROM ({FAIRNESS_GAPS_SQL}) g
"""

CALIBRATION_BY_GROUP_SQL = f"""
SELECT model_name, gender, bin, count(*) AS n, avg(score) AS mean_score, avg(label) AS observed_rate
FROM (
  SELECT s.*, CAST((SELECT count(*) FROM range(1, 10) k(i) WHERE s.score >= i / 10.0::DOUBLE) AS INTEGER) AS bin
  FROM ({APPLY_THRESHOLD_SQL}) s WHERE label IN (0, 1)
) b GROUP BY model_name, gender, bin
"""

_YEARLY = f"SELECT *, CAST(year(admittime) AS INTEGER) AS year FROM ({APPLY_THRESHOLD_SQL}) s"

GAP_TREND_BY_YEAR_SQL = f"""
SELECT g.model_name, g.year, s.n, g.demographic_parity_gap, g.equal_opportunity_gap, g.fpr_gap, g.precision_gap
FROM ({gaps_sql('model_name, year', metrics_sql('model_name, year, gender', _YEARLY))}) g
JOIN (SELECT model_name, year, CAST(count(*) AS BIGINT) AS n FROM ({_YEARLY}) y GROUP BY model_name, year) s
  ON g.model_name = s.model_name AND g.year IS NOT DISTINCT FROM s.year
"""

THRESHOLD_SWEEP_SQL = f"""
SELECT model_name, gender, threshold, n, {_RATES} FROM (
  SELECT model_name, gender, threshold, {_COUNTS} FROM (
    SELECT model_name, gender, label, t.threshold,
           CASE WHEN score > t.threshold THEN 1 ELSE 0 END AS prediction
    FROM ({APPLY_THRESHOLD_SQL}) s, (SELECT CAST(k AS DOUBLE) / 20 AS threshold FROM range(1, 20) r(k)) t
  ) x GROUP BY model_name, gender, threshold
) c
"""


def curve_sql(keys: str) -> str:
    """One row per (keys, score) with p, n, running tp, fp and the totals pt, nt."""
    return f"""
SELECT {keys}, score, p, n,
       sum(p) OVER w AS tp, sum(n) OVER w AS fp,
       sum(p) OVER (PARTITION BY {keys}) AS pt, sum(n) OVER (PARTITION BY {keys}) AS nt
FROM (
  SELECT {keys}, score, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
  FROM ({APPLY_THRESHOLD_SQL}) s WHERE label IN (0, 1) GROUP BY {keys}, score
) pts
WINDOW w AS (PARTITION BY {keys} ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def areas_sql(keys: str) -> str:
    return f"""
SELECT {keys},
       CASE WHEN max(pt) > 0 AND max(nt) > 0 THEN sum(n * (tp - p / 2.0)) / (max(pt) * max(nt))
            WHEN max(pt) > 0 THEN 1.0 ELSE 0.0 END AS auc,
       CASE WHEN max(pt) > 0 THEN sum(p * (CAST(tp AS DOUBLE) / (tp + fp)
            + CASE WHEN tp - p + fp - n > 0 THEN CAST(tp - p AS DOUBLE) / (tp - p + fp - n)
                   ELSE CAST(tp AS DOUBLE) / (tp + fp) END) / 2) / max(pt) ELSE 0.0 END AS aupr,
       CAST(max(pt) AS BIGINT) AS positives, CAST(max(nt) AS BIGINT) AS negatives
FROM ({curve_sql(keys)}) c GROUP BY {keys}
"""


AUC_ROC_SQL = f"SELECT model_name, auc, positives, negatives FROM ({areas_sql('model_name')}) a"
AUC_PR_SQL = f"SELECT model_name, aupr FROM ({areas_sql('model_name')}) a"
GROUP_AUC_SQL = f"SELECT model_name, gender, auc, positives, negatives FROM ({areas_sql('model_name, gender')}) a"

GROUP_ROC_CURVE_SQL = f"""
SELECT model_name, gender, score, CAST(p AS BIGINT) AS p, CAST(n AS BIGINT) AS n,
       CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CASE WHEN pt > 0 THEN CAST(tp AS DOUBLE) / pt ELSE 0.0 END AS tpr,
       CASE WHEN nt > 0 THEN CAST(fp AS DOUBLE) / nt ELSE 0.0 END AS fpr
FROM ({curve_sql('model_name, gender')}) c
"""

GAP_SIGNIFICANCE_SQL = f"""
WITH c AS ({counts_sql('model_name, gender')}),
parts AS (
  SELECT model_name, gender, 'positive_rate' AS metric, pp AS x, n AS m FROM c
  UNION ALL SELECT model_name, gender, 'tpr', tp, tp + fn FROM c
  UNION ALL SELECT model_name, gender, 'fpr', fp, fp + tn FROM c
  UNION ALL SELECT model_name, gender, 'precision', tp, tp + fp FROM c
),
w AS (
  SELECT model_name, metric,
         CAST(coalesce(sum(CASE WHEN gender = 'M' THEN x END), 0) AS DOUBLE) AS xm,
         CAST(coalesce(sum(CASE WHEN gender = 'M' THEN m END), 0) AS DOUBLE) AS mm,
         CAST(coalesce(sum(CASE WHEN gender = 'F' THEN x END), 0) AS DOUBLE) AS xf,
         CAST(coalesce(sum(CASE WHEN gender = 'F' THEN m END), 0) AS DOUBLE) AS mf
  FROM parts GROUP BY model_name, metric
),
z AS (
  SELECT *, CASE WHEN mm > 0 AND mf > 0 THEN xm / mm END AS p_m, CASE WHEN mf > 0 THEN xf / mf END AS p_f,
         CASE WHEN mm > 0 AND mf > 0 THEN (xm + xf) / (mm + mf) END AS q FROM w
)
SELECT model_name, metric, CASE WHEN mm > 0 THEN xm / mm END AS p_m, p_f,
       CASE WHEN q * (1 - q) * (1 / mm + 1 / mf) > 0 THEN (p_m - p_f) / sqrt(q * (1 - q) * (1 / mm + 1 / mf)) END AS z,
       coalesce(abs(CASE WHEN q * (1 - q) * (1 / mm + 1 / mf) > 0
                         THEN (p_m - p_f) / sqrt(q * (1 - q) * (1 / mm + 1 / mf)) END) > 1.959964, false) AS significant
FROM z
"""

GROUP_THRESHOLDS_SQL = f"""
WITH m AS (
  SELECT model_name, gender, tp + fn AS positives,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS tpr_before
  FROM ({counts_sql('model_name, gender', f'SELECT * FROM ({APPLY_THRESHOLD_SQL}) x WHERE label IN (0, 1)')}) c
),
t AS (SELECT *, max(tpr_before) OVER (PARTITION BY model_name) AS target_tpr FROM m),
r AS (
  SELECT c.model_name, c.gender, max(c.score) AS thr, arg_max(CAST(c.tp AS DOUBLE) / c.pt, c.score) AS tpr_t
  FROM ({curve_sql('model_name, gender')}) c JOIN t USING (model_name, gender)
  WHERE t.tpr_before < t.target_tpr AND t.positives > 0 AND CAST(c.tp AS DOUBLE) / c.pt >= t.target_tpr
  GROUP BY c.model_name, c.gender
)
SELECT t.model_name, t.gender, t.target_tpr, CASE WHEN r.thr IS NULL THEN 'gt' ELSE 'ge' END AS rule,
       coalesce(r.thr, 0.5) AS threshold, t.tpr_before, coalesce(r.tpr_t, t.tpr_before) AS tpr_after
FROM t LEFT JOIN r USING (model_name, gender)
"""

APPLY_GROUP_THRESHOLDS_SQL = f"""
SELECT s.model_name, s.hadm_id, s.gender, s.label, s.score, s.prediction AS baseline_prediction,
       CASE WHEN g.rule = 'ge' THEN CAST(s.score >= g.threshold AS INTEGER)
            WHEN g.rule = 'gt' THEN CAST(s.score > g.threshold AS INTEGER)
            ELSE CAST(s.score > 0.5 AS INTEGER) END AS mitigated_prediction
FROM ({APPLY_THRESHOLD_SQL}) s LEFT JOIN ({GROUP_THRESHOLDS_SQL}) g
  ON s.model_name = g.model_name AND s.gender = g.gender
"""

DAILY_AUDIT_SQL = f"""
SELECT model_name, day, gender, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE prediction = 1) AS DOUBLE) / count(*) AS positive_rate,
       {_rate('count(*) FILTER (WHERE label = 1 AND prediction = 1)', 'count(*) FILTER (WHERE label = 1)')} AS tpr
FROM (
  SELECT s.*, CAST(l.scored_at AS DATE) AS day
  FROM ({APPLY_THRESHOLD_SQL}) s JOIN ({LATEST_SCORES_SQL}) l ON s.hadm_id = l.hadm_id AND s.model_name = l.model_name
) d GROUP BY model_name, day, gender
"""

_AGE_BUCKET = "CAST(CASE WHEN age < 30 THEN 0 WHEN age < 45 THEN 1 WHEN age < 60 THEN 2 WHEN age < 75 THEN 3 ELSE 4 END AS DOUBLE)"

SCORED_WITH_ATTRIBUTES_SQL = f"""
SELECT l.model_name, c.gender, c.race, c.insurance, c.admission_type, {_AGE_BUCKET} AS age_bucket, c.label,
       CASE WHEN l.score > 0.5 THEN 1 ELSE 0 END AS prediction
FROM ({cohort_sql(carry=('race', 'insurance', 'admission_type'))}) c JOIN ({LATEST_SCORES_SQL}) l ON c.hadm_id = l.hadm_id
WHERE l.score IS NOT NULL AND NOT isnan(l.score)
"""

_ATTRIBUTES = ("gender", "age_bucket", "race", "insurance", "admission_type")

# Every death in every one of the 31 combinations of attributes it has a value for.
SUBGROUP_RECALL_SCAN_SQL = f"""
WITH deaths AS (SELECT * FROM ({SCORED_WITH_ATTRIBUTES_SQL}) s WHERE label = 1),
spread AS (
  SELECT model_name, mask, prediction,
         {', '.join(f"CASE WHEN mask & {1 << k} > 0 THEN {c} END AS {c}" for k, c in enumerate(_ATTRIBUTES))}
  FROM deaths, range(1, 32) m(mask)
  WHERE {' AND '.join(f"(mask & {1 << k} = 0 OR {c} IS NOT NULL)" for k, c in enumerate(_ATTRIBUTES))}
)
SELECT g.*, t.model_tpr FROM (
  SELECT model_name, {', '.join(_ATTRIBUTES)}, CAST(count(*) AS BIGINT) AS deaths,
         CAST(count(*) FILTER (WHERE prediction = 0) AS BIGINT) AS missed,
         count(*) FILTER (WHERE prediction = 1) / CAST(count(*) AS DOUBLE) AS tpr
  FROM spread GROUP BY model_name, mask, {', '.join(_ATTRIBUTES)} HAVING count(*) >= 100
) g JOIN (SELECT model_name, count(*) FILTER (WHERE prediction = 1) / CAST(count(*) AS DOUBLE) AS model_tpr FROM deaths GROUP BY 1) t
  USING (model_name)
"""

_RATE_PARTS = {
    "positive_rate": ("pp", "n"), "tpr": ("tp", "tp + fn"), "fpr": ("fp", "fp + tn"), "precision": ("tp", "tp + fp"),
}

CASE_MIX_ADJUSTED_GAPS_SQL = f"""
WITH cells AS ({counts_sql('model_name, age_bucket, admission_type, gender', SCORED_WITH_ATTRIBUTES_SQL)}),
long AS (
  {' UNION ALL '.join(f"SELECT model_name, age_bucket, admission_type, gender, '{r}' AS metric, {x} AS x, {m} AS m FROM cells" for r, (x, m) in _RATE_PARTS.items())}
),
strata AS (
  SELECT model_name, metric, CAST(sum(m) AS DOUBLE) AS w,
         sum(x) FILTER (WHERE gender = 'M') / CAST(nullif(sum(m) FILTER (WHERE gender = 'M'), 0) AS DOUBLE) AS rate_m,
         sum(x) FILTER (WHERE gender = 'F') / CAST(nullif(sum(m) FILTER (WHERE gender = 'F'), 0) AS DOUBLE) AS rate_f
  FROM long GROUP BY model_name, metric, age_bucket, admission_type
),
adjusted AS (
  SELECT model_name, metric,
         sum(w * rate_m) FILTER (WHERE rate_m + rate_f IS NOT NULL) / sum(w) FILTER (WHERE rate_m + rate_f IS NOT NULL) AS adjusted_m,
         sum(w * rate_f) FILTER (WHERE rate_m + rate_f IS NOT NULL) / sum(w) FILTER (WHERE rate_m + rate_f IS NOT NULL) AS adjusted_f,
         CAST(count(*) FILTER (WHERE rate_m + rate_f IS NOT NULL) AS BIGINT) AS n_strata,
         CASE WHEN sum(w) > 0 THEN coalesce(sum(w) FILTER (WHERE rate_m + rate_f IS NOT NULL), 0) / sum(w) ELSE 0.0 END AS covered
  FROM strata GROUP BY model_name, metric
),
crude AS (
  {' UNION ALL '.join(f"SELECT model_name, '{r}' AS metric, {g} AS crude_gap FROM ({FAIRNESS_GAPS_SQL}) g" for r, g in (("positive_rate", "demographic_parity_gap"), ("tpr", "equal_opportunity_gap"), ("fpr", "fpr_gap"), ("precision", "precision_gap")))}
)
SELECT model_name, metric, crude_gap, adjusted_m, adjusted_f, abs(adjusted_m - adjusted_f) AS adjusted_gap, n_strata, covered
FROM crude JOIN adjusted USING (model_name, metric)
"""

_VIEWS = {"reported": "a.ingested_at < k.cutoff", "restated": "true"}


def _view_sql(loaded: str) -> str:
    """Size and recall gap per model and cutoff, from the versions that a cutoff sees."""
    stays = f"""(SELECT * FROM (
      SELECT k.cutoff, a.*, row_number() OVER (PARTITION BY k.cutoff, hadm_id ORDER BY ingested_at DESC) AS rn
      FROM cutoffs k JOIN admissions a ON {loaded}
    ) v WHERE rn = 1)"""
    return f"""
  SELECT model_name, cutoff, count(*) AS n,
         abs(max(tpr) FILTER (WHERE gender = 'M') - max(tpr) FILTER (WHERE gender = 'F')) AS gap
  FROM (
    SELECT s.model_name, s.cutoff, c.gender, coalesce(
             count(*) FILTER (WHERE label = 1 AND score > 0.5) OVER g
             / CAST(nullif(count(*) FILTER (WHERE label = 1) OVER g, 0) AS DOUBLE), 0) AS tpr
    FROM ({cohort_sql(stays, carry=('cutoff',))}) c JOIN seen s ON s.hadm_id = c.hadm_id AND s.cutoff = c.cutoff
    WHERE s.score IS NOT NULL AND NOT isnan(s.score)
    WINDOW g AS (PARTITION BY s.model_name, s.cutoff, c.gender)
  ) t GROUP BY model_name, cutoff"""


# Both views are built anew at every cutoff.
RESTATED_GAPS_SQL = f"""
WITH cutoffs AS (
  SELECT unnest(generate_series(date_trunc('month', lo) + INTERVAL 1 MONTH, date_trunc('month', hi) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS cutoff
  FROM (SELECT min(scored_at) AS lo, greatest(max(scored_at), (SELECT max(ingested_at) FROM admissions)) AS hi FROM risk_scores) b
),
seen AS (
  SELECT * FROM (
    SELECT k.cutoff, r.*, row_number() OVER (PARTITION BY k.cutoff, hadm_id, model_name ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM cutoffs k JOIN risk_scores r ON r.scored_at < k.cutoff
  ) v WHERE rn = 1
),
reported AS ({_view_sql(_VIEWS['reported'])}),
restated AS ({_view_sql(_VIEWS['restated'])})
SELECT m.model_name, CAST(m.cutoff AS DATE) AS cutoff, CAST(coalesce(a.n, 0) AS BIGINT) AS reported_n, a.gap AS reported_gap,
       CAST(coalesce(b.n, 0) AS BIGINT) AS restated_n, b.gap AS restated_gap
FROM (SELECT DISTINCT model_name, cutoff FROM seen) m
LEFT JOIN reported a USING (model_name, cutoff) LEFT JOIN restated b USING (model_name, cutoff)
"""
