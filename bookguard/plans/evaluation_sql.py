"""SQL statements of the rule-score evaluation reports."""

from bookguard.plans.features_sql import BOOKING_FEATURES_SQL

SCORED = f"""
SELECT booking_ref, CAST(is_fraud AS INTEGER) AS label,
       least(1.0, (2 * CAST(failed_logins_24h AS DOUBLE) + 3 * CAST(agency_flag AS INTEGER)
                   + 3 * CAST(destination_flag AS INTEGER)) / 10.0) AS score
FROM ({BOOKING_FEATURES_SQL})
"""

THRESHOLD_PREDICTIONS_SQL = f"SELECT booking_ref, label, score, CAST(score > 0.45 AS INTEGER) AS prediction FROM ({SCORED})"

COUNTS = f"""
SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
FROM ({THRESHOLD_PREDICTIONS_SQL})
"""


def _div(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) = 0 THEN 0.0 ELSE CAST({a} AS DOUBLE) / ({b}) END)"


def _f1(p: str, r: str) -> str:
    return f"(CASE WHEN ({p}) + ({r}) = 0 THEN 0.0 ELSE 2 * ({p}) * ({r}) / (({p}) + ({r})) END)"


CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({COUNTS}),
m AS (SELECT tp, fp, fn, tn, tp + fp + fn + tn AS n,
             {_div('tn', 'tn + fn')} AS p0, {_div('tn', 'tn + fp')} AS r0,
             {_div('tp', 'tp + fp')} AS p1, {_div('tp', 'tp + fn')} AS r1 FROM c),
f AS (SELECT *, {_f1('p0', 'r0')} AS f0, {_f1('p1', 'r1')} AS f1v FROM m)
SELECT 'No Fraud' AS class, p0 AS precision, r0 AS recall, f0 AS f1, CAST(tn + fp AS BIGINT) AS support FROM f
UNION ALL SELECT 'Fraud', p1, r1, f1v, CAST(tp + fn AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, {_div('tp + tn', 'n')}, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1v) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', {_div('p0 * (tn + fp) + p1 * (tp + fn)', 'n')}, {_div('r0 * (tn + fp) + r1 * (tp + fn)', 'n')},
                 {_div('f0 * (tn + fp) + f1v * (tp + fn)', 'n')}, CAST(n AS BIGINT) FROM f
"""

PR_CURVE_SQL = f"""
WITH s AS ({SCORED}), t AS (SELECT DISTINCT score AS threshold FROM s),
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS p FROM s)
SELECT t.threshold,
       CAST((SELECT count(*) FROM s WHERE s.score >= t.threshold AND s.label = 1) AS BIGINT) AS tp,
       CAST((SELECT count(*) FROM s WHERE s.score >= t.threshold AND s.label = 0) AS BIGINT) AS fp,
       CAST((SELECT count(*) FROM s WHERE s.score >= t.threshold AND s.label = 1) AS DOUBLE)
         / (SELECT count(*) FROM s WHERE s.score >= t.threshold) AS precision,
       CASE WHEN (SELECT p FROM tot) = 0 THEN 0.0 ELSE
         CAST((SELECT count(*) FROM s WHERE s.score >= t.threshold AND s.label = 1) AS DOUBLE) / (SELECT p FROM tot) END AS recall
FROM t
"""

THRESHOLD_CANDIDATES_SQL = (
    f"SELECT threshold, precision, recall FROM ({PR_CURVE_SQL}) WHERE recall > 0.8 AND precision >= 0.01"
)

ROC_AUC_SQL = f"""
WITH s AS ({SCORED}),
pos AS (SELECT score FROM s WHERE label = 1), neg AS (SELECT score FROM s WHERE label = 0),
pc AS (SELECT count(*) AS p FROM pos), nc AS (SELECT count(*) AS n FROM neg)
SELECT CASE WHEN p = 0 OR n = 0 THEN NULL ELSE
         (SELECT sum(CASE WHEN pos.score > neg.score THEN 1.0 WHEN pos.score = neg.score THEN 0.5 ELSE 0.0 END)
          FROM pos, neg) / (CAST(p AS DOUBLE) * n) END AS auc,
       CAST(p AS BIGINT) AS positives, CAST(n AS BIGINT) AS negatives
FROM pc, nc
"""

AGREEMENT_METRICS_SQL = f"""
WITH c AS (SELECT CAST(tp AS DOUBLE) tp, CAST(fp AS DOUBLE) fp, CAST(fn AS DOUBLE) fn, CAST(tn AS DOUBLE) tn FROM ({COUNTS})),
m AS (SELECT *, tp + fp + fn + tn AS n FROM c),
k AS (SELECT *, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS po,
             CASE WHEN n = 0 THEN 0.0 ELSE ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n) END AS pe,
             sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) AS den FROM m)
SELECT CAST(tp AS BIGINT) tp, CAST(fp AS BIGINT) fp, CAST(fn AS BIGINT) fn, CAST(tn AS BIGINT) tn, po AS accuracy,
       CASE WHEN pe = 1 THEN 0.0 ELSE (po - pe) / (1 - pe) END AS kappa,
       CASE WHEN den = 0 THEN 0.0 ELSE (tp * tn - fp * fn) / den END AS mcc
FROM k
"""

THRESHOLD_SWEEP_SQL = f"""
WITH s AS ({SCORED}), t AS (SELECT k / 20.0 AS threshold FROM range(1, 20) r(k)),
c AS (SELECT t.threshold,
        count(*) FILTER (WHERE s.label = 1 AND s.score > t.threshold) AS tp,
        count(*) FILTER (WHERE s.label = 0 AND s.score > t.threshold) AS fp,
        count(*) FILTER (WHERE s.label = 1 AND s.score <= t.threshold) AS fn,
        count(*) FILTER (WHERE s.label = 0 AND s.score <= t.threshold) AS tn
      FROM t, s GROUP BY t.threshold),
m AS (SELECT *, {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall FROM c)
SELECT threshold, CAST(tp AS BIGINT) tp, CAST(fp AS BIGINT) fp, CAST(fn AS BIGINT) fn, CAST(tn AS BIGINT) tn,
       precision, recall, {_f1('precision', 'recall')} AS f1
FROM m
"""
