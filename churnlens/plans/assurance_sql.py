"""Reference SQL (DuckDB dialect) for repurchase times, service incidents and the comparison of bundles."""

from churnlens.plans.features_sql import CLEAN_ORDERS_CTE, CLEAN_USERS_CTE
from churnlens.plans.monitoring_sql import LINES_CTE, bundle_scores_cte

TIME_TO_REPURCHASE_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {CLEAN_USERS_CTE},
days AS (SELECT DISTINCT user_id, order_date AS d FROM clean_orders WHERE order_date <= DATE '2025-06-30'),
waits AS (
  SELECT u.canal, coalesce(x.next, DATE '2025-06-30') - x.d AS days, x.next IS NOT NULL AS returned
  FROM (SELECT *, lead(d) OVER (PARTITION BY user_id ORDER BY d) AS next FROM days) x LEFT JOIN clean_users u USING (user_id)),
ends AS (SELECT canal, days, count(*) AS returned FROM waits WHERE returned GROUP BY ALL),
risk AS (SELECT e.*, (SELECT count(*) FROM waits w WHERE w.canal IS NOT DISTINCT FROM e.canal AND w.days >= e.days) AS at_risk
         FROM ends e)
SELECT canal, days::INT AS days, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY canal ORDER BY days) AS not_back
FROM risk"""

SERVICE_INCIDENTS_SQL = f"""WITH {LINES_CTE},
failed AS (SELECT instance, ts FROM lines WHERE endpoint = '/health' AND status <> 200),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY instance ORDER BY ts) > INTERVAL 60 MINUTES, true) AS first
           FROM failed),
runs AS (SELECT *, count(*) FILTER (WHERE first) OVER (PARTITION BY instance ORDER BY ts) AS run FROM marked),
incidents AS (SELECT instance, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS failed_checks
              FROM runs GROUP BY instance, run)
SELECT i.*, (SELECT count(*) FROM lines l WHERE l.instance = i.instance AND l.endpoint IN ('/predict', '/predict_churn')
             AND l.status BETWEEN 500 AND 599 AND l.ts BETWEEN i.started_at AND i.ended_at) AS failed_predictions
FROM incidents i"""

BUNDLE_SIGNIFICANCE_SQL = f"""WITH {bundle_scores_cte(['2025-05-01'])},
placed AS (
  SELECT a.version, a.user_id, a.churn_30d,
         avg(CASE WHEN a.proba = b.proba THEN 0.5 WHEN (a.proba > b.proba) = (a.churn_30d = 1) THEN 1 ELSE 0 END) AS place
  FROM bscores a JOIN bscores b ON a.version = b.version AND a.churn_30d <> b.churn_30d GROUP BY ALL)
SELECT a.version AS version_a, b.version AS version_b, count(*) AS customers,
       avg(a.place) FILTER (WHERE a.churn_30d = 1) AS auc_a, avg(b.place) FILTER (WHERE a.churn_30d = 1) AS auc_b,
       round(avg(a.place - b.place) FILTER (WHERE a.churn_30d = 1), 9) AS auc_difference,
       sqrt(var_samp(a.place - b.place) FILTER (WHERE a.churn_30d = 1) / count(*) FILTER (WHERE a.churn_30d = 1)
            + var_samp(a.place - b.place) FILTER (WHERE a.churn_30d = 0) / count(*) FILTER (WHERE a.churn_30d = 0))
         AS standard_error
FROM placed a JOIN placed b ON a.user_id = b.user_id AND a.version < b.version GROUP BY ALL"""
