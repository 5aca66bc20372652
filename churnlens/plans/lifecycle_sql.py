"""Reference SQL (DuckDB dialect) for label maturity, input checks, retraining triggers and campaigns."""

from churnlens.plans.features_sql import (CLEAN_ORDERS_CTE, CLEAN_USERS_CTE, MONTH_STARTS, MONTHLY_CTE, _level_form,
                                         snapshot_features_sql)
from churnlens.plans.monitoring_sql import NUMERIC, OUTCOMES_CTE, UTC_DAY, bundle_scores_cte

LABEL_MATURITY_SQL = f"""WITH snaps AS (SELECT unnest([{', '.join(f"DATE '{s}'" for s in MONTH_STARTS)}]) AS s),
grid AS (SELECT s, w FROM snaps, (SELECT unnest([0, 7, 30, 60, 120, 99999]) AS w)),
known AS (
  SELECT g.s, g.w, p.order_id, arg_max(struct_pack(u := p.user_id, d := p.order_date, a := p.amount), p.ingested_at) AS v
  FROM grid g JOIN purchases p ON p.ingested_at < timezone('UTC', (g.s + 31 + g.w)::TIMESTAMP) GROUP BY ALL),
labels AS (
  SELECT s, w, v.u AS user_id, NOT bool_or(v.d BETWEEN s AND s + 30) AS churned
  FROM known WHERE v.u IS NOT NULL AND v.d IS NOT NULL AND v.a IS NOT NULL
  GROUP BY ALL HAVING bool_or(v.d <= s)),
final AS (SELECT * FROM labels WHERE w = 99999),
f AS (SELECT s, count(*) AS customers, avg(churned::INT) AS rate FROM final GROUP BY s),
e AS (SELECT s, w, avg(churned::INT) AS rate FROM labels GROUP BY ALL),
c AS (SELECT g.s, g.w, count(*) FILTER (WHERE l.user_id IS NULL) AS missing,
             count(*) FILTER (WHERE l.churned <> x.churned) AS wrong
      FROM grid g JOIN final x USING (s) LEFT JOIN labels l ON l.s = g.s AND l.w = g.w AND l.user_id = x.user_id
      GROUP BY ALL)
SELECT g.s AS snapshot_date, g.w::INT AS wait_days, coalesce(f.customers, 0) AS customers,
       coalesce(c.missing, 0) AS missing_customers, coalesce(c.wrong, 0) AS wrong_labels, e.rate AS early_churn_rate,
       f.rate AS final_churn_rate
FROM grid g LEFT JOIN f USING (s) LEFT JOIN e USING (s, w) LEFT JOIN c USING (s, w) WHERE g.w < 99999"""

FEATURE_DRIFT_BY_SEGMENT_SQL = f"""WITH {MONTHLY_CTE},
long AS (UNPIVOT (SELECT m.snapshot_date, u.region, u.canal, {', '.join(f'm.{c}::DOUBLE AS {c}' for c in NUMERIC)}
                  FROM monthly m LEFT JOIN clean_users u USING (user_id)) ON {', '.join(NUMERIC)} INTO NAME feature VALUE x),
st AS (SELECT snapshot_date, region, canal, feature, count(*) AS n, avg(x) AS m,
              CASE WHEN stddev_samp(x) < 1e-9 THEN 0 ELSE stddev_samp(x) END AS sd
       FROM long GROUP BY ALL),
j AS (SELECT c.snapshot_date, c.region, c.canal, c.feature, coalesce(b.n, 0) AS baseline_customers,
             c.n AS current_customers, b.m AS baseline_mean, b.sd AS baseline_sd, c.m AS current_mean, c.sd AS current_sd,
             CASE WHEN b.sd <> 0 THEN round(abs(c.m - b.m) / b.sd, 6) END AS mean_shift,
             CASE WHEN b.sd <> 0 THEN round(c.sd / b.sd, 6) END AS sd_ratio
      FROM st c LEFT JOIN (SELECT * FROM st WHERE snapshot_date = DATE '2024-12-01') b
        ON b.feature = c.feature AND b.region IS NOT DISTINCT FROM c.region AND b.canal IS NOT DISTINCT FROM c.canal
      WHERE c.snapshot_date > DATE '2024-12-01'),
d AS (SELECT *, coalesce(mean_shift > 0.5, FALSE) OR coalesce(sd_ratio < 2e0 / 3 OR sd_ratio > 1.5, FALSE) AS drifted FROM j)
SELECT *, min(snapshot_date) FILTER (WHERE drifted) OVER (PARTITION BY region, canal, feature) AS first_drift FROM d"""

SERVING_SKEW_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {CLEAN_USERS_CTE},
req AS (SELECT *, row_number() OVER () AS id, {UTC_DAY.format(c='logged_at')} AS d
        FROM (SELECT DISTINCT * FROM prediction_log) WHERE user_id IS NOT NULL),
act AS (SELECT r.id, count(*)::DOUBLE AS freq_180, sum(o.amount) AS spend_total,
               (any_value(r.d) - max(o.order_date))::DOUBLE AS recency_days
        FROM req r JOIN clean_orders o ON o.user_id = r.user_id AND o.order_date <= r.d GROUP BY 1),
j AS (SELECT r.*, a.id IS NOT NULL AS known, a.freq_180 AS f, a.spend_total AS s, a.recency_days AS rd,
             CASE WHEN a.id IS NOT NULL THEN coalesce(greatest(r.d - u.signup_date, 0), 0)::DOUBLE END AS t
      FROM req r LEFT JOIN act a USING (id) LEFT JOIN clean_users u ON u.user_id = r.user_id),
l AS ({' UNION ALL '.join(f"SELECT d, model_version, known, '{c}' AS feature, {c}::DOUBLE AS x, {a} AS y FROM j"
                         for c, a in (('freq_180', 'f'), ('spend_total', 's'), ('recency_days', 'rd'), ('tenure_days', 't')))})
SELECT date_trunc('month', d)::DATE AS month, model_version, feature, count(*) AS requests,
       count(*) FILTER (WHERE NOT known) AS no_history, count(*) FILTER (WHERE abs(x - y) > 0.005) AS mismatches,
       avg(x) FILTER (WHERE known) AS logged_mean, avg(y) AS warehouse_mean, avg(abs(x - y)) AS mean_abs_diff
FROM l GROUP BY ALL"""

# Days a bundle may have been trained on, and ends of the months it served.
COMPARED_DAYS = ["2024-12-01", "2025-01-01", "2025-02-01", "2025-03-01", "2025-04-01",
                 "2025-01-31", "2025-02-28", "2025-03-31", "2025-04-30", "2025-05-31"]

RETRAIN_TRIGGERS_SQL = f"""WITH {OUTCOMES_CTE}, {CLEAN_USERS_CTE},
served AS (
  SELECT date_trunc('month', d)::DATE AS month, o.model_version, any_value(b.snapshot_date) AS t,
         last_day(any_value(d)) AS l,
         count(*) FILTER (WHERE riesgo = 'ALTO' AND churned_30d = 1) / nullif(count(*) FILTER (WHERE riesgo = 'ALTO'), 0) AS prec,
         count(*) FILTER (WHERE riesgo = 'ALTO' AND churned_30d = 1) / nullif(count(*) FILTER (WHERE churned_30d = 1), 0) AS rec
  FROM (SELECT *, {UTC_DAY.format(c='logged_at')} AS d FROM outcomes) o JOIN model_bundles b ON b.version = o.model_version
  GROUP BY 1, 2),
feats AS ({' UNION ALL '.join(snapshot_features_sql(d, label_orders=None) for d in COMPARED_DAYS)}),
long AS (UNPIVOT (SELECT snapshot_date, {', '.join(f'{c}::DOUBLE AS {c}' for c in NUMERIC)} FROM feats)
         ON {', '.join(NUMERIC)} INTO NAME feature VALUE x),
st AS (SELECT snapshot_date AS day, feature, avg(x) AS m, stddev_samp(x) AS sd FROM long GROUP BY ALL),
lv AS (SELECT f.snapshot_date AS day, unnest(['region', 'canal']) AS col, unnest([u.region, u.canal]) AS level
       FROM feats f JOIN clean_users u USING (user_id)),
mix AS (SELECT day, col, level, count(*) / sum(count(*)) OVER (PARTITION BY day, col) AS share
        FROM lv WHERE level IS NOT NULL GROUP BY day, col, level),
pairs AS (SELECT s.month, s.model_version, coalesce(a.col, b.col) AS col, coalesce(a.level, b.level) AS level,
                 coalesce(a.share, 0) AS was, coalesce(b.share, 0) AS now
          FROM served s JOIN (SELECT DISTINCT col, level FROM mix) k ON TRUE
          LEFT JOIN mix a ON a.day = s.t AND a.col = k.col AND a.level = k.level
          LEFT JOIN mix b ON b.day = s.l AND b.col = k.col AND b.level = k.level
          WHERE a.share IS NOT NULL OR b.share IS NOT NULL),
found AS (
  SELECT s.month, s.model_version, 'drift' AS kind, a.feature AS item
  FROM served s JOIN st a ON a.day = s.t JOIN st b ON b.day = s.l AND b.feature = a.feature
  WHERE a.sd <> 0 AND (abs(b.m - a.m) / a.sd > 0.5 OR b.sd / a.sd < 2e0 / 3 OR b.sd / a.sd > 1.5)
  UNION ALL SELECT month, model_version, 'drift', col FROM pairs GROUP BY month, model_version, col HAVING sum(abs(now - was)) / 2 > 0.1
  UNION ALL SELECT month, model_version, 'new', col || '=' || level FROM pairs WHERE was = 0 AND now > 0
  UNION ALL SELECT DISTINCT s.month, s.model_version, 'new', 'category=' || o.category
  FROM served s JOIN clean_orders o ON o.order_date <= s.l AND o.category IS NOT NULL
  WHERE o.category NOT IN (SELECT category FROM clean_orders p WHERE p.order_date <= s.t AND p.category IS NOT NULL)
  UNION ALL SELECT month, model_version, 'floor', 'precision_top10' FROM served WHERE prec < 0.9
  UNION ALL SELECT month, model_version, 'floor', 'recall_top10' FROM served WHERE rec < 0.1)
SELECT s.month, s.model_version,
       coalesce(list_sort(list(item) FILTER (WHERE kind = 'drift')), []::VARCHAR[]) AS drifted_inputs,
       coalesce(list_sort(list(item) FILTER (WHERE kind = 'new')), []::VARCHAR[]) AS new_levels,
       coalesce(list_sort(list(item) FILTER (WHERE kind = 'floor')), []::VARCHAR[]) AS below_floor,
       count(item) > 0 AS retrain
FROM served s LEFT JOIN found f ON f.month = s.month AND f.model_version = s.model_version GROUP BY 1, 2"""

CAMPAIGN_STARTS = ["2025-02-01", "2025-03-01", "2025-04-01", "2025-05-01"]

RETENTION_UPLIFT_SQL = f"""WITH {bundle_scores_cte(CAMPAIGN_STARTS)},
used AS (SELECT s AS snapshot_date, arg_max(version, created_at) AS version
         FROM (SELECT unnest([{', '.join(f"DATE '{s}'" for s in CAMPAIGN_STARTS)}]) AS s) g
         JOIN model_bundles b ON b.created_at < timezone('UTC', g.s::TIMESTAMP) GROUP BY 1),
called AS (SELECT snapshot_date AS s, user_id, proba, churn_30d FROM bscores JOIN used USING (snapshot_date, version)
           WHERE proba >= threshold),
con AS (SELECT DISTINCT user_id, {UTC_DAY.format(c='contacted_at')} AS d,
               {_level_form('channel', ['Tienda', 'Web', 'WhatsApp'])} AS channel FROM contacts),
hit AS (SELECT DISTINCT c.s, c.user_id, con.channel FROM called c JOIN con ON con.user_id = c.user_id
        AND con.d BETWEEN c.s AND c.s + 6),
grp AS (SELECT DISTINCT s, user_id, 'all' AS g FROM hit
        UNION ALL SELECT s, user_id, channel FROM hit WHERE channel IS NOT NULL
        UNION ALL SELECT s, user_id, 'none' FROM called c
        WHERE NOT EXISTS (SELECT 1 FROM hit h WHERE h.s = c.s AND h.user_id = c.user_id)),
r AS (SELECT s, g, count(*) AS customers, count(*) FILTER (WHERE churn_30d = 1) AS churners,
             count(*) FILTER (WHERE churn_30d = 1) / count(*) AS rate, avg(proba) AS expected
      FROM grp JOIN called USING (s, user_id) GROUP BY ALL)
SELECT r.s AS campaign, r.g AS contact_group, r.customers, r.churners, r.rate AS churn_rate, r.expected AS expected_rate,
       CASE WHEN r.g <> 'none' THEN n.rate - r.rate END AS uplift
FROM r LEFT JOIN r n ON n.s = r.s AND n.g = 'none'"""
