"""Reference SQL (DuckDB dialect) for the monitoring and quality jobs.

Views are the raw tables under their own names.  Dates of timestamps are UTC.
"""

from churnlens.plans.features_sql import (CLEAN_ORDERS_CTE, CLEAN_USERS_CTE, FEATURE_TABLE_CTE, clean_orders_cte,
                                         snapshot_features_sql)

UTC_DAY = "CAST(timezone('UTC', {c}) AS DATE)"

LINES_CTE = "lines AS (SELECT DISTINCT * FROM service_log)"
PRED_CTE = LINES_CTE + ", pred AS (SELECT * FROM lines WHERE endpoint IN ('/predict', '/predict_churn'))"

AVAILABILITY_SQL = f"""WITH {LINES_CTE}
SELECT {UTC_DAY.format(c='ts')} AS day, count(*) AS health_checks,
       count(*) FILTER (WHERE status = 200) AS ok_checks,
       count(*) FILTER (WHERE status = 200) / count(*) AS availability
FROM lines WHERE endpoint = '/health' GROUP BY 1"""

LATENCY_SUMMARY_SQL = f"""WITH {PRED_CTE}
SELECT {UTC_DAY.format(c='ts')} AS day, endpoint, count(*) AS requests,
       count(*) FILTER (WHERE latency_ms IS NULL) AS timed_out,
       avg(latency_ms) AS mean_latency_ms,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms,
       quantile_cont(latency_ms, 0.95) > 300 AS over_target
FROM pred GROUP BY 1, 2"""

ERROR_RATE_SQL = f"""WITH {PRED_CTE}
SELECT {UTC_DAY.format(c='ts')} AS day, endpoint, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499 AND status NOT IN (400, 422))
         AS unexpected_client_errors,
       (count(*) FILTER (WHERE status BETWEEN 500 AND 599)
        + count(*) FILTER (WHERE status BETWEEN 400 AND 499 AND status NOT IN (400, 422))) / count(*)
         AS error_rate
FROM pred GROUP BY 1, 2"""

SERVICE_HEALTH_REPORT_SQL = f"""WITH {PRED_CTE},
days AS (SELECT DISTINCT {UTC_DAY.format(c='ts')} AS day FROM lines),
av AS (SELECT {UTC_DAY.format(c='ts')} AS day,
              count(*) FILTER (WHERE status = 200) / count(*) AS availability
       FROM lines WHERE endpoint = '/health' GROUP BY 1),
pr AS (SELECT {UTC_DAY.format(c='ts')} AS day, count(*) AS requests,
              quantile_cont(latency_ms, 0.95) AS p95,
              (count(*) FILTER (WHERE status BETWEEN 500 AND 599)
               + count(*) FILTER (WHERE status BETWEEN 400 AND 499 AND status NOT IN (400, 422)))
               / count(*) AS error_rate
       FROM pred GROUP BY 1)
SELECT d.day, av.availability, coalesce(pr.requests, 0) AS requests, pr.p95 AS p95_latency_ms,
       pr.error_rate, pr.p95 <= 300 AS latency_target_met
FROM days d LEFT JOIN av USING (day) LEFT JOIN pr USING (day)"""

PREDICTION_LOG_DEDUP_SQL = "SELECT DISTINCT * FROM prediction_log"

OUTCOMES_CTE = CLEAN_ORDERS_CTE + f""",
plog AS (SELECT DISTINCT * FROM prediction_log),
preds AS (SELECT *, {UTC_DAY.format(c='logged_at')} AS d FROM plog
          WHERE user_id IS NOT NULL AND {UTC_DAY.format(c='logged_at')} + 30 <= DATE '2025-06-30'),
outcomes AS (
  SELECT p.logged_at, p.user_id, p.model_version, p.proba_churn, p.riesgo,
         CASE WHEN EXISTS (SELECT 1 FROM clean_orders o WHERE o.user_id = p.user_id
                           AND o.order_date BETWEEN p.d AND p.d + 30) THEN 0 ELSE 1 END AS churned_30d
  FROM preds p)"""

ATTACH_OUTCOMES_SQL = f"WITH {OUTCOMES_CTE} SELECT * FROM outcomes"


def ranking_sql(scored: str, keys: list[str], score: str, label: str) -> str:
    """Per group of ``keys``: ROC-AUC (mid-ranks) and average precision (step sum)."""
    g = ", ".join(keys)
    gsel = (g + ", ") if keys else ""
    part = f"PARTITION BY {g}" if keys else ""
    ties = f"PARTITION BY {gsel}{score}"  # rows sharing a score, for mid-ranks
    join_on = " AND ".join(f"a.{k} IS NOT DISTINCT FROM t.{k}" for k in keys) or "TRUE"
    return f"""
ranked AS (
  SELECT {gsel}{score} AS s, {label} AS y,
         rank() OVER ({part} ORDER BY {score}) + (count(*) OVER ({ties}) - 1) / 2.0 AS r
  FROM {scored}),
auc AS (
  SELECT {gsel}count(*) FILTER (WHERE y = 1) AS P, count(*) FILTER (WHERE y = 0) AS N,
         CASE WHEN count(*) FILTER (WHERE y = 1) > 0 AND count(*) FILTER (WHERE y = 0) > 0 THEN
           (sum(r) FILTER (WHERE y = 1) - count(*) FILTER (WHERE y = 1) * (count(*) FILTER (WHERE y = 1) + 1) / 2.0)
           / (count(*) FILTER (WHERE y = 1) * count(*) FILTER (WHERE y = 0)) END AS roc_auc
  FROM ranked {'GROUP BY ' + g if keys else ''}),
dist AS (
  SELECT {gsel}{score} AS t, count(*) FILTER (WHERE {label} = 1) AS pos, count(*) FILTER (WHERE {label} = 0) AS neg
  FROM {scored} GROUP BY {gsel}{score}),
cum AS (
  SELECT *, sum(pos) OVER ({part} ORDER BY t DESC) AS tp, sum(neg) OVER ({part} ORDER BY t DESC) AS fp FROM dist),
ap AS (
  SELECT {gsel}CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS average_precision
  FROM cum {'GROUP BY ' + g if keys else ''}),
metrics AS (
  SELECT {', '.join('a.' + k for k in keys) + ', ' if keys else ''}a.P, a.N, a.roc_auc, t.average_precision
  FROM auc a JOIN ap t ON {join_on})"""


PERFORMANCE_BY_PERIOD_SQL = f"""WITH {OUTCOMES_CTE},
o AS (SELECT date_trunc('month', {UTC_DAY.format(c='logged_at')})::DATE AS month, * FROM outcomes),
{ranking_sql('o', ['month', 'model_version'], 'proba_churn', 'churned_30d')},
c AS (SELECT month, model_version, count(*) AS predictions,
             count(*) FILTER (WHERE churned_30d = 1) AS positives,
             count(*) FILTER (WHERE riesgo = 'ALTO') AS flagged,
             count(*) FILTER (WHERE riesgo = 'ALTO' AND churned_30d = 1) AS hits
      FROM o GROUP BY 1, 2)
SELECT c.month, c.model_version, c.predictions, c.positives, c.flagged, m.roc_auc, m.average_precision,
       CASE WHEN c.flagged > 0 THEN c.hits / c.flagged END AS precision_top10,
       CASE WHEN c.positives > 0 THEN c.hits / c.positives END AS recall_top10
FROM c JOIN metrics m ON c.month = m.month AND c.model_version = m.model_version"""

SCORE_DISTRIBUTION_DRIFT_SQL = f"""WITH plog AS (SELECT DISTINCT * FROM prediction_log)
SELECT date_trunc('week', {UTC_DAY.format(c='logged_at')})::DATE AS week_start, model_version,
       count(*) AS predictions, avg(proba_churn) AS mean_proba,
       avg(CASE WHEN riesgo = 'ALTO' THEN 1.0 ELSE 0.0 END) AS alto_share
FROM plog GROUP BY 1, 2"""

CATEGORY_MIX_DRIFT_SQL = f"""WITH {CLEAN_ORDERS_CTE},
s AS (SELECT category,
             CASE WHEN order_date BETWEEN DATE '2024-06-01' AND DATE '2024-11-30' THEN 'b'
                  WHEN order_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' THEN 'c' END AS side
      FROM clean_orders WHERE category IS NOT NULL),
c AS (SELECT category, count(*) FILTER (WHERE side = 'b') AS baseline_orders,
             count(*) FILTER (WHERE side = 'c') AS current_orders
      FROM s WHERE side IS NOT NULL GROUP BY 1)
SELECT category, baseline_orders, current_orders,
       coalesce(baseline_orders / sum(baseline_orders) OVER (), 0) AS baseline_share,
       coalesce(current_orders / sum(current_orders) OVER (), 0) AS current_share,
       baseline_orders = 0 AND current_orders > 0 AS is_new
FROM c"""

FEATURE_TABLE_VALIDATION_SQL = f"""WITH {FEATURE_TABLE_CTE},
s AS (SELECT *, share_Accesorio + share_Cerveza + share_Destilado + share_Vino AS ssum FROM ft),
c AS (SELECT
  count(*) - count(DISTINCT user_id) AS duplicate_key,
  count(*) FILTER (WHERE recency_days < 0) AS negative_recency,
  count(*) FILTER (WHERE tenure_days < 0) AS negative_tenure,
  count(*) FILTER (WHERE least(share_Accesorio, share_Cerveza, share_Destilado, share_Vino) < 0
                      OR greatest(share_Accesorio, share_Cerveza, share_Destilado, share_Vino) > 1)
    AS share_out_of_range,
  count(*) FILTER (WHERE abs(ssum) > 1e-9 AND abs(ssum - 1) > 1e-9) AS share_sum,
  count(*) FILTER (WHERE tenure_days = 0 AND spend_total <> 0 AND signup_date IS NOT NULL) AS arpu_blowup,
  count(*) FILTER (WHERE signup_date IS NULL) AS unknown_signup,
  count(*) FILTER (WHERE recency_days = 0 AND churn_30d = 1) AS label_leak
  FROM s)
SELECT check_name, failed_rows, failed_rows = 0 AS passed
FROM c UNPIVOT (failed_rows FOR check_name IN (duplicate_key, negative_recency, negative_tenure,
     share_out_of_range, share_sum, arpu_blowup, unknown_signup, label_leak))"""

CHURN_RATE_BY_SEGMENT_SQL = f"""WITH {FEATURE_TABLE_CTE}
SELECT u.region, u.canal, count(*) AS customers, count(*) FILTER (WHERE ft.churn_30d = 1) AS churners,
       count(*) FILTER (WHERE ft.churn_30d = 1) / count(*) AS churn_rate
FROM ft LEFT JOIN clean_users u USING (user_id) GROUP BY 1, 2"""

ORDERS_QUALITY_REPORT_SQL = f"""WITH {CLEAN_ORDERS_CTE},
cu AS (SELECT DISTINCT user_id FROM users),
rowsm AS (SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS raw_rows,
                 count(*) - count(DISTINCT (user_id, order_id, order_date, amount, category, coupon_flag,
                                            ingested_at)) AS resent_rows
          FROM purchases GROUP BY 1),
ver AS (SELECT order_id, count(DISTINCT ingested_at) AS versions FROM purchases GROUP BY 1),
nm AS (SELECT n.*, date_trunc('month', n.order_date)::DATE AS order_month, v.versions,
              n.user_id IS NULL OR n.order_date IS NULL OR n.amount IS NULL AS quarantined
       FROM newest n JOIN ver v USING (order_id)),
om AS (SELECT order_month, count(*) AS orders,
              count(*) FILTER (WHERE versions >= 2) AS corrected_orders,
              count(*) FILTER (WHERE quarantined) AS quarantined_orders,
              count(*) FILTER (WHERE NOT quarantined AND user_id NOT IN (SELECT user_id FROM cu))
                AS orphan_orders,
              count(*) FILTER (WHERE NOT quarantined AND amount <= 0) AS nonpositive_orders,
              count(*) FILTER (WHERE NOT quarantined
                               AND ingested_at >= timezone('UTC', (order_date + 3)::TIMESTAMP)) AS late_orders
       FROM nm GROUP BY 1)
SELECT coalesce(r.order_month, o.order_month) AS order_month, coalesce(r.raw_rows, 0) AS raw_rows,
       coalesce(o.orders, 0) AS orders, coalesce(r.resent_rows, 0) AS resent_rows,
       coalesce(o.corrected_orders, 0) AS corrected_orders,
       coalesce(o.quarantined_orders, 0) AS quarantined_orders, coalesce(o.orphan_orders, 0) AS orphan_orders,
       coalesce(o.nonpositive_orders, 0) AS nonpositive_orders, coalesce(o.late_orders, 0) AS late_orders
FROM rowsm r FULL OUTER JOIN om o ON r.order_month IS NOT DISTINCT FROM o.order_month"""


def bundle_scores_cte(snapshots: list[str], versions: str = "TRUE", label: bool = True) -> str:
    """CTE ``bscores(version, snapshot_date, user_id, proba, threshold[, churn_30d])``.

    Features are put in long form (name, value) and joined to each bundle's
    (feature_cols, coefficients), so every bundle is scored with its own
    columns and levels; names a customer lacks contribute 0.
    """
    parts = []
    for s in snapshots:
        d = f"DATE '{s}'"
        lab = (f", CASE WHEN EXISTS (SELECT 1 FROM clean_orders r WHERE r.user_id = h.user_id AND r.order_date "
               f"BETWEEN {d} AND {d} + 30) THEN 0 ELSE 1 END AS churn_30d") if label else ""
        parts.append(f"""SELECT {d} AS snapshot_date, h.* {lab} FROM (
  SELECT user_id, count(*)::DOUBLE AS freq_180, sum(amount) AS spend_total, avg(amount) AS spend_avg,
         coalesce(avg(coupon_flag), 0)::DOUBLE AS coupon_rate, ({d} - max(order_date))::DOUBLE AS recency_days,
         coalesce(sum(amount) FILTER (WHERE category IS NOT NULL), 0) AS tot
  FROM clean_orders WHERE order_date <= {d} GROUP BY user_id) h""")
    hist = " UNION ALL ".join(parts)
    cat_parts = " UNION ALL ".join(
        f"SELECT DATE '{s}' AS snapshot_date, user_id, category, sum(amount) AS sp FROM clean_orders "
        f"WHERE order_date <= DATE '{s}' AND category IS NOT NULL GROUP BY 2, 3" for s in snapshots)
    lab_col = ", h.churn_30d" if label else ""
    return f"""{CLEAN_USERS_CTE},
{clean_orders_cte('clean_orders')},
hist AS ({hist}),
base AS (
  SELECT h.snapshot_date, h.user_id, h.tot{lab_col}, u.region, u.canal, h.freq_180, h.spend_total, h.spend_avg,
         h.coupon_rate, h.recency_days,
         CASE WHEN u.signup_date IS NULL THEN 0e0 ELSE greatest(h.snapshot_date - u.signup_date, 0)::DOUBLE END
           AS tenure_days,
         CASE WHEN u.signup_date IS NULL THEN 0e0
              ELSE h.spend_total / (greatest(h.snapshot_date - u.signup_date, 0) / 30e0 + 1e-9) END AS arpu
  FROM hist h LEFT JOIN clean_users u USING (user_id)),
longf AS (
  SELECT snapshot_date, user_id, name, value FROM (
    SELECT snapshot_date, user_id, freq_180, spend_total, spend_avg, coupon_rate, recency_days, tenure_days, arpu
    FROM base) UNPIVOT (value FOR name IN (freq_180, spend_total, spend_avg, coupon_rate, recency_days,
                                          tenure_days, arpu))
  UNION ALL
  SELECT c.snapshot_date, c.user_id, 'share_' || c.category, c.sp / CASE WHEN b.tot = 0 THEN 1 ELSE b.tot END
  FROM ({cat_parts}) c JOIN base b USING (snapshot_date, user_id)
  UNION ALL SELECT snapshot_date, user_id, 'region_' || region, 1e0 FROM base WHERE region IS NOT NULL
  UNION ALL SELECT snapshot_date, user_id, 'canal_' || canal, 1e0 FROM base WHERE canal IS NOT NULL),
coef AS (SELECT version, intercept, threshold_top10, unnest(feature_cols) AS name, unnest(coefficients) AS w
         FROM model_bundles WHERE {versions}),
vers AS (SELECT DISTINCT version, intercept, threshold_top10 FROM coef),
zsum AS (SELECT c.version, l.snapshot_date, l.user_id, sum(c.w * l.value) AS z
         FROM longf l JOIN coef c USING (name) GROUP BY 1, 2, 3),
bscores AS (
  SELECT v.version, b.snapshot_date, b.user_id{', b.churn_30d' if label else ''},
         1 / (1 + exp(-(v.intercept + coalesce(z.z, 0)))) AS proba, v.threshold_top10 AS threshold,
         b.recency_days, b.spend_total, b.region, b.canal
  FROM base b CROSS JOIN vers v
  LEFT JOIN zsum z ON z.version = v.version AND z.snapshot_date = b.snapshot_date AND z.user_id = b.user_id)"""


SCORE_CUSTOMER_BASE_SQL = f"""WITH {bundle_scores_cte(['2025-06-01'], "version = 'v3'", label=False)}
SELECT user_id, proba AS proba_churn, proba >= threshold AS is_top10_risk, version AS model_version FROM bscores"""

TOP_RISK_CUSTOMERS_SQL = f"""WITH {bundle_scores_cte(['2025-06-01'], "version = 'v3'", label=False)}
SELECT user_id, row_number() OVER (ORDER BY proba DESC, user_id) AS risk_rank, proba AS proba_churn, region, canal,
       recency_days::BIGINT AS recency_days, spend_total
FROM bscores WHERE proba >= threshold"""


def _quality_by(key: str) -> str:
    return f"""
{ranking_sql('bscores', [key], 'proba', 'churn_30d')},
t AS (SELECT {key}, count(*) AS customers, count(*) FILTER (WHERE proba >= threshold) AS flagged,
             count(*) FILTER (WHERE proba >= threshold AND churn_30d = 1) AS hits,
             count(*) FILTER (WHERE churn_30d = 1) AS pos
      FROM bscores GROUP BY 1)
SELECT t.{key}, t.customers, m.roc_auc, m.average_precision, t.flagged,
       CASE WHEN t.flagged > 0 THEN t.hits / t.flagged END AS precision_top10,
       CASE WHEN t.pos > 0 THEN t.hits / t.pos END AS recall_top10
FROM t JOIN metrics m USING ({key})"""


BUNDLE_COMPARISON_SQL = f"WITH {bundle_scores_cte(['2025-05-01'])},{_quality_by('version')}"

BACKTEST_MONTHS = ['2024-12-01', '2025-01-01', '2025-02-01', '2025-03-01', '2025-04-01', '2025-05-01']
BACKTEST_BUNDLE_SQL = f"WITH {bundle_scores_cte(BACKTEST_MONTHS, "version = 'v1'")},{_quality_by('snapshot_date')}"

LOAD_BUNDLE_SQL = """SELECT version, len(feature_cols)::INT AS n_features, threshold_top10, best_model_name,
       len(coefficients) = len(feature_cols) AS consistent,
       created_at = (SELECT max(created_at) FROM model_bundles) AS is_latest
FROM model_bundles"""


NUMERIC = ["freq_180", "spend_total", "spend_avg", "coupon_rate", "recency_days", "tenure_days", "arpu",
           "share_Accesorio", "share_Cerveza", "share_Destilado", "share_Vino"]


def _moments(src: str, features: list[str], by: str = "") -> str:
    sel = f"{by}, " if by else ""
    grp = f" GROUP BY {by}" if by else ""
    return " UNION ALL ".join(
        f"SELECT {sel}'{f}' AS feature, count(*) AS rows, avg({f}::DOUBLE) AS m, stddev_samp({f}::DOUBLE) AS sd "
        f"FROM {src}{grp}" for f in features)


def _drift_select(by: str = "") -> str:
    sel = f"c.{by}, " if by else ""
    return f"""SELECT {sel}c.feature, {'c.rows, ' if by else ''}b.m AS baseline_mean, b.sd AS baseline_sd,
       c.m AS current_mean, c.sd AS current_sd,
       CASE WHEN b.sd <> 0 THEN abs(c.m - b.m) / b.sd END AS mean_shift,
       CASE WHEN b.sd <> 0 THEN c.sd / b.sd END AS sd_ratio,
       coalesce(CASE WHEN b.sd <> 0 THEN abs(c.m - b.m) / b.sd END > 0.5, FALSE)
         OR coalesce(CASE WHEN b.sd <> 0 THEN c.sd / b.sd END < 2e0 / 3 OR CASE WHEN b.sd <> 0 THEN c.sd / b.sd END > 1.5,
                     FALSE) AS drifted
FROM cur c JOIN base b USING (feature)"""


DRIFT_CTE = FEATURE_TABLE_CTE + f""",
curf AS ({snapshot_features_sql('2025-05-01', label_orders=None)})"""

NUMERIC_DRIFT_SQL = f"""WITH {DRIFT_CTE},
base AS ({_moments('ft', NUMERIC)}),
cur AS ({_moments('curf', NUMERIC)})
{_drift_select()}"""

MIX_CTE = DRIFT_CTE + """,
bc AS (SELECT u.region, u.canal FROM ft LEFT JOIN clean_users u USING (user_id)),
cc AS (SELECT u.region, u.canal FROM curf LEFT JOIN clean_users u USING (user_id)),
bm AS (SELECT 'region' AS column_name, region AS level, count(*) / sum(count(*)) OVER () AS share
       FROM bc WHERE region IS NOT NULL GROUP BY 2
       UNION ALL SELECT 'canal', canal, count(*) / sum(count(*)) OVER () FROM bc WHERE canal IS NOT NULL GROUP BY 2),
cm AS (SELECT 'region' AS column_name, region AS level, count(*) / sum(count(*)) OVER () AS share
       FROM cc WHERE region IS NOT NULL GROUP BY 2
       UNION ALL SELECT 'canal', canal, count(*) / sum(count(*)) OVER () FROM cc WHERE canal IS NOT NULL GROUP BY 2),
mix AS (SELECT coalesce(b.column_name, c.column_name) AS column_name, coalesce(b.level, c.level) AS level,
               coalesce(b.share, 0) AS baseline_share, coalesce(c.share, 0) AS current_share,
               b.share IS NULL AND c.share IS NOT NULL AS is_new
        FROM bm b FULL OUTER JOIN cm c ON b.column_name = c.column_name AND b.level = c.level)"""

CATEGORICAL_DRIFT_SQL = f"WITH {MIX_CTE} SELECT * FROM mix"

DRIFT_REPORT_SQL = f"""WITH {MIX_CTE},
base AS ({_moments('ft', NUMERIC)}),
cur AS ({_moments('curf', NUMERIC)}),
num AS ({_drift_select()})
SELECT feature AS item, 'numeric' AS kind, mean_shift AS statistic, drifted, []::VARCHAR[] AS new_levels FROM num
UNION ALL
SELECT column_name, 'categorical', sum(abs(current_share - baseline_share)) / 2,
       sum(abs(current_share - baseline_share)) / 2 > 0.1 OR bool_or(is_new),
       coalesce(list_sort(list(level) FILTER (WHERE is_new)), []::VARCHAR[])
FROM mix GROUP BY column_name"""

LOGGED = ["freq_180", "spend_total", "recency_days", "tenure_days"]

LIVE_INPUT_DRIFT_SQL = f"""WITH {FEATURE_TABLE_CTE},
plog AS (SELECT DISTINCT *, date_trunc('month', {UTC_DAY.format(c='logged_at')})::DATE AS month FROM prediction_log),
base AS ({_moments('ft', LOGGED)}),
cur AS ({_moments('plog', LOGGED, 'month')})
{_drift_select('month')}"""

REPORT_CTE = f"""{OUTCOMES_CTE},
o AS (SELECT date_trunc('month', {UTC_DAY.format(c='logged_at')})::DATE AS month, * FROM outcomes),
{ranking_sql('o', ['month', 'model_version'], 'proba_churn', 'churned_30d')},
c AS (SELECT month, model_version, count(*) AS predictions,
             count(*) FILTER (WHERE churned_30d = 1) AS positives,
             count(*) FILTER (WHERE riesgo = 'ALTO' AND churned_30d = 1) AS hits
      FROM o GROUP BY 1, 2),
rep AS (
  SELECT c.month, c.model_version, c.predictions, m.average_precision,
         CASE WHEN c.positives > 0 THEN c.hits / c.positives END AS recall_top10,
         b.holdout_pr_auc, b.holdout_recall_top10,
         m.average_precision / b.holdout_pr_auc AS pr_auc_ratio,
         (CASE WHEN c.positives > 0 THEN c.hits / c.positives END) / b.holdout_recall_top10 AS recall_ratio,
         b.created_at
  FROM c JOIN metrics m ON c.month = m.month AND c.model_version = m.model_version
  LEFT JOIN model_bundles b ON b.version = c.model_version)"""

MODEL_PERFORMANCE_REPORT_SQL = f"""WITH {REPORT_CTE}
SELECT month, model_version, predictions, average_precision, recall_top10, holdout_pr_auc, holdout_recall_top10,
       pr_auc_ratio, recall_ratio FROM rep"""

RETRAIN_SIGNALS_SQL = f"""WITH {REPORT_CTE},
s AS (SELECT month, model_version,
             (last_day(month) - {UTC_DAY.format(c='created_at')})::INT AS age_days,
             coalesce(pr_auc_ratio < 0.9, FALSE) OR coalesce(recall_ratio < 0.9, FALSE) AS dropped
      FROM rep),
l AS (SELECT *, lag(month) OVER (PARTITION BY model_version ORDER BY month) AS pm,
             lag(dropped) OVER (PARTITION BY model_version ORDER BY month) AS pd FROM s)
SELECT month, model_version, age_days, age_days >= 90 AS stale,
       dropped AND coalesce(pm = month - INTERVAL 1 MONTH AND pd, FALSE) AS sustained_drop,
       age_days >= 90 OR (dropped AND coalesce(pm = month - INTERVAL 1 MONTH AND pd, FALSE)) AS retrain
FROM l"""


STREAM_SERVICE_METRICS_SQL = f"""WITH {LINES_CTE}
SELECT date_trunc('hour', timezone('UTC', ts)) AS window_start, endpoint, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors, avg(latency_ms) AS mean_latency_ms
FROM lines GROUP BY 1, 2"""


CALIBRATION_BY_BAND_SQL = f"""WITH {OUTCOMES_CTE},
b AS (SELECT model_version, least(floor(proba_churn * 10), 9)::INT AS band, proba_churn, churned_30d
      FROM outcomes WHERE proba_churn IS NOT NULL)
SELECT model_version, band, band / 10e0 AS band_low, count(*) AS predictions, avg(proba_churn) AS mean_proba,
       avg(churned_30d::DOUBLE) AS observed_rate, avg(churned_30d::DOUBLE) - avg(proba_churn) AS gap
FROM b GROUP BY 1, 2"""
