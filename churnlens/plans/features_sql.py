"""Reference SQL (DuckDB dialect) for the ingestion and feature jobs.

Each constant states, over the raw tables registered as views under their own
names, what the job of the same name returns.  The tests run both and compare.
"""

# Level form: trim; a known spelling wins ignoring case; else each word's
# first letter upper-case and the rest lower-case; empty becomes NULL.
def _level_form(col: str, levels: list[str]) -> str:
    known = " ".join(f"WHEN lower(trim({col})) = '{lv.lower()}' THEN '{lv}'" for lv in levels)
    initcap = (f"array_to_string(list_transform(string_split(lower(trim({col})), ' '), "
               f"lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')")
    return f"(CASE WHEN {col} IS NULL OR trim({col}) = '' THEN NULL {known} ELSE {initcap} END)"


CLEAN_USERS_CTE = f"""
clean_users AS (
  SELECT DISTINCT user_id, signup_date,
         {_level_form('region', ['Norte', 'Centro', 'Sur'])} AS region,
         {_level_form('canal', ['Tienda', 'Web', 'WhatsApp'])} AS canal
  FROM users)"""

NEWEST_CTE = """
newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
    FROM purchases) WHERE rn = 1)"""

CLEAN_ORDERS_CTE = NEWEST_CTE + f""",
clean_orders AS (
  SELECT user_id, order_id, order_date, amount,
         {_level_form('category', ['Vino', 'Cerveza', 'Destilado', 'Accesorio'])} AS category,
         coupon_flag, ingested_at
  FROM newest
  WHERE user_id IS NOT NULL AND order_date IS NOT NULL AND amount IS NOT NULL)"""

INGEST_USERS_SQL = f"WITH {CLEAN_USERS_CTE} SELECT * FROM clean_users"

INGEST_ORDERS_SQL = f"WITH {CLEAN_ORDERS_CTE} SELECT * FROM clean_orders"

CUSTOMER_AGGREGATES_CTE = CLEAN_ORDERS_CTE + """,
aggs AS (
  SELECT user_id, max(order_date) AS last_date, count(*) AS freq_180,
         sum(amount) AS spend_total, avg(amount) AS spend_avg,
         avg(coupon_flag) AS coupon_rate,
         CAST(DATE '2024-12-01' - max(order_date) AS BIGINT) AS recency_days
  FROM clean_orders WHERE order_date <= DATE '2024-12-01' GROUP BY user_id)"""

CUSTOMER_AGGREGATES_SQL = f"WITH {CUSTOMER_AGGREGATES_CTE} SELECT * FROM aggs"

REBUYERS_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT DISTINCT user_id FROM clean_orders
WHERE order_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'"""


def _labels(start: str) -> str:
    return f"""WITH {CLEAN_ORDERS_CTE}
SELECT h.user_id, CASE WHEN r.user_id IS NULL THEN 1 ELSE 0 END AS churn_30d
FROM (SELECT DISTINCT user_id FROM clean_orders WHERE order_date <= DATE '2024-12-01') h
LEFT JOIN (SELECT DISTINCT user_id FROM clean_orders
           WHERE order_date BETWEEN DATE '{start}' AND DATE '2024-12-31') r USING (user_id)"""


CHURN_LABELS_SQL = _labels("2024-12-01")
CHURN_LABELS_EXCLUSIVE_SQL = _labels("2024-12-02")

CATEGORY_SPEND_CTE = CLEAN_ORDERS_CTE + """,
spend AS (
  SELECT user_id,
         sum(CASE WHEN category = 'Accesorio' THEN amount ELSE 0 END) AS spend_Accesorio,
         sum(CASE WHEN category = 'Cerveza' THEN amount ELSE 0 END) AS spend_Cerveza,
         sum(CASE WHEN category = 'Destilado' THEN amount ELSE 0 END) AS spend_Destilado,
         sum(CASE WHEN category = 'Vino' THEN amount ELSE 0 END) AS spend_Vino
  FROM clean_orders WHERE order_date <= DATE '2024-12-01' GROUP BY user_id)"""

CATEGORY_SPEND_SQL = f"WITH {CATEGORY_SPEND_CTE} SELECT * FROM spend"

CATEGORY_SHARES_SQL = f"""WITH {CATEGORY_SPEND_CTE},
tot AS (SELECT *, spend_Accesorio + spend_Cerveza + spend_Destilado + spend_Vino AS t FROM spend)
SELECT user_id,
       spend_Accesorio / CASE WHEN t = 0 THEN 1 ELSE t END AS share_Accesorio,
       spend_Cerveza / CASE WHEN t = 0 THEN 1 ELSE t END AS share_Cerveza,
       spend_Destilado / CASE WHEN t = 0 THEN 1 ELSE t END AS share_Destilado,
       spend_Vino / CASE WHEN t = 0 THEN 1 ELSE t END AS share_Vino
FROM tot"""

TENURE_ARPU_SQL = f"""WITH {CUSTOMER_AGGREGATES_CTE}, {CLEAN_USERS_CTE},
t AS (SELECT a.user_id, a.spend_total, DATE '2024-12-01' - u.signup_date AS d
      FROM aggs a LEFT JOIN clean_users u USING (user_id))
SELECT user_id,
       CAST(CASE WHEN d IS NULL THEN 0 WHEN d < 0 THEN 0 ELSE d END AS BIGINT) AS tenure_days,
       CASE WHEN d IS NULL THEN 0e0
            ELSE spend_total / (CASE WHEN d < 0 THEN 0 ELSE d END / 30e0 + 1e-9) END AS arpu
FROM t"""

LEARN_DUMMY_LEVELS_SQL = f"""WITH {CUSTOMER_AGGREGATES_CTE}, {CLEAN_USERS_CTE},
c AS (SELECT u.region, u.canal FROM aggs a JOIN clean_users u USING (user_id)),
lv AS (SELECT DISTINCT 'region' AS column_name, region AS level FROM c WHERE region IS NOT NULL
       UNION ALL
       SELECT DISTINCT 'canal', canal FROM c WHERE canal IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY level COLLATE "C") AS rn FROM lv)
SELECT column_name, level, rn > 1 AS kept,
       CASE WHEN rn > 1 THEN column_name || '_' || level END AS feature_name
FROM r"""

FEATURE_TABLE_CTE = f"""{CATEGORY_SPEND_CTE.replace('spend AS (', 'spend AS (', 1)}, {CLEAN_USERS_CTE},
aggs AS (
  SELECT user_id, max(order_date) AS last_date, count(*) AS freq_180,
         sum(amount) AS spend_total, avg(amount) AS spend_avg,
         coalesce(avg(coupon_flag), 0) AS coupon_rate,
         CAST(DATE '2024-12-01' - max(order_date) AS BIGINT) AS recency_days
  FROM clean_orders WHERE order_date <= DATE '2024-12-01' GROUP BY user_id),
reb AS (SELECT DISTINCT user_id FROM clean_orders
        WHERE order_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'),
ft AS (
  SELECT a.user_id, u.signup_date, a.last_date,
         CASE WHEN r.user_id IS NULL THEN 1 ELSE 0 END AS churn_30d,
         a.freq_180, a.spend_total, a.spend_avg, a.coupon_rate, a.recency_days,
         CAST(CASE WHEN u.signup_date IS NULL THEN 0
                   ELSE greatest(DATE '2024-12-01' - u.signup_date, 0) END AS BIGINT) AS tenure_days,
         CASE WHEN u.signup_date IS NULL THEN 0e0
              ELSE a.spend_total / (greatest(DATE '2024-12-01' - u.signup_date, 0) / 30e0 + 1e-9)
         END AS arpu,
         s.spend_Accesorio / t.d AS share_Accesorio, s.spend_Cerveza / t.d AS share_Cerveza,
         s.spend_Destilado / t.d AS share_Destilado, s.spend_Vino / t.d AS share_Vino,
         CASE WHEN u.region = 'Norte' THEN 1 ELSE 0 END AS region_Norte,
         CASE WHEN u.region = 'Sur' THEN 1 ELSE 0 END AS region_Sur,
         CASE WHEN u.canal = 'Web' THEN 1 ELSE 0 END AS canal_Web,
         CASE WHEN u.canal = 'WhatsApp' THEN 1 ELSE 0 END AS canal_WhatsApp
  FROM aggs a
  JOIN spend s USING (user_id)
  CROSS JOIN LATERAL (SELECT CASE WHEN s.spend_Accesorio + s.spend_Cerveza + s.spend_Destilado
                                       + s.spend_Vino = 0 THEN 1
                                  ELSE s.spend_Accesorio + s.spend_Cerveza + s.spend_Destilado
                                       + s.spend_Vino END AS d) t
  LEFT JOIN clean_users u USING (user_id)
  LEFT JOIN reb r USING (user_id))"""

BUILD_FEATURE_TABLE_SQL = f"WITH {FEATURE_TABLE_CTE} SELECT * FROM ft"


def clean_orders_cte(name: str, where: str = "TRUE") -> str:
    """Clean purchases (newest version per order among rows passing ``where``)."""
    return f"""
{name}_newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
    FROM purchases WHERE {where}) WHERE rn = 1),
{name} AS (
  SELECT user_id, order_id, order_date, amount,
         {_level_form('category', ['Vino', 'Cerveza', 'Destilado', 'Accesorio'])} AS category,
         coupon_flag, ingested_at
  FROM {name}_newest
  WHERE user_id IS NOT NULL AND order_date IS NOT NULL AND amount IS NOT NULL)"""


def snapshot_features_sql(snapshot: str, orders: str = "clean_orders", label_orders: str | None = "clean_orders",
                          cats=("Accesorio", "Cerveza", "Destilado", "Vino"), regions=("Norte", "Sur"),
                          canals=("Web", "WhatsApp"), days: int = 30) -> str:
    """SELECT of the feature rows at one snapshot (needs clean_users and the order CTEs).

    Shares divide by the spend over all non-null categories of the history.
    """
    s = f"DATE '{snapshot}'"
    spend = ",\n         ".join(
        f"sum(CASE WHEN category = '{c}' THEN amount ELSE 0 END) AS sp_{i}" for i, c in enumerate(cats))
    shares = ", ".join(f"a.sp_{i} / CASE WHEN a.tot = 0 THEN 1 ELSE a.tot END AS share_{c}" for i, c in enumerate(cats))
    dummies = ", ".join([f"CASE WHEN u.region = '{r}' THEN 1 ELSE 0 END AS region_{r}" for r in regions] +
                        [f"CASE WHEN u.canal = '{c}' THEN 1 ELSE 0 END AS canal_{c}" for c in canals])
    label = ""
    label_join = ""
    if label_orders:
        label = "CASE WHEN r.user_id IS NULL THEN 1 ELSE 0 END AS churn_30d,"
        label_join = (f"LEFT JOIN (SELECT DISTINCT user_id FROM {label_orders} WHERE order_date BETWEEN {s} "
                      f"AND {s} + {days}) r USING (user_id)")
    return f"""SELECT {s} AS snapshot_date, a.user_id, u.signup_date, a.last_date, {label}
       a.freq_180, a.spend_total, a.spend_avg, a.coupon_rate,
       CAST({s} - a.last_date AS BIGINT) AS recency_days,
       CAST(CASE WHEN u.signup_date IS NULL THEN 0 ELSE greatest({s} - u.signup_date, 0) END AS BIGINT)
         AS tenure_days,
       CASE WHEN u.signup_date IS NULL THEN 0e0
            ELSE a.spend_total / (greatest({s} - u.signup_date, 0) / 30e0 + 1e-9) END AS arpu,
       {shares}, {dummies}
FROM (SELECT user_id, max(order_date) AS last_date, count(*) AS freq_180, sum(amount) AS spend_total,
             avg(amount) AS spend_avg, coalesce(avg(coupon_flag), 0) AS coupon_rate,
             coalesce(sum(amount) FILTER (WHERE category IS NOT NULL), 0) AS tot,
             {spend}
      FROM {orders} WHERE order_date <= {s} GROUP BY user_id) a
LEFT JOIN clean_users u USING (user_id)
{label_join}"""


MONTH_STARTS = [f"{y}-{m:02d}-01" for y, m in [(2024, i) for i in range(1, 13)] + [(2025, i) for i in range(1, 6)]]

FT_COLUMNS = ("user_id, signup_date, last_date, churn_30d, freq_180, spend_total, spend_avg, coupon_rate, "
              "recency_days, tenure_days, arpu, share_Accesorio, share_Cerveza, share_Destilado, share_Vino, "
              "region_Norte, region_Sur, canal_Web, canal_WhatsApp")

POINT_IN_TIME_FEATURES_SQL = f"""WITH {CLEAN_USERS_CTE},
{clean_orders_cte('known_then', "ingested_at < TIMESTAMPTZ '2024-12-02 00:00:00+00'")},
{clean_orders_cte('known_later', "ingested_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'")},
f AS ({snapshot_features_sql('2024-12-01', 'known_then', 'known_later')})
SELECT {FT_COLUMNS} FROM f"""

MONTHLY_CTE = f"""{CLEAN_USERS_CTE},
{clean_orders_cte('clean_orders')},
monthly AS ({' UNION ALL '.join(snapshot_features_sql(s) for s in MONTH_STARTS)})"""

MONTHLY_FEATURE_SNAPSHOTS_SQL = f"WITH {MONTHLY_CTE} SELECT snapshot_date, {FT_COLUMNS} FROM monthly"

CHURN_RATE_BY_MONTH_SQL = f"""WITH {MONTHLY_CTE}
SELECT snapshot_date, count(*) AS customers, count(*) FILTER (WHERE churn_30d = 1) AS churners,
       count(*) FILTER (WHERE churn_30d = 1) / count(*) AS churn_rate, avg(recency_days) AS mean_recency_days,
       bool_or(user_id = 1) AS walkin_included
FROM monthly GROUP BY 1"""

MODEL_FEATURES = ["freq_180", "spend_total", "spend_avg", "coupon_rate", "recency_days", "tenure_days", "arpu",
                  "share_Accesorio", "share_Cerveza", "share_Destilado", "share_Vino", "region_Norte", "region_Sur",
                  "canal_Web", "canal_WhatsApp"]

FEATURE_SCALES_SQL = f"""WITH {FEATURE_TABLE_CTE},
s AS ({' UNION ALL '.join(f"SELECT '{c}' AS feature, stddev_pop({c}::DOUBLE) AS std_pop FROM ft" for c in MODEL_FEATURES)})
SELECT feature, std_pop, CASE WHEN std_pop = 0 THEN 1e0 ELSE std_pop END AS scale FROM s"""
