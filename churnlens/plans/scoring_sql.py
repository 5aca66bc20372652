"""Reference SQL (DuckDB dialect) for the request scoring jobs.

DuckDB's JSON reader accepts NaN and Infinity tokens, which strict JSON (and
the jobs) refuse; the SQL therefore treats a non-finite number anywhere it
looks as a malformed body.
"""

# The bundle's model inputs, in order, and the typed record's numeric fields.
FEATURES = ["freq_180", "spend_total", "spend_avg", "coupon_rate", "recency_days", "tenure_days", "arpu",
            "share_Accesorio", "share_Cerveza", "share_Destilado", "share_Vino", "region_Norte", "region_Sur",
            "canal_Web", "canal_WhatsApp"]
RECORD_NUMERIC = FEATURES[:11]
COUNT_FIELDS = ["freq_180", "recency_days", "tenure_days"]


def _finite(text: str) -> str:
    return f"coalesce(isfinite(TRY_CAST({text} AS DOUBLE)), FALSE)"


# JSON path of the key held in column k.
_KEY_PATH = """'$."' || k || '"'"""


def _path(key: str) -> str:
    return f"'$.\"{key}\"'"


_aligned = ",\n         ".join(
    f"coalesce(max(TRY_CAST(t AS DOUBLE)) FILTER (WHERE k = '{f}'), 0e0) AS {f}" for f in FEATURES)
_sum = FEATURES[0]
for _f in FEATURES[1:]:
    _sum = f"({_sum} + {_f})"

SPARSE_CTE = f"""
r AS (SELECT DISTINCT * FROM feature_requests),
p AS (SELECT request_id, received_at, user_id, TRY_CAST(body AS JSON) AS j FROM r),
f AS (SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN json_extract(j, '$.features') END AS fj FROM p),
fo AS (SELECT * FROM f WHERE json_type(fj) = 'OBJECT'),
kv AS (SELECT request_id, k, json_extract_string(fj, '$."' || k || '"') AS t
       FROM (SELECT request_id, fj, unnest(json_keys(fj)) AS k FROM fo)),
agg AS (
  SELECT request_id, count(*) AS n_keys, bool_and({_finite('t')}) AS all_finite,
         count(*) FILTER (WHERE k NOT IN ({', '.join(repr(x) for x in FEATURES)}))::INT AS unknown_keys,
         {_aligned}
  FROM kv GROUP BY request_id),
parsed AS (
  SELECT f.request_id, f.received_at, f.user_id, a.* EXCLUDE (request_id),
         CASE WHEN json_type(f.fj) IS DISTINCT FROM 'OBJECT' OR NOT coalesce(a.all_finite, TRUE) THEN 'malformed'
              WHEN coalesce(a.n_keys, 0) = 0 THEN 'empty'
              WHEN a_sum = 0 THEN 'zero_sum' END AS reason
  FROM f LEFT JOIN (SELECT *, {_sum} AS a_sum FROM agg) a USING (request_id))"""

ALIGN_FEATURE_MAPS_SQL = f"""WITH {SPARSE_CTE}
SELECT request_id, user_id, {', '.join(f'coalesce({x}, 0e0) AS {x}' for x in FEATURES)}, unknown_keys
FROM parsed WHERE reason IS NULL OR reason = 'zero_sum'"""

FEATURE_REQUEST_REJECTS_SQL = f"""WITH {SPARSE_CTE}
SELECT request_id, received_at, reason FROM parsed WHERE reason IS NOT NULL"""

SCORE_FEATURE_MAPS_SQL = f"""WITH {SPARSE_CTE},
b AS (SELECT * FROM model_bundles WHERE version = 'v1'),
w AS (SELECT unnest(feature_cols) AS name, unnest(coefficients) AS coef FROM b),
longv AS (SELECT request_id, name, value FROM (SELECT request_id, {', '.join(FEATURES)} FROM parsed
          WHERE reason IS NULL) UNPIVOT (value FOR name IN ({', '.join(FEATURES)}))),
z AS (SELECT l.request_id, sum(w.coef * l.value) AS s FROM longv l JOIN w USING (name) GROUP BY 1)
SELECT p.request_id, p.user_id, 1 / (1 + exp(-(b.intercept + z.s))) AS proba_churn,
       1 / (1 + exp(-(b.intercept + z.s))) >= b.threshold_top10 AS is_top10_risk,
       b.threshold_top10, b.best_model_name, b.version AS model_version, b.feature_cols AS input_used_features
FROM parsed p JOIN z USING (request_id) CROSS JOIN b WHERE p.reason IS NULL"""

_fields = RECORD_NUMERIC + ["region", "canal"]
_missing = " OR ".join(f"coalesce(json_type(j, {_path(x)}), 'NULL') = 'NULL'" for x in _fields)
_invalid = " OR ".join(
    [f"NOT ({_finite(f'json_extract_string(j, {_path(x)})')}"
     + (f" AND TRY_CAST(json_extract_string(j, {_path(x)}) AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, "
        f"{_path(x)}) AS DOUBLE))" if x in COUNT_FIELDS else "") + ")" for x in RECORD_NUMERIC]
    + [f"json_type(j, {_path(x)}) <> 'VARCHAR'" for x in ("region", "canal")])

TYPED_CTE = f"""
r AS (SELECT DISTINCT * FROM record_requests),
p AS (SELECT request_id, received_at, user_id, TRY_CAST(body AS JSON) AS j FROM r),
nonfinite AS (
  SELECT request_id, bool_or(json_type(j, {_KEY_PATH}) = 'DOUBLE' AND NOT {_finite(f"json_extract_string(j, {_KEY_PATH})")}) AS bad
  FROM (SELECT request_id, j, unnest(json_keys(j)) AS k FROM p WHERE json_type(j) = 'OBJECT') GROUP BY 1),
v AS (
  SELECT p.*, CASE WHEN json_type(p.j) IS DISTINCT FROM 'OBJECT' OR coalesce(n.bad, FALSE) THEN 'malformed'
                   WHEN {_missing} THEN 'missing_field'
                   WHEN {_invalid} THEN 'invalid_value' END AS reason
  FROM p LEFT JOIN nonfinite n USING (request_id)),
ok AS (
  SELECT request_id, user_id, json_extract_string(j, '$.region') AS region, json_extract_string(j, '$.canal') AS canal,
         {', '.join(f"TRY_CAST(json_extract_string(j, {_path(x)}) AS DOUBLE) AS {x}" for x in RECORD_NUMERIC)}
  FROM v WHERE reason IS NULL),
enc AS (
  SELECT *, (lower(trim(region)) = 'norte')::INT AS region_Norte, (lower(trim(region)) = 'sur')::INT AS region_Sur,
         (lower(trim(canal)) = 'web')::INT AS canal_Web, (lower(trim(canal)) = 'whatsapp')::INT AS canal_WhatsApp
  FROM ok)"""

VALIDATE_RECORDS_SQL = f"""WITH {TYPED_CTE}
SELECT request_id, received_at, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason FROM v"""

ENCODE_REGION_CANAL_SQL = f"""WITH {TYPED_CTE}
SELECT request_id, region, canal, region_Norte, region_Sur, canal_Web, canal_WhatsApp FROM enc"""

ASSEMBLE_FEATURE_VECTORS_SQL = f"""WITH {TYPED_CTE}
SELECT request_id, [{', '.join(f'{x}::DOUBLE' for x in FEATURES)}] AS features FROM enc"""

SCORE_RECORDS_SQL = f"""WITH {TYPED_CTE},
b AS (SELECT * FROM model_bundles WHERE version = 'v2'),
w AS (SELECT unnest(feature_cols) AS name, unnest(coefficients) AS coef FROM b),
longv AS (SELECT request_id, name, value FROM (SELECT request_id, {', '.join(f'{x}::DOUBLE AS {x}' for x in FEATURES)}
          FROM enc) UNPIVOT (value FOR name IN ({', '.join(FEATURES)}))),
z AS (SELECT l.request_id, sum(w.coef * l.value) AS s FROM longv l JOIN w USING (name) GROUP BY 1)
SELECT e.request_id, e.user_id, 1 / (1 + exp(-(b.intercept + z.s))) AS proba_churn,
       CASE WHEN 1 / (1 + exp(-(b.intercept + z.s))) >= b.threshold_top10 THEN 'ALTO' ELSE 'BAJO' END AS riesgo,
       b.threshold_top10, b.version AS model_version
FROM enc e JOIN z USING (request_id) CROSS JOIN b"""
