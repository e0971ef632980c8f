"""Reference SQL for the lead feed jobs, in DuckDB's dialect.

Each constant states what one job in ``showroom.plans.leads`` returns, over
views named after the feeds.
"""

# JavaScript white space as an RE2 class body.
_WS = r"\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"


def _missing(key: str) -> str:
    t = f"json_type(body, '$.{key}')"
    return (f"({t} IS NULL OR {t} = 'NULL' OR ({t} = 'VARCHAR' AND body->>'$.{key}' = '')"
            f" OR ({t} = 'BOOLEAN' AND body->>'$.{key}' = 'false')"
            f" OR ({t} IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(body->>'$.{key}' AS DOUBLE) = 0))")


def _any_missing(*keys: str) -> str:
    return "(" + " OR ".join(_missing(k) for k in keys) + ")"


_LEADS = f"""
WITH d AS (SELECT DISTINCT seq, received_at, endpoint, body AS raw FROM lead_submissions),
o AS (SELECT *, CASE WHEN json_valid(raw) THEN json_type(raw) END = 'OBJECT' AS is_object FROM d),
p AS (
  SELECT seq, received_at, CASE WHEN is_object THEN raw ELSE '{{}}' END AS body,
         CASE endpoint WHEN '/api/contact' THEN 'contact' WHEN '/api/test-drive' THEN 'test_drive'
                       WHEN '/api/requests' THEN 'typed_request' ELSE 'unknown' END AS kind,
         NOT coalesce(is_object, false) AS malformed
  FROM o
),
f AS (
  SELECT *,
         CASE WHEN NOT malformed THEN body->>'$.name' END AS name,
         CASE WHEN NOT malformed THEN body->>'$.phone' END AS phone,
         CASE WHEN NOT malformed THEN body->>'$.email' END AS email,
         CASE WHEN NOT malformed THEN body->>'$.type' END AS type
  FROM p
),
v AS (
  SELECT *,
         coalesce(regexp_full_match(email, '[^@{_WS}]+@[^@{_WS}]+\\.[^@{_WS}]+'), false) AS email_ok,
         coalesce(regexp_full_match(phone, '\\+?[0-9{_WS}\\-()]{{10,}}'), false) AS phone_ok
  FROM f
)
"""

VALIDATE_LEADS_SQL = _LEADS + f"""
SELECT seq, kind,
  CASE
    WHEN malformed THEN 'malformed'
    WHEN kind = 'unknown' THEN 'unknown_endpoint'
    WHEN kind = 'contact' AND {_any_missing('name', 'phone', 'email', 'message')} THEN 'missing_field'
    WHEN kind = 'test_drive' AND {_any_missing('name', 'phone', 'email', 'preferredDate', 'preferredTime')}
      THEN 'missing_field'
    WHEN kind = 'typed_request' AND {_any_missing('type', 'name', 'phone', 'email')} THEN 'missing_field'
    WHEN kind = 'typed_request'
         AND type NOT IN ('credit', 'leasing', 'partner', 'career', 'corporate', 'offer') THEN 'bad_type'
    WHEN kind = 'typed_request' AND NOT phone_ok THEN 'bad_phone'
    WHEN NOT email_ok THEN 'bad_email'
    WHEN NOT phone_ok THEN 'bad_phone'
    ELSE 'ok'
  END AS outcome
FROM v
"""

LEAD_OUTCOME_SUMMARY_SQL = f"""
SELECT kind, outcome, count(*) AS submissions FROM ({VALIDATE_LEADS_SQL}) x GROUP BY kind, outcome
"""

_TRIM = f"'^[{_WS}]+|[{_WS}]+$'"

NORMALIZE_TEST_DRIVE_LEADS_SQL = f"""
WITH r AS (SELECT DISTINCT seq, endpoint, body AS raw FROM lead_submissions
           WHERE endpoint = '/api/test-drive'),
d AS (SELECT seq, raw AS body FROM r
      WHERE coalesce(CASE WHEN json_valid(raw) THEN json_type(raw) END = 'OBJECT', false)),
t AS (
  SELECT seq,
         regexp_replace(body->>'$.name', {_TRIM}, '', 'g') AS name,
         regexp_replace(body->>'$.phone', {_TRIM}, '', 'g') AS phone,
         regexp_replace(body->>'$.email', {_TRIM}, '', 'g') AS email,
         regexp_replace(body->>'$.notes', {_TRIM}, '', 'g') AS notes,
         TRY_CAST(nullif(regexp_extract(body->>'$.carId', '^[{_WS}]*([+-]?[0-9]+)', 1), '') AS BIGINT)
           AS car_id,
         body->>'$.preferredDate' AS preferred_date,
         body->>'$.preferredTime' AS preferred_time
  FROM d
)
SELECT seq, name, phone, email, nullif(notes, '') AS notes, nullif(car_id, 0) AS car_id,
       preferred_date, preferred_time
FROM t
"""

ROUTE_ADMIN_REQUESTS_SQL = """
WITH d AS (SELECT DISTINCT seq, received_at, method, path, body FROM admin_requests),
m AS (
  SELECT *, regexp_extract(path, '^/api/(cars|customers|orders|test-drive|contact)(/([0-9]+)(/(status|payment|delivery|response))?)?$',
                           ['res', 'x', 'id', 'y', 'sub']) AS g,
         regexp_full_match(path, '/api/(cars|customers|orders|test-drive|contact)(/([0-9]+)(/(status|payment|delivery|response))?)?') AS matched
  FROM d
),
r AS (
  SELECT seq, received_at, body, matched,
         replace(g.res, '-', '_') AS res, g.id AS id_text, g.sub AS sub, method
  FROM m
),
a AS (
  SELECT *,
    CASE
      WHEN NOT matched THEN NULL
      WHEN method = 'POST' AND id_text = '' AND res IN ('cars', 'customers', 'orders') THEN 'create'
      WHEN method = 'PUT' AND id_text <> '' AND sub = '' AND res IN ('cars', 'customers') THEN 'update'
      WHEN method = 'PUT' AND id_text <> '' AND sub = 'status' AND res IN ('orders', 'test_drive', 'contact')
        THEN 'status'
      WHEN method = 'PUT' AND id_text <> '' AND sub IN ('payment', 'delivery') AND res = 'orders' THEN sub
      WHEN method = 'PUT' AND id_text <> '' AND sub = 'response' AND res = 'contact' THEN 'response'
      WHEN method = 'DELETE' AND id_text <> '' AND sub = '' THEN 'delete'
    END AS action
  FROM r
)
SELECT seq, received_at AT TIME ZONE 'UTC' AS received_at,
       CASE WHEN action IS NULL THEN 'unknown' ELSE res END AS resource,
       coalesce(action, 'unknown') AS action,
       CASE WHEN action IS NOT NULL AND action <> 'create' THEN TRY_CAST(id_text AS BIGINT) END AS target_id,
       body IS NULL OR coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false)
         AS body_ok
FROM a
"""
