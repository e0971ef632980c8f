"""Reference SQL for the data-quality jobs, in DuckDB's dialect.

Each constant states what one job in ``showroom.plans.quality`` returns, over
views named after the stored tables.
"""


def _rule(table: str, col: str, required: bool, limit: int | None, allowed: tuple[str, ...] = ()) -> str:
    parts = []
    if required:
        parts.append(f"SELECT '{table}' AS table_name, id, '{col}' AS column_name, 'not_null' AS rule "
                     f"FROM {table} WHERE {col} IS NULL")
    if limit is not None:
        parts.append(f"SELECT '{table}', id, '{col}', 'too_long' FROM {table} WHERE length({col}) > {limit}")
    if allowed:
        values = ", ".join(f"'{v}'" for v in allowed)
        parts.append(f"SELECT '{table}', id, '{col}', 'bad_value' FROM {table} "
                     f"WHERE {col} IS NOT NULL AND {col} NOT IN ({values})")
    return " UNION ALL ".join(parts)


_BOOKING = ("pending", "confirmed", "completed", "cancelled")
_MESSAGE = ("new", "in_progress", "resolved")
_ORDER = ("pending", "confirmed", "in_production", "ready", "delivered", "cancelled")
_PAYMENT = ("pending", "partial", "paid")
_ROLE = ("admin", "manager", "sales")

_RULES = [
    ("cars", "model", True, 100), ("cars", "year", True, None), ("cars", "engine", True, 100),
    ("cars", "transmission", True, 50), ("cars", "drive_type", True, 50),
    ("cars", "exterior_color", True, 50), ("cars", "interior_color", True, 50),
    ("cars", "wheel_size", True, None), ("cars", "price", True, None), ("cars", "image", False, 255),
    ("customers", "name", True, 100), ("customers", "phone", True, 20), ("customers", "email", True, 100),
    ("test_drive_requests", "preferred_date", True, None), ("test_drive_requests", "preferred_time", True, None),
    ("test_drive_requests", "status", True, 20, _BOOKING),
    ("contact_requests", "name", True, 100), ("contact_requests", "phone", True, 20),
    ("contact_requests", "email", True, 100), ("contact_requests", "message", True, None),
    ("contact_requests", "status", True, 20, _MESSAGE),
    ("car_orders", "customer_id", True, None), ("car_orders", "car_id", True, None),
    ("car_orders", "order_date", True, None), ("car_orders", "total_amount", True, None),
    ("car_orders", "status", True, 20, _ORDER), ("car_orders", "payment_status", True, 20, _PAYMENT),
    ("staff_accounts", "username", True, 50), ("staff_accounts", "email", True, 100),
    ("staff_accounts", "password_hash", True, 255), ("staff_accounts", "role", True, 20, _ROLE),
    ("activity_logs", "action", True, 100), ("activity_logs", "table_name", False, 50),
    ("activity_logs", "ip_address", False, 45),
]

CHECK_COLUMN_RULES_SQL = ("SELECT DISTINCT * FROM (" + " UNION ALL ".join(_rule(*r) for r in _RULES) + ") v")

_KEYS = [("cars", "id"), ("customers", "id"), ("customers", "email"), ("customers", "phone"),
         ("test_drive_requests", "id"), ("contact_requests", "id"), ("car_orders", "id"),
         ("staff_accounts", "id"), ("staff_accounts", "username"), ("staff_accounts", "email"),
         ("activity_logs", "id")]

CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1" for t, c in _KEYS)

_REFS = [("test_drive_requests", "customer_id", "customers"), ("contact_requests", "customer_id", "customers"),
         ("car_orders", "customer_id", "customers"), ("test_drive_requests", "car_id", "cars"),
         ("car_orders", "car_id", "cars"), ("activity_logs", "user_id", "staff_accounts")]

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS table_name, id, '{col}' AS column_name, {col} AS missing_id FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)"
    for c, col, p in _REFS)

AUDIT_DATA_QUALITY_SQL = f"""
SELECT table_name, rule, column_name, CAST(count(*) AS BIGINT) AS violations
FROM ({CHECK_COLUMN_RULES_SQL}) c GROUP BY ALL
UNION ALL
SELECT table_name, 'repeated_key', column_name, CAST(sum(occurrences) AS BIGINT)
FROM ({CHECK_UNIQUE_KEYS_SQL}) k GROUP BY ALL
UNION ALL
SELECT table_name, 'orphan', column_name, CAST(count(*) AS BIGINT)
FROM ({CHECK_FOREIGN_KEYS_SQL}) f GROUP BY ALL
"""

LOAD_SNAPSHOTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("cars", "customers", "test_drive_requests", "contact_requests", "car_orders",
              "staff_accounts", "activity_logs"))

CASCADE_CUSTOMER_DELETES_SQL = """
WITH gone AS (
  SELECT DISTINCT CAST(regexp_extract(path, '^/api/customers/([0-9]+)$', 1) AS BIGINT) AS id
  FROM admin_requests WHERE method = 'DELETE' AND regexp_full_match(path, '/api/customers/[0-9]+')
), found AS (SELECT id FROM customers WHERE id IN (SELECT id FROM gone))
SELECT 'customers' AS table_name, id, 'deleted' AS effect FROM found
UNION SELECT 'car_orders', id, 'deleted' FROM car_orders WHERE customer_id IN (SELECT id FROM found)
UNION SELECT 'test_drive_requests', id, 'nulled' FROM test_drive_requests WHERE customer_id IN (SELECT id FROM found)
UNION SELECT 'contact_requests', id, 'nulled' FROM contact_requests WHERE customer_id IN (SELECT id FROM found)
"""
