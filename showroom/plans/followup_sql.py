"""Reference SQL for the follow-up jobs."""

LIST_PAGE_INFO_SQL = """
WITH totals AS (
  SELECT 'customers' AS list, count(*) AS total FROM customers
  WHERE name LIKE '%mail.test%' OR phone LIKE '%mail.test%' OR email LIKE '%mail.test%'
  UNION ALL SELECT 'orders', count(*) FROM car_orders WHERE status = 'confirmed' AND payment_status = 'partial'
  UNION ALL SELECT 'test_drives', count(*) FROM test_drive_requests WHERE status = 'pending'
  UNION ALL SELECT 'contacts', count(*) FROM contact_requests WHERE status = 'new')
SELECT list, total, 50 AS "limit", 0 AS "offset", CAST(ceil(total / 50.0) AS bigint) AS pages FROM totals
"""

TEST_DRIVE_CONVERSION_SQL = """
WITH drives AS (
  SELECT t.id, c.model, (SELECT min(o.order_date) FROM car_orders o JOIN cars oc ON oc.id = o.car_id
    WHERE o.customer_id = t.customer_id AND oc.model = c.model AND o.order_date >= t.preferred_date) - t.preferred_date AS days
  FROM test_drive_requests t JOIN cars c ON c.id = t.car_id WHERE t.status = 'completed' AND t.customer_id IS NOT NULL)
SELECT model, count(*) AS test_drives, count(days) AS converted, avg(days) AS avg_days FROM drives GROUP BY model
"""

BACKFILL_MESSAGE_CUSTOMERS_SQL = """
SELECT m.id, CASE count(DISTINCT c.id) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'linked' ELSE 'ambiguous' END AS outcome,
  CASE WHEN count(DISTINCT c.id) = 1 THEN min(c.id) END AS customer_id
FROM contact_requests m LEFT JOIN customers c ON (c.email = m.email AND m.email <> '') OR (c.phone = m.phone AND m.phone <> '')
WHERE m.customer_id IS NULL OR m.customer_id NOT IN (SELECT id FROM customers) GROUP BY m.id
"""

CASCADE_CAR_STAFF_DELETES_SQL = r"""
WITH gone AS (
  SELECT id FROM cars WHERE id IN (SELECT TRY_CAST(regexp_extract(path, '^/api/cars/([0-9]+)$', 1) AS bigint)
    FROM admin_requests WHERE method = 'DELETE')),
staff AS (SELECT id FROM staff_accounts WHERE is_active = false)
SELECT 'cars' AS table_name, id, 'deleted' AS effect FROM gone
UNION SELECT 'staff_accounts', id, 'deleted' FROM staff
UNION SELECT 'car_orders', id, 'deleted' FROM car_orders WHERE car_id IN (SELECT id FROM gone)
UNION SELECT 'test_drive_requests', id, 'nulled' FROM test_drive_requests WHERE car_id IN (SELECT id FROM gone)
UNION SELECT 'activity_logs', id, 'nulled' FROM activity_logs WHERE user_id IN (SELECT id FROM staff)
"""

CHECK_UPCOMING_TEST_DRIVES_SQL = """
WITH upcoming AS (
  SELECT *, row_number() OVER (PARTITION BY car_id, preferred_date, preferred_time ORDER BY created_at, id) AS place
  FROM test_drive_requests
  WHERE status IN ('pending', 'confirmed') AND preferred_date >= DATE '2024-07-01' AND car_id IS NOT NULL),
judged AS (
  SELECT u.id, u.customer_id, u.car_id, u.preferred_date, u.preferred_time,
    CASE WHEN c.id IS NULL THEN 'no_car' WHEN c.is_available IS NOT TRUE THEN 'retired'
         WHEN coalesce(c.stock_quantity, 0) <= 0 THEN 'no_stock' WHEN u.place > c.stock_quantity THEN 'overbooked' END AS problem
  FROM upcoming u LEFT JOIN cars c ON c.id = u.car_id)
SELECT * FROM judged WHERE problem IS NOT NULL
"""

SIGNUP_COHORT_FUNNEL_SQL = """
WITH c AS (
  SELECT id, CAST(created_at AS date) AS day,
    EXISTS (SELECT 1 FROM contact_requests m WHERE m.customer_id = customers.id) AS messaged,
    EXISTS (SELECT 1 FROM test_drive_requests t WHERE t.customer_id = customers.id) AS booked,
    EXISTS (SELECT 1 FROM test_drive_requests t WHERE t.customer_id = customers.id AND t.status = 'completed') AS drove,
    EXISTS (SELECT 1 FROM car_orders o WHERE o.customer_id = customers.id) AS ordered,
    EXISTS (SELECT 1 FROM car_orders o WHERE o.customer_id = customers.id AND o.status = 'delivered') AS received,
    (SELECT sum(total_amount) FROM car_orders o WHERE o.customer_id = customers.id) AS amount,
    (SELECT min(order_date) FROM car_orders o WHERE o.customer_id = customers.id) AS first_order
  FROM customers)
SELECT CAST(date_trunc('month', day) AS date) AS month, count(*) AS customers, count(*) FILTER (messaged) AS messaged,
  count(*) FILTER (booked) AS booked, count(*) FILTER (drove) AS drove, count(*) FILTER (ordered) AS ordered,
  count(*) FILTER (received) AS received, CAST(coalesce(sum(amount), 0) AS decimal(22,2)) AS revenue,
  avg(first_order - day) AS days_to_order
FROM c GROUP BY 1
"""

ERASE_CUSTOMER_DATA_SQL = r"""
WITH routed AS (
  SELECT DISTINCT seq, method, path, body, TRY_CAST(regexp_extract(path, '^/api/customers/([0-9]+)$', 1) AS bigint) AS target_id FROM admin_requests),
persons AS (
  SELECT id, lower(email) AS email, phone FROM customers WHERE id IN (SELECT target_id FROM routed WHERE method = 'DELETE')),
texts AS (
  SELECT 'customers' AS table_name, id, id AS ref, [name, phone, email, address, notes] AS held FROM customers
  UNION ALL SELECT 'test_drive_requests', id, customer_id, [preferred_time, status, notes] FROM test_drive_requests
  UNION ALL SELECT 'contact_requests', id, customer_id, [name, phone, email, message, status, response] FROM contact_requests
  UNION ALL SELECT 'car_orders', id, customer_id, [status, payment_status, notes] FROM car_orders
  UNION ALL SELECT 'activity_logs', id, CASE WHEN table_name = 'customers' THEN record_id END,
    [action, table_name, old_values, new_values, ip_address, user_agent] FROM activity_logs
  UNION ALL SELECT 'lead_submissions', seq, NULL, [endpoint, body] FROM lead_submissions
  UNION ALL SELECT 'admin_requests', seq, CASE WHEN method IN ('PUT', 'DELETE') THEN target_id END, [method, path, body] FROM routed),
flat AS (SELECT table_name, id, ref, array_to_string(held, chr(1)) AS held FROM texts),
flags AS (
  SELECT p.id AS customer_id, f.table_name, f.id, coalesce(f.ref = p.id, false) AS by_reference,
    (p.email <> '' AND contains(lower(f.held), p.email)) OR (p.phone <> '' AND contains(f.held, p.phone)) AS by_value
  FROM flat f, persons p)
SELECT customer_id, table_name, id, bool_or(by_reference) AS by_reference, bool_or(by_value) AS by_value
FROM flags WHERE by_reference OR by_value GROUP BY 1, 2, 3
"""
