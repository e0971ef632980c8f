"""Reference SQL for the read jobs, in DuckDB's dialect.

Each constant states what one job in ``showroom.plans.reads`` returns, over
views named after the stored tables. The tests run both and compare rows.
Instants are fixed at 2024-07-01 00:00 UTC; days and months are taken in UTC.
"""

CAR_OVERVIEW_SQL = """
SELECT count(*) AS total_cars,
       count(*) FILTER (WHERE is_available) AS available_cars,
       count(*) FILTER (WHERE stock_quantity > 0) AS in_stock,
       CAST(sum(price) AS DOUBLE) / count(price) AS average_price,
       min(price) AS min_price, max(price) AS max_price
FROM cars
"""

CARS_BY_MODEL_SQL = """
SELECT model, count(*) AS count, CAST(sum(price) AS DOUBLE) / count(price) AS avg_price
FROM cars WHERE is_available GROUP BY model
"""

CARS_BY_COLOR_SQL = """
SELECT exterior_color, count(*) AS count FROM cars WHERE is_available GROUP BY exterior_color
"""

ORDER_OVERVIEW_SQL = """
SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE status = 'pending') AS pending_orders,
       count(*) FILTER (WHERE status = 'confirmed') AS confirmed_orders,
       count(*) FILTER (WHERE status = 'in_production') AS in_production_orders,
       count(*) FILTER (WHERE status = 'ready') AS ready_orders,
       count(*) FILTER (WHERE status = 'delivered') AS delivered_orders,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS average_order_value,
       count(*) FILTER (WHERE payment_status = 'pending') AS pending_payments,
       count(*) FILTER (WHERE payment_status = 'partial') AS partial_payments,
       count(*) FILTER (WHERE payment_status = 'paid') AS paid_orders
FROM car_orders
"""

MONTHLY_REVENUE_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(*) AS orders_count, CAST(sum(total_amount) AS DECIMAL(22,2)) AS monthly_revenue
FROM car_orders WHERE order_date >= DATE '2023-07-01'
GROUP BY 1, 2
"""

REVENUE_BY_MODEL_SQL = """
SELECT c.model, count(*) AS orders_count, CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS revenue
FROM car_orders o JOIN cars c ON o.car_id = c.id
GROUP BY c.model
"""

CUSTOMER_OVERVIEW_SQL = """
WITH active AS (
  SELECT customer_id FROM test_drive_requests WHERE created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
  UNION SELECT customer_id FROM car_orders WHERE created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
  UNION SELECT customer_id FROM contact_requests WHERE created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
)
SELECT count(*) AS total_customers,
       count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00') AS new_customers_30d,
       count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-06-24 00:00:00+00') AS new_customers_7d,
       count(*) FILTER (WHERE id IN (SELECT customer_id FROM active)) AS active_customers
FROM customers
"""

MONTHLY_SIGNUPS_SQL = """
SELECT CAST(year(created_at AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(created_at AT TIME ZONE 'UTC') AS INTEGER) AS month,
       count(*) AS customers_count
FROM customers WHERE created_at >= TIMESTAMPTZ '2023-07-01 00:00:00+00'
GROUP BY 1, 2
"""

TEST_DRIVE_OVERVIEW_SQL = """
SELECT count(*) AS total_requests,
       count(*) FILTER (WHERE status = 'pending') AS pending_requests,
       count(*) FILTER (WHERE status = 'confirmed') AS confirmed_requests,
       count(*) FILTER (WHERE status = 'completed') AS completed_requests,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled_requests
FROM test_drive_requests
"""

DAILY_TEST_DRIVES_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS requests_count
FROM test_drive_requests WHERE created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
GROUP BY 1
"""

TEST_DRIVES_BY_MODEL_SQL = """
SELECT c.model, count(*) AS requests_count
FROM test_drive_requests b JOIN cars c ON b.car_id = c.id
GROUP BY c.model
"""

TEST_DRIVE_STATS_BY_DAY_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS total_requests,
       count(*) FILTER (WHERE status = 'pending') AS pending_requests,
       count(*) FILTER (WHERE status = 'confirmed') AS confirmed_requests,
       count(*) FILTER (WHERE status = 'completed') AS completed_requests
FROM test_drive_requests GROUP BY 1
"""

CONTACT_OVERVIEW_SQL = """
SELECT count(*) AS total_requests,
       count(*) FILTER (WHERE status = 'new') AS new_requests,
       count(*) FILTER (WHERE status = 'in_progress') AS in_progress_requests,
       count(*) FILTER (WHERE status = 'resolved') AS resolved_requests
FROM contact_requests
"""

DAILY_CONTACTS_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS requests_count
FROM contact_requests WHERE created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
GROUP BY 1
"""

MONTHLY_CONTACTS_SQL = """
SELECT CAST(year(created_at AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(created_at AT TIME ZONE 'UTC') AS INTEGER) AS month,
       count(*) AS requests_count
FROM contact_requests WHERE created_at >= TIMESTAMPTZ '2023-07-01 00:00:00+00'
GROUP BY 1, 2
"""

_CAR_COLUMNS = """id, model, year, engine, transmission, drive_type, exterior_color, interior_color,
       wheel_size, price, description, image, stock_quantity, is_available"""

SEARCH_CARS_SQL = f"""
SELECT {_CAR_COLUMNS}, created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at
FROM cars
WHERE is_available AND model ILIKE '%k5%' AND price BETWEEN 5000000 AND 9000000
ORDER BY price, id LIMIT 50
"""

SEARCH_CARS_PAGE_INFO_SQL = """
SELECT count(*) AS total, CAST(50 AS INTEGER) AS "limit", CAST(0 AS INTEGER) AS "offset",
       CAST(ceil(count(*) / 50.0) AS BIGINT) AS pages
FROM cars
WHERE is_available AND model ILIKE '%k5%' AND price BETWEEN 5000000 AND 9000000
"""

CAR_DETAILS_SQL = f"""
SELECT {_CAR_COLUMNS}, created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at
FROM cars
WHERE is_available AND id IN (SELECT car_id FROM test_drive_requests WHERE car_id IS NOT NULL)
"""

CAR_CATALOG_VIEW_SQL = f"""
SELECT {_CAR_COLUMNS},
       CASE WHEN stock_quantity > 0 THEN 'В наличии' ELSE 'Под заказ' END AS availability_status
FROM cars WHERE is_available
"""

FILTER_SHOWROOM_SQL = f"""
SELECT {_CAR_COLUMNS}, created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at,
       CAST(row_number() OVER (ORDER BY coalesce(stock_quantity, 0) DESC, price, id) AS INTEGER) AS position
FROM cars
WHERE is_available AND price BETWEEN 5000000 AND 9000000 AND contains(model, 'K5')
ORDER BY position LIMIT 6
"""

FILTER_CATALOG_PAGE_SQL = f"""
WITH shortened AS (
  SELECT *, CASE WHEN strpos(model, 'Vetra ') > 0
                 THEN left(model, strpos(model, 'Vetra ') - 1) || substr(model, strpos(model, 'Vetra ') + 6)
                 ELSE model END AS short_model
  FROM cars
)
SELECT {_CAR_COLUMNS}, created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at,
       CAST(row_number() OVER (ORDER BY stock_quantity DESC, price, id) AS INTEGER) AS position
FROM shortened
WHERE is_available AND stock_quantity > 0 AND price BETWEEN 4000000 AND 10000000
  AND (contains(short_model, 'K5') OR contains(short_model, 'K9'))
ORDER BY position LIMIT 9
"""

FEATURED_CARS_SQL = f"""
SELECT {_CAR_COLUMNS}, created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at,
       CAST(row_number() OVER (ORDER BY price, id) AS INTEGER) AS position
FROM cars WHERE is_available ORDER BY position LIMIT 3
"""

PRICE_BOUNDS_SQL = """
SELECT min(price) AS min_price, max(price) AS max_price FROM cars WHERE is_available
"""

_ORDER_COLUMNS = """o.id, o.customer_id, o.car_id, o.order_date, o.delivery_date, o.total_amount,
       o.status, o.payment_status, o.notes, o.created_at AT TIME ZONE 'UTC' AS created_at,
       o.updated_at AT TIME ZONE 'UTC' AS updated_at"""

LIST_ORDERS_SQL = f"""
SELECT {_ORDER_COLUMNS},
       cu.name AS customer_name, cu.phone AS customer_phone, cu.email AS customer_email,
       c.model AS car_model, c.year AS car_year, c.price AS car_price
FROM car_orders o JOIN customers cu ON o.customer_id = cu.id JOIN cars c ON o.car_id = c.id
ORDER BY o.created_at DESC, o.id DESC LIMIT 50
"""

ORDER_DETAILS_WIDE_SQL = f"""
SELECT {_ORDER_COLUMNS},
       cu.name AS customer_name, cu.phone AS customer_phone, cu.email AS customer_email,
       cu.address AS customer_address,
       c.model AS car_model, c.year AS car_year, c.price AS car_price, c.engine AS car_engine,
       c.transmission AS car_transmission, c.drive_type AS car_drive_type,
       c.exterior_color AS car_exterior_color, c.interior_color AS car_interior_color,
       c.wheel_size AS car_wheel_size, c.image AS car_image
FROM car_orders o JOIN customers cu ON o.customer_id = cu.id JOIN cars c ON o.car_id = c.id
"""

LIST_TEST_DRIVES_SQL = """
SELECT b.id, b.customer_id, b.car_id, b.preferred_date, b.preferred_time, b.status, b.notes,
       b.created_at AT TIME ZONE 'UTC' AS created_at, cu.name AS customer_name, cu.phone AS customer_phone,
       cu.email AS customer_email, c.model AS car_model, c.price AS car_price
FROM test_drive_requests b
LEFT JOIN customers cu ON b.customer_id = cu.id LEFT JOIN cars c ON b.car_id = c.id
WHERE b.status = 'pending'
ORDER BY b.created_at DESC, b.id DESC LIMIT 50
"""

TEST_DRIVE_DETAILS_WIDE_SQL = """
SELECT b.id, b.customer_id, b.car_id, b.preferred_date, b.preferred_time, b.status, b.notes,
       b.created_at AT TIME ZONE 'UTC' AS created_at, b.updated_at AT TIME ZONE 'UTC' AS updated_at,
       cu.name AS customer_name, cu.phone AS customer_phone,
       cu.email AS customer_email, cu.address AS customer_address,
       c.model AS car_model, c.price AS car_price, c.year AS car_year, c.image AS car_image
FROM test_drive_requests b
LEFT JOIN customers cu ON b.customer_id = cu.id LEFT JOIN cars c ON b.car_id = c.id
"""

LIST_CONTACTS_SQL = """
SELECT m.id, cu.id AS customer_id, m.name, m.phone, m.email, m.message, m.status, m.response,
       m.created_at AT TIME ZONE 'UTC' AS created_at, m.updated_at AT TIME ZONE 'UTC' AS updated_at
FROM contact_requests m LEFT JOIN customers cu ON m.customer_id = cu.id
WHERE m.status = 'new'
ORDER BY m.created_at DESC, m.id DESC LIMIT 50
"""

CONTACT_DETAILS_WIDE_SQL = """
SELECT m.id, cu.id AS customer_id, m.name, m.phone, m.email, m.message, m.status, m.response,
       m.created_at AT TIME ZONE 'UTC' AS created_at, m.updated_at AT TIME ZONE 'UTC' AS updated_at, cu.address AS customer_address
FROM contact_requests m LEFT JOIN customers cu ON m.customer_id = cu.id
"""

_CUSTOMER_COUNTS = """
SELECT cu.id, cu.name, cu.phone, cu.email, cu.address, cu.notes,
       cu.created_at AT TIME ZONE 'UTC' AS created_at, cu.updated_at AT TIME ZONE 'UTC' AS updated_at,
       coalesce((SELECT count(DISTINCT b.id) FROM test_drive_requests b WHERE b.customer_id = cu.id), 0)
         AS test_drive_count,
       coalesce((SELECT count(DISTINCT o.id) FROM car_orders o WHERE o.customer_id = cu.id), 0)
         AS orders_count
FROM customers cu
"""

SEARCH_CUSTOMERS_SQL = f"""
SELECT * FROM ({_CUSTOMER_COUNTS}) x
WHERE name LIKE '%mail.test%' OR phone LIKE '%mail.test%' OR email LIKE '%mail.test%'
ORDER BY created_at DESC, id DESC LIMIT 50
"""

CUSTOMER_ACTIVITY_COUNTS_SQL = _CUSTOMER_COUNTS

CUSTOMER_SUMMARY_VIEW_SQL = """
SELECT cu.id, cu.name, cu.phone, cu.email,
       count(b.id) AS test_drive_count, count(o.id) AS orders_count,
       max(b.created_at) AT TIME ZONE 'UTC' AS last_test_drive,
       max(o.created_at) AT TIME ZONE 'UTC' AS last_order
FROM customers cu
LEFT JOIN test_drive_requests b ON b.customer_id = cu.id
LEFT JOIN car_orders o ON o.customer_id = cu.id
GROUP BY cu.id, cu.name, cu.phone, cu.email
"""

PAYMENT_OVERVIEW_SQL = """
SELECT count(*) FILTER (WHERE payment_status = 'pending') AS pending_payments,
       count(*) FILTER (WHERE payment_status = 'partial') AS partial_payments,
       count(*) FILTER (WHERE payment_status = 'paid') AS paid_orders
FROM car_orders
"""

ACTIVE_CUSTOMERS_SQL = """
SELECT count(*) AS active_customers FROM customers WHERE id IN (
  SELECT customer_id FROM test_drive_requests WHERE created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
  UNION SELECT customer_id FROM car_orders WHERE created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
  UNION SELECT customer_id FROM contact_requests WHERE created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00')
"""

ORDERS_PAGE_INFO_SQL = """
SELECT count(*) AS total, CAST(50 AS INTEGER) AS "limit", CAST(0 AS INTEGER) AS "offset",
       CAST(ceil(count(*) / 50.0) AS BIGINT) AS pages
FROM car_orders
"""

CUSTOMER_TRUE_COUNTS_SQL = """
SELECT cu.id, cu.name, cu.phone, cu.email,
       coalesce(b.n, 0) AS test_drive_count, coalesce(o.n, 0) AS orders_count,
       b.last AT TIME ZONE 'UTC' AS last_test_drive, o.last AT TIME ZONE 'UTC' AS last_order
FROM customers cu
LEFT JOIN (SELECT customer_id, count(*) AS n, max(created_at) AS last FROM test_drive_requests GROUP BY 1) b
  ON b.customer_id = cu.id
LEFT JOIN (SELECT customer_id, count(*) AS n, max(created_at) AS last FROM car_orders GROUP BY 1) o
  ON o.customer_id = cu.id
"""
