"""Lists and wide tables that join facts to customers and cars.

Plan shapes, chosen for large fact tables:

* Newest-first lists take the top k of the fact table first (a distributed
  top-k, no full sort or shuffle) and join only those k rows. With left
  joins that is exact. With inner joins (orders) it over-fetches and checks
  that enough candidates survived, falling back to the full join otherwise.
* Wide tables are plain equi-joins. Dimension sides are left to adaptive
  execution, which turns a join into a broadcast only when the measured
  shuffle output of that side is under the broadcast threshold, and splits
  skewed partitions (the promoted car) when it is not.
* Per-customer counts are aggregated before they meet the customer table, so
  a busy customer never multiplies rows in a join.
* The stored tables hold each id once, so full-table views need no
  de-duplication shuffle; only the few top-k candidates are de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showroom.operators.catalog import like_pattern

ORDER_COLUMNS = ("id", "customer_id", "car_id", "order_date", "delivery_date", "total_amount",
                 "status", "payment_status", "notes", "created_at", "updated_at")
BOOKING_COLUMNS = ("id", "customer_id", "car_id", "preferred_date", "preferred_time", "status",
                   "notes", "created_at", "updated_at")
MESSAGE_COLUMNS = ("id", "customer_id", "name", "phone", "email", "message", "status", "response",
                   "created_at", "updated_at")
CUSTOMER_COLUMNS = ("id", "name", "phone", "email", "address", "notes", "created_at", "updated_at")


def newest_first() -> list[Column]:
    return [F.col("created_at").desc(), F.col("id").desc()]


def _prefixed(df: DataFrame, key: str, prefix: str, cols: tuple[str, ...]) -> DataFrame:
    return df.select(F.col("id").alias(key), *[F.col(c).alias(f"{prefix}_{c}") for c in cols])


def _top(df: DataFrame, k: int) -> DataFrame:
    return df.orderBy(*newest_first()).limit(k)


def _page(df: DataFrame, limit: int | None, offset: int) -> DataFrame:
    out = df.orderBy(*newest_first())
    if offset:
        out = out.offset(offset)
    return out.limit(limit) if limit is not None else out


def _order_joins(orders: DataFrame, customers: DataFrame, cars: DataFrame,
                 customer_cols: tuple[str, ...], car_cols: tuple[str, ...]) -> DataFrame:
    return (orders
            .join(_prefixed(customers, "customer_id", "customer", customer_cols), "customer_id")
            .join(_prefixed(cars, "car_id", "car", car_cols), "car_id")
            .select(*ORDER_COLUMNS, *[f"customer_{c}" for c in customer_cols],
                    *[f"car_{c}" for c in car_cols]))


def list_orders(orders: DataFrame, customers: DataFrame, cars: DataFrame,
                status: str | None = None, payment_status: str | None = None,
                customer_id: int | None = None, limit: int | None = 50, offset: int = 0,
                overfetch: int = 2) -> DataFrame:
    """Newest orders with the customer's contact details and the car's model,
    year and price. Orders whose customer or car is unknown drop out.

    The newest ``overfetch * (offset + limit) + 64`` distinct orders are
    joined first. When at least ``offset + limit`` of them survive the inner
    joins, the page is exact: any joinable order outside the candidates is
    older than all of them. Otherwise every order is joined.
    """
    df = orders.select(*ORDER_COLUMNS)
    if status:
        df = df.filter(F.col("status") == status)
    if payment_status:
        df = df.filter(F.col("payment_status") == payment_status)
    if customer_id is not None:
        df = df.filter(F.col("customer_id") == F.lit(customer_id))
    customer_cols, car_cols = ("name", "phone", "email"), ("model", "year", "price")
    if limit is not None:
        need = offset + limit
        candidates = _top(df, overfetch * need + 64).dropDuplicates(["id"])
        joined = _order_joins(candidates, customers, cars, customer_cols, car_cols)
        if joined.count() >= need:
            return _page(joined, limit, offset)
    return _page(_order_joins(df, customers, cars, customer_cols, car_cols), limit, offset)


def order_details_wide(orders: DataFrame, customers: DataFrame, cars: DataFrame,
                       ids: DataFrame | None = None) -> DataFrame:
    """One row per order with full customer contact and car specification.

    Inner joins, so orders of unknown customers or cars give no row; retired
    cars still join.
    """
    df = orders.select(*ORDER_COLUMNS)
    if ids is not None:
        df = df.join(ids.select(F.col(ids.columns[0]).alias("id")), "id", "left_semi")
    return _order_joins(
        df, customers, cars, ("name", "phone", "email", "address"),
        ("model", "year", "price", "engine", "transmission", "drive_type", "exterior_color",
         "interior_color", "wheel_size", "image"))


def _booking_joins(bookings: DataFrame, customers: DataFrame, cars: DataFrame,
                   booking_cols: tuple[str, ...], customer_cols: tuple[str, ...],
                   car_cols: tuple[str, ...]) -> DataFrame:
    return (bookings
            .join(_prefixed(customers, "customer_id", "customer", customer_cols), "customer_id", "left")
            .join(_prefixed(cars, "car_id", "car", car_cols), "car_id", "left")
            .select(*booking_cols, *[f"customer_{c}" for c in customer_cols],
                    *[f"car_{c}" for c in car_cols]))


def list_test_drives(bookings: DataFrame, customers: DataFrame, cars: DataFrame,
                     status: str | None = None, date=None, limit: int | None = 50,
                     offset: int = 0) -> DataFrame:
    """Newest bookings with customer contact and car model and price.

    Left joins keep bookings without a customer or car, and never add rows,
    so the page is cut before the joins.
    """
    cols = tuple(c for c in BOOKING_COLUMNS if c != "updated_at")
    df = bookings.select(*cols)
    if status:
        df = df.filter(F.col("status") == status)
    if date is not None:
        df = df.filter(F.col("preferred_date") == F.lit(date).cast("date"))
    if limit is not None:
        df = _page(_top(df, offset + limit).dropDuplicates(["id"]), limit, offset)
    return _page(_booking_joins(df, customers, cars, cols, ("name", "phone", "email"),
                                ("model", "price")), limit, 0)


def test_drive_details_wide(bookings: DataFrame, customers: DataFrame, cars: DataFrame,
                            ids: DataFrame | None = None) -> DataFrame:
    """One row per booking with customer contact and car details; bookings
    without either keep null joined columns."""
    df = bookings.select(*BOOKING_COLUMNS)
    if ids is not None:
        df = df.join(ids.select(F.col(ids.columns[0]).alias("id")), "id", "left_semi")
    return _booking_joins(df, customers, cars, BOOKING_COLUMNS,
                          ("name", "phone", "email", "address"), ("model", "price", "year", "image"))


def _message_join(messages: DataFrame, customers: DataFrame, with_address: bool) -> DataFrame:
    extra = [F.col("address").alias("customer_address")] if with_address else []
    known = customers.select(F.col("id").alias("customer_id"), F.col("id").alias("_known"), *extra)
    out = messages.join(known, "customer_id", "left").withColumn("customer_id", F.col("_known"))
    cols = list(MESSAGE_COLUMNS) + (["customer_address"] if with_address else [])
    return out.select(*cols)


def list_contacts(messages: DataFrame, customers: DataFrame, status: str | None = None,
                  limit: int | None = 50, offset: int = 0) -> DataFrame:
    """Newest messages with the sender's details as written in the message;
    ``customer_id`` is null unless it names a stored customer."""
    df = messages.select(*MESSAGE_COLUMNS)
    if status:
        df = df.filter(F.col("status") == status)
    if limit is not None:
        df = _page(_top(df, offset + limit).dropDuplicates(["id"]), limit, offset)
    return _page(_message_join(df, customers, with_address=False), limit, 0)


def contact_details_wide(messages: DataFrame, customers: DataFrame,
                         ids: DataFrame | None = None) -> DataFrame:
    """One row per message plus the linked customer's address."""
    df = messages.select(*MESSAGE_COLUMNS)
    if ids is not None:
        df = df.join(ids.select(F.col(ids.columns[0]).alias("id")), "id", "left_semi")
    return _message_join(df, customers, with_address=True)


def _distinct_counts(fact: DataFrame, name: str) -> DataFrame:
    """Distinct fact ids per customer, aggregated map-side before any join."""
    return (fact.filter(F.col("customer_id").isNotNull())
            .groupBy(F.col("customer_id").alias("id"))
            .agg(F.count_distinct("id").alias(name)))


def with_activity_counts(customers: DataFrame, bookings: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers plus distinct ``test_drive_count`` and ``orders_count`` (0 when none)."""
    return (customers.select(*CUSTOMER_COLUMNS)
            .join(_distinct_counts(bookings, "test_drive_count"), "id", "left")
            .join(_distinct_counts(orders, "orders_count"), "id", "left")
            .select(*CUSTOMER_COLUMNS,
                    F.coalesce("test_drive_count", F.lit(0)).cast("bigint").alias("test_drive_count"),
                    F.coalesce("orders_count", F.lit(0)).cast("bigint").alias("orders_count")))


def customer_activity_counts(customers: DataFrame, bookings: DataFrame,
                             orders: DataFrame) -> DataFrame:
    """Every customer with its numbers of bookings and orders."""
    return with_activity_counts(customers, bookings, orders)


def search_customers(customers: DataFrame, bookings: DataFrame, orders: DataFrame,
                     search: str | None = None, limit: int | None = 50,
                     offset: int = 0) -> DataFrame:
    """Newest customers whose name, phone or email matches a case-sensitive
    LIKE pattern ('%' and '_' are wildcards), with booking and order counts.

    The page is cut before counting, so only the page's customers are looked
    up in the fact tables, through a semi-join on their ids.
    """
    df = customers.select(*CUSTOMER_COLUMNS)
    if search:
        pattern = like_pattern(search)
        df = df.filter(F.col("name").like(pattern) | F.col("phone").like(pattern)
                       | F.col("email").like(pattern))
    if limit is None:
        return _page(with_activity_counts(df, bookings, orders), None, offset)
    top = _page(df, limit, offset)
    ids = top.select(F.col("id").alias("customer_id"))
    return _page(with_activity_counts(
        top,
        bookings.join(ids, "customer_id", "left_semi"),
        orders.join(ids, "customer_id", "left_semi")), limit, 0)


def customer_summary(customers: DataFrame, bookings: DataFrame, orders: DataFrame,
                     fan_out: bool = True) -> DataFrame:
    """Customers with booking and order counts and their latest dates.

    With ``fan_out`` the counts are those of a join of both child tables
    without de-duplication: t bookings and o orders give t * max(o, 1) and
    o * max(t, 1). They are computed from per-customer aggregates, never by
    materialising the t * o rows.
    """
    t = (bookings.filter(F.col("customer_id").isNotNull()).groupBy(F.col("customer_id").alias("id"))
         .agg(F.count(F.lit(1)).alias("t"), F.max("created_at").alias("last_test_drive")))
    o = (orders.filter(F.col("customer_id").isNotNull()).groupBy(F.col("customer_id").alias("id"))
         .agg(F.count(F.lit(1)).alias("o"), F.max("created_at").alias("last_order")))
    df = customers.select("id", "name", "phone", "email").join(t, "id", "left").join(o, "id", "left")
    tc = F.coalesce("t", F.lit(0))
    oc = F.coalesce("o", F.lit(0))
    if fan_out:
        td, od = tc * F.greatest(oc, F.lit(1)), oc * F.greatest(tc, F.lit(1))
    else:
        td, od = tc, oc
    return df.select("id", "name", "phone", "email",
                     td.cast("bigint").alias("test_drive_count"),
                     od.cast("bigint").alias("orders_count"),
                     "last_test_drive", "last_order")


def _history(fact: DataFrame, fields: list[Column], name: str) -> DataFrame:
    """Per customer, an array of structs sorted newest first (created_at, id
    descending). Exact repeats of a row are removed inside the customer's
    group, which costs no extra shuffle."""
    rows = fact.select(F.col("customer_id").alias("_cid"),
                       F.struct(F.col("created_at").alias("_k1"), F.col("id").alias("_k2"),
                                *fields).alias("_e"))
    dropped = F.transform(F.sort_array(F.array_distinct(F.collect_list("_e")), asc=False),
                          lambda e: e.dropFields("_k1", "_k2"))
    return rows.groupBy("_cid").agg(dropped.alias(name)).withColumnRenamed("_cid", "id")


def customer_profiles(customers: DataFrame, bookings: DataFrame, orders: DataFrame,
                      messages: DataFrame, cars: DataFrame) -> DataFrame:
    """One nested profile per customer: bookings, orders and messages, newest
    first, as arrays that are empty (never null) when there are none.

    Bookings and orders inner-join the car for its model and price, so those
    without a known car are left out. Child rows repeated by id appear once.
    Each array is built per customer by one aggregate; its size is that
    customer's history, which the customer's own rows bound.
    """
    car_cols = cars.select(F.col("id").alias("car_id"), F.col("model").alias("car_model"),
                           F.col("price").alias("car_price"))
    b = bookings.filter(F.col("customer_id").isNotNull()).join(car_cols, "car_id")
    o = orders.filter(F.col("customer_id").isNotNull()).join(car_cols, "car_id")
    m = messages.filter(F.col("customer_id").isNotNull())
    tb = _history(b, [F.col(c) for c in ("id", "preferred_date", "preferred_time", "status", "notes",
                                           "created_at", "car_model", "car_price")], "test_drives")
    to = _history(o, [F.col(c) for c in ("id", "order_date", "delivery_date", "total_amount",
                                           "status", "payment_status", "notes", "created_at",
                                           "car_model", "car_price")], "orders")
    tm = _history(m, [F.col(c) for c in ("id", "message", "status", "response", "created_at")],
                  "contacts")
    df = (customers.select(*CUSTOMER_COLUMNS)
          .join(tb, "id", "left").join(to, "id", "left").join(tm, "id", "left"))
    empty = {
        "test_drives": "array<struct<id:bigint,preferred_date:date,preferred_time:string,status:string,"
                       "notes:string,created_at:timestamp,car_model:string,car_price:decimal(12,2)>>",
        "orders": "array<struct<id:bigint,order_date:date,delivery_date:date,total_amount:decimal(12,2),"
                  "status:string,payment_status:string,notes:string,created_at:timestamp,"
                  "car_model:string,car_price:decimal(12,2)>>",
        "contacts": "array<struct<id:bigint,message:string,status:string,response:string,"
                    "created_at:timestamp>>",
    }
    return df.select(*CUSTOMER_COLUMNS,
                     *[F.coalesce(F.col(k), F.array().cast(v)).alias(k) for k, v in empty.items()])
