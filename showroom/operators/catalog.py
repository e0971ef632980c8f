"""Catalog search, browser-side filters, top-k cards and the product feed.

All reads of the car dimension. Filters are plain column predicates so that
ranges and ``LIKE`` reach the parquet scan; every listing ends in a sort with
an ``id`` tie-break and a limit, which Spark runs as a distributed top-k
(``TakeOrderedAndProject``) rather than a global sort.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showroom.functions.money import rouble_text

CAR_COLUMNS = (
    "id", "model", "year", "engine", "transmission", "drive_type", "exterior_color",
    "interior_color", "wheel_size", "price", "description", "image", "stock_quantity",
    "is_available", "created_at", "updated_at",
)

# Labels the catalog page shows for known colour codes; other codes pass through.
COLOR_LABELS = {
    "black": "Черный",
    "white": "Белый",
    "silver": "Серебристый",
    "gray": "Серый",
    "red": "Красный",
    "blue": "Синий",
    "green": "Зеленый",
    "gold": "Золотой",
}
IN_STOCK_TEXT = "В наличии"
ON_ORDER_TEXT = "Под заказ"
OUT_OF_STOCK_TEXT = "Нет в наличии"
PLACEHOLDER_IMAGE = "assets/images/placeholder.jpg"
NO_DESCRIPTION_TEXT = "Описание недоступно"


def available(cars: DataFrame) -> DataFrame:
    """Cars whose flag is true; a null flag is not available."""
    return cars.filter(F.col("is_available") == F.lit(True))


def like_pattern(text: str) -> str:
    """'%text%' for LIKE, keeping '%' and '_' as wildcards.

    A backslash escapes only '%', '_' or another backslash; before any other
    character it is dropped, since Spark refuses such an escape.
    """
    return "%" + re.sub(r"\\(?![%_\\])", "", text) + "%"


def _sort_keys(sort_by: str | None, allowed: dict[str, list[Column]], default: str) -> list[Column]:
    return allowed.get(sort_by or default, allowed[default])


def _search_filter(cars: DataFrame, model=None, min_price=None, max_price=None,
                   year=None, color=None) -> DataFrame:
    df = available(cars)
    if model:
        df = df.filter(F.col("model").ilike(like_pattern(model)))
    if min_price is not None:
        df = df.filter(F.col("price") >= F.lit(min_price))
    if max_price is not None:
        df = df.filter(F.col("price") <= F.lit(max_price))
    if year is not None:
        df = df.filter(F.col("year") == F.lit(year))
    if color:
        df = df.filter(F.col("exterior_color") == F.lit(color))
    return df


def _search_sorts() -> dict[str, list[Column]]:
    return {
        "price_asc": [F.col("price").asc(), F.col("id").asc()],
        "price_desc": [F.col("price").desc(), F.col("id").asc()],
        "model": [F.col("model").asc(), F.col("id").asc()],
        "year": [F.col("year").desc(), F.col("id").asc()],
    }


def page(df: DataFrame, order: list[Column], limit: int | None = 50, offset: int = 0) -> DataFrame:
    """Sorted rows ``offset`` to ``offset + limit``; ``limit=None`` returns all."""
    out = df.orderBy(*order)
    if offset:
        out = out.offset(offset)
    if limit is not None:
        out = out.limit(limit)
    return out


def with_position(top: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows of an already limited result 1, 2, ... in ``order``.

    Only call on a top-k result: the window has no partition key and runs in
    one task, which is right for k rows and wrong for a table.
    """
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order))).orderBy("position")


def search_cars(cars: DataFrame, model: str | None = None, min_price=None, max_price=None,
                year: int | None = None, color: str | None = None, sort_by: str = "price_asc",
                limit: int | None = 50, offset: int = 0) -> DataFrame:
    """One page of available cars matching a case-insensitive model pattern,
    price range, year and colour. Unknown sorts fall back to cheapest first."""
    df = _search_filter(cars, model, min_price, max_price, year, color)
    return page(df.select(*CAR_COLUMNS), _sort_keys(sort_by, _search_sorts(), "price_asc"), limit, offset)


def search_cars_page_info(cars: DataFrame, model: str | None = None, min_price=None,
                          max_price=None, year: int | None = None, color: str | None = None,
                          limit: int = 50, offset: int = 0) -> DataFrame:
    """The paging block of a car search: total, limit, offset, pages."""
    df = _search_filter(cars, model, min_price, max_price, year, color)
    return page_info(df, limit, offset)


def page_info(filtered: DataFrame, limit: int = 50, offset: int = 0) -> DataFrame:
    """Total rows under the list's filters, and ``pages = ceil(total / limit)``.

    Works for any list; the count needs no joins. A zero limit gives null pages.
    """
    return filtered.agg(F.count(F.lit(1)).alias("total")).select(
        "total",
        F.lit(limit).cast("int").alias("limit"),
        F.lit(offset).cast("int").alias("offset"),
        F.ceil(F.try_divide(F.col("total"), F.lit(limit))).cast("bigint").alias("pages"),
    )


def car_details(cars: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Available cars among the requested ids; unknown or retired ids give no row."""
    df = available(cars).select(*CAR_COLUMNS)
    if ids is None:
        return df
    wanted = ids.select(F.col(ids.columns[0]).cast("bigint").alias("id")).filter(F.col("id").isNotNull())
    return df.join(wanted, "id", "left_semi")


def car_catalog(cars: DataFrame) -> DataFrame:
    """Available cars without timestamps, labelled in stock or on order."""
    cols = [c for c in CAR_COLUMNS if c not in ("created_at", "updated_at")]
    return available(cars).select(
        *cols,
        F.when(F.col("stock_quantity") > 0, F.lit(IN_STOCK_TEXT))
        .otherwise(F.lit(ON_ORDER_TEXT)).alias("availability_status"),
    )


def _price_band(band: str | None) -> tuple[float | None, float | None]:
    if not band:
        return None, None
    lo, _, hi = band.partition("-")
    return float(lo), (None if hi in ("+", "") else float(hi))


def _showroom_sorts() -> dict[str, list[Column]]:
    return {
        "price_asc": [F.col("price").asc(), F.col("id").asc()],
        "price_desc": [F.col("price").desc(), F.col("id").asc()],
        "model": [F.collate(F.col("model"), "UNICODE").asc(), F.col("price").asc(), F.col("id").asc()],
        "year": [F.col("year").desc(), F.col("price").asc(), F.col("id").asc()],
        "newest": [F.col("created_at").desc(), F.col("price").asc(), F.col("id").asc()],
        "stock": [F.coalesce(F.col("stock_quantity"), F.lit(0)).desc(), F.col("price").asc(),
                  F.col("id").asc()],
    }


def filter_showroom(cars: DataFrame, price_band: str | None = None, model_text: str | None = None,
                    color: str | None = None, only_available: bool = True,
                    sort_by: str | None = None, shown: int = 6) -> DataFrame:
    """The home page's card list: price band 'lo-hi' or 'lo-+', a literal,
    case-sensitive model substring, colour and availability; the first
    ``shown`` cards (the page grows by six) numbered by position."""
    df = cars
    lo, hi = _price_band(price_band)
    if lo is not None:
        df = df.filter(F.col("price") >= F.lit(lo))
    if hi is not None:
        df = df.filter(F.col("price") <= F.lit(hi))
    if model_text:
        df = df.filter(F.col("model").contains(F.lit(model_text)))
    if color:
        df = df.filter(F.col("exterior_color") == F.lit(color))
    if only_available:
        df = available(df)
    order = _sort_keys(sort_by, _showroom_sorts(), "price_asc")
    return with_position(page(df.select(*CAR_COLUMNS), order, shown), order)


def strip_first(col: Column, prefix: str) -> Column:
    """Remove the first occurrence of ``prefix`` (not only a leading one)."""
    if not prefix:
        return col
    pos = F.instr(col, prefix)
    return F.when(pos > 0, F.overlay(col, F.lit(""), pos, F.lit(len(prefix)))).otherwise(col)


def _in_stock() -> Column:
    return (F.col("is_available") == F.lit(True)) & (F.col("stock_quantity") > 0)


def _catalog_sorts() -> dict[str, list[Column]]:
    return {
        "price_asc": [F.col("price").asc(), F.col("id").asc()],
        "price_desc": [F.col("price").desc(), F.col("id").asc()],
        "model_asc": [F.collate(F.col("model"), "UNICODE").asc(), F.col("price").asc(), F.col("id").asc()],
        "model_desc": [F.collate(F.col("model"), "UNICODE").desc(), F.col("price").asc(), F.col("id").asc()],
        "year_asc": [F.col("year").asc(), F.col("price").asc(), F.col("id").asc()],
        "year_desc": [F.col("year").desc(), F.col("price").asc(), F.col("id").asc()],
        "available_desc": [_in_stock().desc(), F.when(_in_stock(), F.col("stock_quantity")).desc_nulls_last(),
                           F.col("price").asc(), F.col("id").asc()],
    }


def filter_catalog_page(cars: DataFrame, min_price=None, max_price=None,
                        models: Sequence[str] = (), brand_prefix: str = "",
                        color: str | None = None, in_stock_only: bool = False,
                        sort_by: str | None = None, pages: int = 1,
                        page_size: int = 9) -> DataFrame:
    """The catalog page's cards: price range; the model, with the first
    occurrence of the brand prefix removed, containing any listed text (an
    empty list passes all); colour; optionally only available cars with
    stock. Returns the first ``page_size * pages`` rows numbered by position."""
    df = available(cars)
    if min_price is not None:
        df = df.filter(F.col("price") >= F.lit(min_price))
    if max_price is not None:
        df = df.filter(F.col("price") <= F.lit(max_price))
    if models:
        short = strip_first(F.col("model"), brand_prefix)
        df = df.filter(F.exists(F.array(*[F.lit(m) for m in models]), lambda m: short.contains(m)))
    if color:
        df = df.filter(F.col("exterior_color") == F.lit(color))
    if in_stock_only:
        df = df.filter(_in_stock())
    order = _sort_keys(sort_by, _catalog_sorts(), "price_asc")
    return with_position(page(df.select(*CAR_COLUMNS), order, page_size * pages), order)


def featured_cars(cars: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` cheapest available cars for the home page."""
    order = [F.col("price").asc(), F.col("id").asc()]
    return with_position(page(available(cars).select(*CAR_COLUMNS), order, k), order)


def price_bounds(cars: DataFrame) -> DataFrame:
    """Lowest and highest price of available cars, for the price slider."""
    return available(cars).agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def _blank(name: str) -> Column:
    return F.col(name).isNull() | (F.col(name) == "")


def catalog_feed(cars: DataFrame) -> DataFrame:
    """Available cars as a product feed: camelCase names, colour label,
    image and description fallbacks, stock badge and rouble price text."""
    labels = F.create_map(*[F.lit(x) for kv in COLOR_LABELS.items() for x in kv])
    return available(cars).select(
        "id", "model", "year", "engine", "transmission",
        F.col("drive_type").alias("driveType"),
        F.col("exterior_color").alias("exteriorColor"),
        F.col("interior_color").alias("interiorColor"),
        F.col("wheel_size").alias("wheelSize"),
        F.col("stock_quantity").alias("stockQuantity"),
        F.col("is_available").alias("isAvailable"),
        F.coalesce(F.try_element_at(labels, F.col("exterior_color")), F.col("exterior_color"))
        .alias("colorLabel"),
        F.when(_blank("image"), F.lit(PLACEHOLDER_IMAGE)).otherwise(F.col("image")).alias("imageUrl"),
        F.when(_blank("description"), F.lit(NO_DESCRIPTION_TEXT)).otherwise(F.col("description"))
        .alias("descriptionText"),
        F.when(F.coalesce(F.col("stock_quantity"), F.lit(0)) <= 0, F.lit(OUT_OF_STOCK_TEXT))
        .otherwise(F.lit(IN_STOCK_TEXT)).alias("stockBadge"),
        rouble_text(F.col("price")).alias("priceText"),
    )
