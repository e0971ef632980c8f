"""Arrival-order scans that stay parallel when one key is hot.

Change batches are applied in ``seq`` order, which calls for ranks, running
totals and "previous value" per key. A plain window partitioned by the key
puts every row of a hot key (the promoted car, a placeholder phone) into one
task, and a window with no key puts the whole table there. Instead each scan
is done in two levels:

0. the input is staged (written once and read back), since both levels
   read it;
1. rows are cut into fixed ``seq`` ranges (buckets); the window runs per
   (key, bucket), so no task holds more than ``width`` rows of one key;
2. each (key, bucket) is reduced to one summary row, and a second window over
   those summaries (one row per non-empty bucket) carries the scan across
   bucket boundaries; the carry is joined back on (key, bucket).

All helpers are exact. ``width`` trades task size against the number of
summary rows; 1,000,000 keeps both small at any realistic scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showroom.session import stage

DEFAULT_WIDTH = 1_000_000

_B = "__seq_bucket"


def _bucketed(df: DataFrame, seq: str, width: int) -> DataFrame:
    return df.withColumn(_B, F.floor(F.col(seq) / F.lit(width)))


def running_total(df: DataFrame, value: Column, keys: Sequence[str] = (), seq: str = "seq",
                  out: str = "running", width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows with the same ``keys`` and
    ``seq`` at or before this row's. Keys must be non-null."""
    keys = list(keys)
    d = stage(_bucketed(df, seq, width).withColumn("__val", value.cast("bigint")), "running-total")
    inner = F.sum("__val").over(Window.partitionBy(*keys, _B).orderBy(seq)
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = d.groupBy(*keys, _B).agg(F.sum("__val").alias("__bt"))
    carry = totals.select(
        *keys, _B,
        F.coalesce(F.sum("__bt").over(Window.partitionBy(*keys).orderBy(_B)
                                     .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__carry"))
    return (d.withColumn("__inner", inner)
            .join(carry, [*keys, _B], "left")
            .withColumn(out, F.col("__inner") + F.coalesce(F.col("__carry"), F.lit(0)))
            .drop("__val", "__inner", "__carry", _B))


def rank_in_order(df: DataFrame, keys: Sequence[str] = (), seq: str = "seq", out: str = "rank",
                  width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out`` = 1, 2, ... by ``seq`` within ``keys`` (or over all rows)."""
    return running_total(df, F.lit(1), keys, seq, out, width)


def running_min(df: DataFrame, value: Column, keys: Sequence[str] = (), seq: str = "seq",
                out: str = "running_min", width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out`` = minimum of ``value`` over rows with the same keys up to this one."""
    keys = list(keys)
    d = stage(_bucketed(df, seq, width).withColumn("__val", value), "running-min")
    inner = F.min("__val").over(Window.partitionBy(*keys, _B).orderBy(seq)
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    mins = d.groupBy(*keys, _B).agg(F.min("__val").alias("__bm"))
    carry = mins.select(
        *keys, _B,
        F.min("__bm").over(Window.partitionBy(*keys).orderBy(_B)
                          .rowsBetween(Window.unboundedPreceding, -1)).alias("__carry"))
    return (d.withColumn("__inner", inner)
            .join(carry, [*keys, _B], "left")
            .withColumn(out, F.least(F.col("__inner"), F.col("__carry")))
            .drop("__val", "__inner", "__carry", _B))


def previous_value(df: DataFrame, value: str, keys: Sequence[str], seq: str = "seq",
                   out: str = "previous", width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out`` = ``value`` of the row just before this one (by ``seq``)
    with the same keys; null for the first row of a key."""
    keys = list(keys)
    d = stage(_bucketed(df, seq, width), "previous-value")
    w = Window.partitionBy(*keys, _B).orderBy(seq)
    d = d.withColumn("__lag", F.lag(value).over(w)).withColumn("__first", F.row_number().over(w) == 1)
    last = d.groupBy(*keys, _B).agg(F.max_by(F.col(value), F.col(seq)).alias("__last"))
    carry = last.select(*keys, _B,
                        F.lag("__last").over(Window.partitionBy(*keys).orderBy(_B)).alias("__carry"))
    return (d.join(carry, [*keys, _B], "left")
            .withColumn(out, F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__lag")))
            .drop("__lag", "__first", "__carry", _B))


def last_event(df: DataFrame, events: DataFrame, keys: Sequence[str], seq: str = "seq",
               out: str = "last", width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out`` = the ``event`` of the latest of ``events (keys, seq, event)``
    with the same keys whose ``seq`` is smaller than the row's; null if none."""
    keys = list(keys)
    marks = events.select(*keys, seq, F.struct(F.col(seq).alias("at"), "event").alias("__event"))
    both = df.withColumn("__row", F.lit(True)).unionByName(marks, allowMissingColumns=True)
    d = stage(_bucketed(both, seq, width), "last-event")
    w = Window.partitionBy(*keys, _B).orderBy(F.col(seq), F.col("__row").isNull())
    inner = F.max("__event").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carry = d.groupBy(*keys, _B).agg(F.max("__event").alias("__last")).select(
        *keys, _B, F.max("__last").over(Window.partitionBy(*keys).orderBy(_B)
                                       .rowsBetween(Window.unboundedPreceding, -1)).alias("__carry"))
    return (d.withColumn("__inner", inner).filter("__row").join(carry, [*keys, _B], "left")
            .withColumn(out, F.coalesce("__inner", "__carry")["event"])
            .drop("__row", "__event", "__inner", "__carry", _B))


def assign_ids(df: DataFrame, table: DataFrame, accepted: Column, seq: str = "seq",
               out: str = "id", width: int = DEFAULT_WIDTH) -> DataFrame:
    """Give accepted rows new ids: the table's largest id plus 1, 2, ... in
    ``seq`` order; other rows get null.

    The high-water mark is a single aggregate read back as one number.
    """
    high = high_water_mark(table)
    ranked = running_total(df.withColumn("__acc", accepted),
                           F.when(F.col("__acc"), 1).otherwise(0), (), seq, "__rank", width)
    return (ranked
            .withColumn(out, F.when(F.col("__acc"), F.lit(high) + F.col("__rank")).cast("bigint"))
            .drop("__acc", "__rank"))


def high_water_mark(table: DataFrame, col: str = "id") -> int:
    """Largest value of ``col`` (0 for an empty table)."""
    value = table.agg(F.max(col)).first()[0]
    return int(value or 0)


def dense_ranks(rows: DataFrame, group: str, order: str, out: str = "rank") -> DataFrame:
    """Add ``out`` = 1, 2, ... without gaps by ``order`` within each ``group``.

    Works for sparse values, where ``running_total`` would have as many buckets
    as rows: rows are range-partitioned and sorted, and only each partition's
    counts are added up across partitions. ``rows`` must have no other order.
    """
    place = F.monotonically_increasing_id()
    d = stage(rows.repartitionByRange(group, order).sortWithinPartitions(group, order), "sorted-rows")
    d = stage(d.withColumn("__part", F.spark_partition_id()).withColumn("__place", place), "placed-rows")
    parts = d.groupBy(group, "__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__place").alias("__first"))
    before = F.sum("__n").over(Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(group, "__part", (F.coalesce(before, F.lit(0)) - F.col("__first") + 1).alias("__shift"))
    return (d.join(parts, [group, "__part"]).withColumn(out, F.col("__place") + F.col("__shift"))
            .drop("__part", "__place", "__shift"))
