"""Loading all stored tables into a new, empty store.

Rows that the schema forbids are refused: those that break a column rule, share
a value that must be unique, or refer to a row that is absent or refused itself.
Parents are decided before the tables that refer to them. The rest get ids 1, 2,
... in the order of their old ones, and references follow their rows.

Only ids and the few refusals are shuffled to decide; whole rows move once, when
their references are replaced. Repeats and refusals are written as tables of known
size, so that few of them are sent to the rows and not the rows to them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showroom.operators.quality import COLUMN_RULES, FOREIGN_KEYS, UNIQUE_KEYS, _violations
from showroom.operators.sequence import dense_ranks
from showroom.session import stage, stage_table

REASONS = ("bad_column", "repeated_key", "orphan")  # the first that applies counts
PARENTS = tuple(dict.fromkeys(parent for *_, parent in FOREIGN_KEYS))
#: Other names by which the activity log calls a table.
LOGGED_AS = {"orders": "car_orders"}


def without_copies(table: DataFrame) -> DataFrame:
    """Exact repeats of a row once. Rows with an id of their own aren't shuffled."""
    repeated = stage_table(table.groupBy("id").count().filter("count > 1").select("id"))
    return table.join(repeated, "id", "left_anti").unionByName(table.join(repeated, "id", "left_semi").distinct())


def _refused(name: str, rows: DataFrame) -> list[DataFrame]:
    """``(id, reason)`` of rows that are at fault by themselves."""
    found = [_violations(name, rows).select("id", F.lit(0).alias("reason"))]
    for column in UNIQUE_KEYS[name]:
        shared = rows.filter(F.col(column).isNotNull()).groupBy(column).count().filter("count > 1").select(column)
        found.append(rows.select(*{"id", column}).join(stage_table(shared), column, "left_semi").select("id", F.lit(1).alias("reason")))
    return found


def load_outcomes(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, old_id, outcome, new_id)`` for every row of ``tables``
    (without copies)."""
    decided: dict[str, DataFrame] = {}
    for name in sorted(COLUMN_RULES, key=lambda name: name not in PARENTS):
        rows, found = tables[name], _refused(name, tables[name])
        for child, column, parent in FOREIGN_KEYS:
            if child == name:
                loaded = decided[parent].filter("reason IS NULL").select(F.col("id").alias(column))
                found.append(rows.filter(F.col(column).isNotNull()).select("id", column).join(loaded, column, "left_anti")
                             .select("id", F.lit(2).alias("reason")))
        first = reduce(DataFrame.unionByName, found).groupBy("id").agg(F.min("reason").alias("reason"))
        decided[name] = stage(rows.select("id").distinct().join(first, "id", "left"), f"decided-{name}")
    every = reduce(DataFrame.unionByName, [rows.withColumn("table_name", F.lit(name)) for name, rows in decided.items()])
    ranked = dense_ranks(every.filter("reason IS NULL").select("table_name", "id"), "table_name", "id", "new_id")
    reasons = F.array(*map(F.lit, REASONS))
    refused = every.filter("reason IS NOT NULL").select("table_name", F.col("id").alias("old_id"), F.get(reasons, "reason").alias("outcome"),
                                                        F.lit(None).cast("bigint").alias("new_id"))
    return ranked.select("table_name", F.col("id").alias("old_id"), F.lit("loaded").alias("outcome"), "new_id").unionByName(refused)


def loaded_table(name: str, rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The loaded rows of one table under their new ids and references."""
    ids = outcomes.filter("outcome = 'loaded'")

    def of(table: str, column: str) -> DataFrame:
        return ids.filter(F.col("table_name") == table).select(F.col("old_id").alias(column), F.col("new_id").alias(f"_new_{column}"))

    # Ids are looked up apart from the rest of the row; those loaded are unique.
    references = [(column, parent) for child, column, parent in FOREIGN_KEYS if child == name]
    changed = ["id", *[column for column, _ in references]]
    logged = ["table_name", "record_id"] if name == "activity_logs" else []
    found = rows.select(*changed, *logged)
    for column, parent in references:
        found = found.join(of(parent, column), column, "left")
    if logged:
        changed.append("record_id")
        named = F.coalesce(*[F.when(F.col("table_name") == said, F.lit(table)) for said, table in LOGGED_AS.items()], "table_name")
        target = ids.select(F.col("table_name").alias("_table"), F.col("old_id").alias("record_id"), F.col("new_id").alias("_new_record_id"))
        found = found.withColumn("_table", named).join(target, ["_table", "record_id"], "left")
    found = found.join(of(name, "id"), "id").select("id", *[f"_new_{c}" for c in changed])
    return rows.join(found, "id").select(*[F.col(f"_new_{c}").alias(c) if c in changed else F.col(c) for c in rows.columns])


def quarantine(tables: dict[str, DataFrame], outcomes: DataFrame) -> DataFrame:
    """``(table_name, old_id, reason, row)`` of refused rows, the row as JSON."""
    refused = stage_table(outcomes.filter("outcome != 'loaded'").select("table_name", F.col("old_id").alias("id"), F.col("outcome").alias("reason")))
    found = []
    for name, rows in tables.items():
        own = refused.filter(F.col("table_name") == name).select("id", "reason")
        whole = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("row")
        found.append(rows.join(own, "id").select(F.lit(name).alias("table_name"), F.col("id").alias("old_id"), "reason", whole))
    return reduce(DataFrame.unionByName, found)
