"""Finding and erasing the personal data of customers who are to be deleted.

A customer is named in a row by reference (an id column) or by value: their
email or phone stands somewhere in a text. Values are found by equality, not by
trying every customer on every text. The stored emails and phones have few
forms: so many characters before and after the ``@``, or so many digits and
separators. Every text gives the pieces that have one of these forms, and the
pieces are joined with the values. The work grows with the texts and the
customers, not with their product. What is found is written as tables of known
size, so that a few persons are sent to the texts and not all texts to them.

Erased text is replaced by a block character. A person's own email and phone must
stay unique, so they are spelled as the id in block characters, which no value
searched for contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showroom.functions.text import WS
from showroom.session import stage_table

MARK = "█"
_DIGITS, _BLOCKS = "0123456789", "▀▁▂▃▄▅▆▇▉▊"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PHONE_LETTER = rf"[0-9+()\-{WS}]"


def personal_values(persons: DataFrame) -> DataFrame:
    """``(customer_id, kind, value)`` for each email, in lower case, and phone of
    ``persons``; empty ones are left out."""
    emails = persons.select(F.col("id").alias("customer_id"), F.lit("email").alias("kind"), F.translate("email", _UPPER, _LOWER).alias("value"))
    phones = persons.select(F.col("id").alias("customer_id"), F.lit("phone").alias("kind"), F.col("phone").alias("value"))
    return emails.unionByName(phones).filter("value <> ''")


def _cutters(values: DataFrame) -> list:
    """Functions that cut a text into an array of ``(kind, text)``, which together
    find every value. There are as many forms as lengths; column widths bound them."""
    one_at = (F.col("kind") == "email") & (F.regexp_count("value", F.lit("@")) == 1)
    forms = values.select(
        "kind", F.when(one_at, F.instr("value", "@") - 1).alias("before"), F.char_length("value").alias("size"),
        F.col("value").rlike(rf"^{_PHONE_LETTER}+\z").alias("dialled")).distinct().collect()
    around = [F.struct(F.lit(f.before).alias("before"), F.lit(f.size - f.before - 1).alias("after")) for f in forms if f.before is not None]
    cutters = []
    if around:
        def emails(text: Column) -> Column:
            parts = F.split(text, "@")
            sides = F.zip_with(F.slice(parts, F.lit(1), F.size(parts) - 1), F.slice(parts, F.lit(2), F.size(parts) - 1), lambda a, b: F.transform(
                F.array(*around), lambda f: _piece("email", F.concat(F.right(a, f["before"]), F.lit("@"), F.left(b, f["after"])))))
            return F.flatten(sides)
        cutters.append(emails)
    dialled = [f for f in forms if f.before is None and f.dialled]
    if dialled:
        # Texts are searched once for runs of such letters, and only these are cut.
        runs = F.lit(f"{_PHONE_LETTER}{{{min(f.size for f in dialled)},}}+")
        cutters.append(lambda text: F.flatten(F.transform(F.regexp_extract_all(text, runs, F.lit(0)), lambda run: F.flatten(F.array(*[
            _windows(f.kind, run, f.size) for f in dialled])))))
    for f in forms:
        if f.before is None and not f.dialled:
            cutters.append(_sliding(f.kind, f".{{{f.size}}}"))
    return cutters


def _windows(kind: str, run: Column, size: int) -> Column:
    """All pieces of ``size`` letters of ``run``, overlapping ones too."""
    starts = F.when(F.char_length(run) >= size, F.sequence(F.lit(1), F.char_length(run) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda start: _piece(kind, F.substring(run, start, F.lit(size))))


def _sliding(kind: str, pattern: str):
    """Cuts a text into all runs of ``pattern``, overlapping ones too."""
    def cut(text: Column) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(f"(?s)(?=({pattern}))"), F.lit(1)), lambda found: _piece(kind, found))
    return cut


def _piece(kind: str, text: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), text.alias("text"))


def find_values(tables: dict[str, DataFrame], keys: dict[str, str], values: DataFrame) -> DataFrame:
    """Where ``values`` stand in any text column: ``(table_name, id, customer_id,
    text)``, with the text as it is spelled there."""
    values = stage_table(values)
    cutters = _cutters(values)
    found = values.select(F.lit("").alias("table_name"), F.col("customer_id").alias("id"), "kind", F.col("value").alias("text")).limit(0)
    for name, rows in tables.items():
        texts = F.array_compact(F.array(*[c for c, kind in rows.dtypes if kind == "string"]))
        for cut in cutters:
            pieces = F.explode(F.array_distinct(F.flatten(F.transform(texts, cut))))
            found = found.unionByName(rows.select(F.lit(name).alias("table_name"), F.col(keys[name]).alias("id"), pieces.alias("_piece"))
                                      .select("table_name", "id", "_piece.kind", "_piece.text"))
    spelled = F.when(F.col("kind") == "email", F.translate("text", _UPPER, _LOWER)).otherwise(F.col("text"))
    return found.withColumn("value", spelled).join(values, ["kind", "value"]).select("table_name", "id", "customer_id", "text").distinct()


def erase_persons(tables: dict[str, DataFrame], references: dict[str, DataFrame], persons: DataFrame,
                  keys: dict[str, str]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Every trace of ``persons`` (rows of the customers table) and the tables
    without their data.

    ``references`` holds ``(id, customer_id)`` per table, for rows that name a
    customer; ``keys`` names each table's key column. Traces are ``(customer_id,
    table_name, id, by_reference, by_value)``. The new tables keep all rows, keys,
    references, amounts and dates. Emails and phones of the persons are erased
    everywhere, their names and addresses in rows that refer to them.
    """
    spots = stage_table(find_values(tables, keys, personal_values(persons)))
    known = persons.select(F.col("id").alias("customer_id"), F.col("name").alias("_name"), F.col("address").alias("_address"))
    traces = spots.select("customer_id", "table_name", "id", F.lit(False).alias("by_reference"), F.lit(True).alias("by_value"))
    after = {}
    for name, rows in tables.items():
        own = None
        if name in references:
            own = stage_table(references[name].distinct().join(known, "customer_id"))
            traces = traces.unionByName(own.select("customer_id", F.lit(name).alias("table_name"), "id", F.lit(True).alias("by_reference"),
                                                   F.lit(False).alias("by_value")))
        after[name] = _erased(rows, keys[name], spots.filter(F.col("table_name") == name), own, name == "customers")
    traces = traces.groupBy("customer_id", "table_name", "id").agg(
        F.bool_or("by_reference").alias("by_reference"), F.bool_or("by_value").alias("by_value"))
    return traces, after


def _erased(rows: DataFrame, key: str, spots: DataFrame, own: DataFrame | None, is_person: bool) -> DataFrame:
    held = spots.select("id", "text")
    if own is not None:
        held = held.unionByName(own.select("id", F.explode(F.array("_name", "_address")).alias("text")).filter("text <> ''"))
    # Longest first, so that no part of a longer text is left beside a shorter one's mark.
    listed = F.sort_array(F.collect_set(F.struct(F.char_length("text").alias("size"), "text")), asc=False)
    held = held.groupBy(F.col("id").alias(key)).agg(listed.alias("_held"))
    cleared = {c: F.when(F.col("_held").isNull(), F.col(c)).otherwise(F.aggregate(
        "_held", F.col(c), lambda text, spot: F.replace(text, spot["text"], F.lit(MARK)))) for c, kind in rows.dtypes if kind == "string"}
    joined = rows.join(held, key, "left")
    if is_person:
        joined = joined.join(own.select(F.col("id").alias(key), F.lit(True).alias("_gone")), key, "left")
        unique = F.concat(F.lit(MARK), F.translate(F.col(key).cast("string"), _DIGITS, _BLOCKS))
        cleared |= {c: F.when(F.col("_gone"), unique).otherwise(cleared[c]) for c in ("email", "phone")}
    return joined.select(*[cleared.get(c, F.col(c)).alias(c) for c in rows.columns])
