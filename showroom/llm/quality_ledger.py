"""Quality rules whose outcomes are kept in a ledger of failure bits.

``rule_ledger`` measures every text once and stores the measurements together
with one bit per failed rule. A policy is a named, versioned set of rules:
``apply_policy`` keeps the rows none of whose bits it forbids, and
``ablations`` tells from the stored bits alone how many rows each rule rejects,
and how many only that rule rejects. Changing a policy never reads the texts
again.

Everything is built-in column functions within one pass over the rows; nothing
is shuffled but the ablation's counts, of which there are at most as many as
combinations of bits.

Cases: a null or empty text has no words and fails the rule on few words;
repeated rows are judged alike; an empty table gives an empty ledger; columns
other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[^\x20\x09-\x0D]+"

# Each rule's bit and the condition under which a text fails it. Integer
# arithmetic keeps the thresholds exact.
RULES = {
    "few_words": (1 << 0, "n_words < 50"),
    "repeated_words": (1 << 1, "100 * n_repeat_words > 50 * n_words"),
    "symbols": (1 << 2, "2 * n_symbols > n_words"),
    "repeated_lines": (1 << 3, "10 * n_dup_lines > 3 * n_lines"),
    "short_words": (1 << 4, "word_chars < 2 * n_words"),
    "long_words": (1 << 5, "word_chars > 20 * n_words"),
}
BASE = ("few_words", "repeated_words")
POLICIES = {"base-1": BASE, "web-1": (*BASE, "symbols", "repeated_lines", "short_words", "long_words")}


def mask(rules) -> int:
    return reduce(lambda bits, name: bits | RULES[name][0], rules, 0)


def _repeated_words() -> Column:
    """Words that lie in a 3-word window found at least twice in the text.

    Windows are compared by 64-bit hash. Sorting (hash, position) pairs puts
    equal windows side by side; each repeated window then adds the words that
    the one before it has not covered. Only texts with repeats are sorted.
    """
    equal = F.filter("_sorted", lambda x, i: (F.get("_sorted", i - 1)["h"] == x["h"])
                     | (F.get("_sorted", i + 1)["h"] == x["h"]))
    at = F.sort_array(F.transform(equal, lambda x: x["i"]))
    covered = F.aggregate(
        at, F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n")))
    return F.when(F.size("_sorted") > 0, covered["n"]).otherwise(F.lit(0).cast("long"))


def measure(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """``(<key>, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words)``."""
    text = F.coalesce("text", F.lit(""))
    split = documents.select(
        key, F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)).alias("_words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)).alias("_lines"))
    windows = F.transform(F.sequence(F.lit(0), F.size("_words") - 3), lambda i: F.xxhash64(
        F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))
    hashed = split.select(
        key, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"), "n_symbols",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_words") >= 3, windows).otherwise(F.array().cast("array<bigint>")).alias("_windows"))
    pairs = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = hashed.withColumn("_sorted", F.when(repeats, pairs)).drop("_windows")
    return ordered.withColumn("n_repeat_words", _repeated_words()).drop("_sorted")


def rule_ledger(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """The measurements and ``failed``, the bits of the rules a text fails."""
    bits = [F.when(F.expr(test), F.lit(bit)).otherwise(F.lit(0)) for bit, test in RULES.values()]
    return measure(documents, key).withColumn("failed", reduce(lambda a, b: a.bitwiseOR(b), bits))


def apply_policy(ledger: DataFrame, policy: str, out: str = "kept") -> DataFrame:
    return ledger.withColumn(out, F.col("failed").bitwiseAND(mask(POLICIES[policy])) == 0)


def keep_good(documents: DataFrame, policy: str = "web-1") -> DataFrame:
    """The rows that the policy keeps, all columns unchanged.

    Rows are let through by a generator, not a filter: the optimiser would move
    a filter below the measurements and repeat them for each use.
    """
    whole = documents.select(F.struct("*").alias("_row"), "text")
    judged = apply_policy(rule_ledger(whole, "_row"), policy)
    return judged.select(F.inline(F.when(F.col("kept"), F.array("_row"))))


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """``(rule, rejected, only_this)``: rows each rule of the policy rejects,
    and rows that would be kept without it."""
    bits = F.col("failed").bitwiseAND(mask(POLICIES[policy])).alias("bits")
    counted = ledger.groupBy(bits).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(RULES[name][0]).alias("bit")) for name in POLICIES[policy]])
    return (counted.select("bits", "n", F.inline(rules)).groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("rejected"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("only_this")))
