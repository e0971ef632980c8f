"""Lead intake: checks before matching, customer resolution, appended
messages and bookings, and staff notices.

One run takes the parsed lead rows of one or more kinds. Leads that pass
every check before matching are resolved against the customers once, in
``seq`` order over all the kinds given (they share one customers table).
Accepted contact and typed-request leads become messages, test-drive leads
become bookings; ids follow each table's largest id in ``seq`` order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showroom.functions.json import field as value_of
from showroom.functions.json import field_text, field_type, missing
from showroom.functions.text import leading_integer
from showroom.operators import identity, sequence
from showroom.operators.leads import with_outcome
from showroom.session import stage, stage_table

# Staff notice headings per request type of the typed-request endpoint.
REQUEST_TYPE_LABELS = {
    "credit": "💳 Кредит",
    "leasing": "📄 Лизинг",
    "partner": "🤝 Партнерство",
    "career": "💼 Карьера",
    "corporate": "🏢 Корпоративные продажи",
    "offer": "📝 Получить предложение",
}
# Staff notice headings and line captions.
CONTACT_HEADING = "📩 Новое обращение (Свяжитесь с нами)"
TEST_DRIVE_HEADING = "📝 Новая заявка на тест-драйв"
NO_MODEL_TEXT = "Модель: не указана"
EXTRA_INFO_HEADING = "Дополнительная информация:"

_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"
_PLAIN_INT = r"^\s*[+-]?[0-9]+\s*\z"

# What later steps need of a checked lead.
_CHECKED_COLUMNS = ("seq", "received_at", "kind", "pre", "name", "phone", "email", "message", "notes", "type", "car_id_text",
                    "preferred_date", "preferred_time", "car_id", "car_model", "time_text", "message_json", "data_lines")


@dataclass
class IntakeResult:
    """Per-lead outcomes, new tables, staff notices and matching group sizes."""

    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    notices: DataFrame | None = None
    groups: DataFrame | None = None
    deltas: dict[str, DataFrame] = field(default_factory=dict)


def _too_long() -> Column:
    return ((F.char_length("name") > 100) | (F.char_length("email") > 100)
            | (F.char_length("phone") > 20))


def pre_match(leads: DataFrame, cars: DataFrame) -> DataFrame:
    """Lead rows with ``pre``: the first failing check before matching
    (validation, the named car for test drives, values that do not fit the
    tables), or 'ok'. Adds ``car_id``, ``car_model`` and a normalised
    ``time_text``."""
    d = with_outcome(leads)
    car_sent = ~missing("carId") & (F.col("kind") == "test_drive")
    d = d.withColumn("_car_int", F.when(car_sent, leading_integer(F.col("car_id_text"))))
    known = cars.select(F.col("id").alias("_car_int"), F.col("model").alias("car_model")) \
        .dropDuplicates(["_car_int"]).withColumn("_car_found", F.lit(True))
    d = d.join(known, "_car_int", "left")
    td = F.col("kind") == "test_drive"
    bad_date = ~F.coalesce(F.col("preferred_date").rlike(_DATE)
                           & F.col("preferred_date").try_cast("date").isNotNull(), F.lit(False))
    bad_time = ~F.coalesce(F.col("preferred_time").rlike(_TIME), F.lit(False))
    constraint = _too_long() | (td & ((car_sent & ~F.col("car_id_text").rlike(_PLAIN_INT))
                                      | bad_date | bad_time))
    pre = (F.when(F.col("outcome") != "ok", F.col("outcome"))
           .when(car_sent & F.col("_car_int").isNull(), "bad_car_id")
           .when(car_sent & F.col("_car_found").isNull(), "car_not_found")
           .when(F.coalesce(constraint, F.lit(False)), "constraint")
           .otherwise("ok"))
    time_text = F.when(F.char_length("preferred_time") == 5, F.concat("preferred_time", F.lit(":00"))) \
        .otherwise(F.col("preferred_time"))
    return d.select("*", pre.alias("pre"),
                    F.when(car_sent, F.col("_car_int")).alias("car_id"),
                    time_text.alias("time_text")).drop("_car_found")


def data_entries(v: Column) -> Column:
    """The entries of a typed request's data as ``[(key, value), ...]``: those of
    an object, or the characters of a text or items of a list under 0, 1, ...;
    null for anything else."""
    data, kind = value_of(v, "data"), field_type(v, "data")
    letters = F.transform(F.filter(F.split(field_text(v, "data"), ""), lambda c: c != ""), lambda c: c.cast("variant"))

    def numbered(items: Column) -> Column:
        return F.transform(items, lambda item, i: F.struct(i.cast("string").alias("key"), item.alias("value")))

    return (F.when(kind == "STRING", numbered(letters))
            .when(kind.startswith("ARRAY"), numbered(F.try_variant_get(data, "$", "array<variant>")))
            .when(kind.startswith("OBJECT"), F.map_entries(F.try_variant_get(data, "$", "map<string,variant>"))))


def data_lines(v: Column) -> Column:
    """One bullet per data entry for the staff notice; null without entries."""
    entries = data_entries(v)
    bullets = F.transform(entries, lambda e: F.concat(
        F.lit("  • "), e["key"], F.lit(": "), F.coalesce(e["value"].cast("string"), F.lit("null"))))
    return F.when(F.size(entries) > 0, F.array_join(bullets, "\n"))


def typed_message_json(v: Column) -> Column:
    """Stored text of a typed request: key type with the validated type, then the
    entries of data (a data key type overrides it, a data key message is dropped),
    then key message with the outer message as sent, if the body has that key."""
    empty = F.create_map().cast("map<string,variant>")
    data = F.map_filter(F.map_from_entries(data_entries(v)), lambda k, x: k != "message")
    has_type = F.coalesce(F.array_contains(F.map_keys(data), "type"), F.lit(False))
    head = F.when(has_type, empty).otherwise(F.create_map(F.lit("type"), value_of(v, "type")))
    tail = F.when(field_type(v, "message").isNull(), empty).otherwise(F.create_map(F.lit("message"), value_of(v, "message")))
    return F.to_json(F.map_concat(head, F.coalesce(data, empty), tail))


def run_intake(leads: DataFrame, customers: DataFrame, cars: DataFrame, messages: DataFrame,
               bookings: DataFrame, kinds: tuple[str, ...] = ("contact", "test_drive", "typed_request", "unknown"),
               ) -> IntakeResult:
    """Validate, check, resolve and append the leads of ``kinds``.

    Outcomes: ``(seq, kind, outcome, resolution, customer_id, record_id,
    car_model, message_json)``; outcome is the first failing check,
    identity_conflict, or ok; resolution is created, matched or
    identity_conflict for leads that reached matching.
    """
    typed = F.col("kind") == "typed_request"
    d = stage_table(pre_match(leads.filter(F.col("kind").isin(*kinds)), cars)
                    .withColumn("message_json", F.when(typed, typed_message_json(F.col("v"))))
                    .withColumn("data_lines", F.when(typed, data_lines(F.col("v"))))
                    .select(*_CHECKED_COLUMNS))
    res = identity.resolve_customers(d.filter(F.col("pre") == "ok"), customers)
    ok = F.col("outcome") == "ok"
    is_message = F.col("kind").isin("contact", "typed_request")
    # Decisions and ids are settled without the leads' texts, which join them once.
    decided = stage(d.select("seq", "kind", "pre").join(res.outcomes.withColumnRenamed("outcome", "resolution"), "seq", "left")
                    .withColumn("outcome", F.when(F.col("pre") != "ok", F.col("pre"))
                                .when(F.col("resolution") == "identity_conflict", "identity_conflict")
                                .otherwise("ok")).withColumn("_message", is_message).drop("kind", "pre"), "intake-decided")
    ranked = sequence.rank_in_order(decided.filter(ok).select("seq", "_message"), ["_message"], out="_rank")
    before = F.when(F.col("_message"), sequence.high_water_mark(messages)).otherwise(sequence.high_water_mark(bookings))
    ids = ranked.select("seq", (before + F.col("_rank")).cast("bigint").alias("record_id"))
    done = stage_table(d.join(decided.drop("_message").join(ids, "seq", "left"), "seq"))
    accepted = done.filter(ok)
    new_messages = accepted.filter(is_message).select(
        F.col("record_id").alias("id"), "customer_id", "name", "phone", "email",
        F.when(F.col("kind") == "typed_request", F.col("message_json")).otherwise(F.col("message")).alias("message"),
        F.lit("new").alias("status"), F.lit(None).cast("string").alias("response"),
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
    new_bookings = accepted.filter(F.col("kind") == "test_drive").select(
        F.col("record_id").alias("id"), "customer_id", "car_id",
        F.col("preferred_date").cast("date").alias("preferred_date"),
        F.col("time_text").alias("preferred_time"), F.lit("pending").alias("status"),
        F.when(~F.coalesce(F.col("notes") == "", F.lit(True)), F.col("notes")).alias("notes"),
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
    new_messages = new_messages.select(*[F.col(c).cast(messages.schema[c].dataType) for c in messages.columns])
    new_bookings = new_bookings.select(*[F.col(c).cast(bookings.schema[c].dataType) for c in bookings.columns])
    tables = {
        "customers": res.customers,
        "contact_requests": messages.unionByName(new_messages),
        "test_drive_requests": bookings.unionByName(new_bookings),
    }
    deltas = {"customers": res.changed, "contact_requests": new_messages, "test_drive_requests": new_bookings}
    outcomes = done.select(
        "seq", "kind", "outcome", "resolution",
        F.when(ok, F.col("customer_id")).alias("customer_id"), "record_id",
        F.when(ok, F.col("car_model")).alias("car_model"),
        F.when(ok, F.col("message_json")).alias("message_json"))
    return IntakeResult(outcomes, tables, staff_notices(accepted), res.groups, deltas)


def _line(caption: str, col: str) -> Column:
    return F.concat(F.lit(caption), F.col(col).cast("string"))


def staff_notices(accepted: DataFrame) -> DataFrame:
    """One multi-line notice per accepted lead, by its kind's template.
    Optional lines are left out entirely (null lines are skipped)."""
    labels = F.create_map(*[F.lit(x) for kv in REQUEST_TYPE_LABELS.items() for x in kv])
    contact = F.concat_ws("\n", F.lit(CONTACT_HEADING), _line("ID: ", "record_id"),
                          _line("Имя: ", "name"), _line("Телефон: ", "phone"),
                          _line("Email: ", "email"), _line("Сообщение: ", "message"))
    model = F.when(F.col("car_id").isNotNull(),
                   F.concat(F.lit("Модель: "), F.col("car_model"), F.lit(" (ID: "),
                            F.col("car_id_text"), F.lit(")"))).otherwise(F.lit(NO_MODEL_TEXT))
    test_drive = F.concat_ws("\n", F.lit(TEST_DRIVE_HEADING), _line("ID заявки: ", "record_id"), model,
                             _line("Имя: ", "name"), _line("Телефон: ", "phone"),
                             _line("Email: ", "email"),
                             F.concat(F.lit("Дата/время: "), F.col("preferred_date"), F.lit(" "),
                                      F.col("preferred_time")),
                             F.when(F.coalesce(F.col("notes") != "", F.lit(False)),
                                    _line("Комментарий: ", "notes")))
    extra = F.concat(F.lit("\n" + EXTRA_INFO_HEADING + "\n"), F.col("data_lines"))
    typed = F.concat_ws("\n", F.try_element_at(labels, F.col("type")), _line("ID: ", "record_id"),
                        _line("Имя: ", "name"), _line("Телефон: ", "phone"), _line("Email: ", "email"),
                        extra,
                        F.when(F.coalesce(F.col("message") != "", F.lit(False)),
                               F.concat(F.lit("\nСообщение: "), F.col("message"))))
    text = (F.when(F.col("kind") == "contact", contact)
            .when(F.col("kind") == "test_drive", test_drive).otherwise(typed))
    return accepted.select("seq", "kind", F.col("record_id"), "customer_id", text.alias("notice"))
