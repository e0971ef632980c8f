"""Reading JSON request bodies with JavaScript's rules.

Bodies are parsed once into a variant. A field's JSON type is kept, because the
endpoints treat a value as missing by JavaScript falsiness: null, '', false and
the number 0 are missing, while the text "0" is present.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_SPACE = r"[ \t\n\r]"
_NUMERIC_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_object(body: Column | str) -> Column:
    """The body as a variant when it is one complete JSON object, else null.

    The parser skips whatever follows the first value. Reading the text as the
    only item of an array makes it look further: anything after the object then
    adds an item, breaks the array or closes it early. What closes an array early
    breaks an object, so a text with a closing bracket is read as an object's only value as well.
    """
    body = _c(body)
    framed = body.rlike(rf"^{_JSON_SPACE}*\{{") & body.rlike(rf"\}}{_JSON_SPACE}*\z")
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull()
    closed = ~body.contains("]") | F.try_parse_json(F.concat(F.lit('{"b":'), body, F.lit("}"))).isNotNull()
    return F.when(framed & alone & closed, F.try_variant_get(listed, "$[0]", "variant"))


_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"


def numbers_as_sent(body: Column | str) -> Column:
    """The body as a variant whose numbers are strings, spelled as they were sent."""
    quoted = F.regexp_replace(_c(body), rf'\G((?:[^"0-9\-]++|{_STRING})*+)({_NUMBER})', '$1"$2"')
    return F.try_parse_json(quoted)


def _path(key: str) -> str:
    return f"$.{key}" if key.replace("_", "").isalnum() else f"$['{key}']"


def field(v: Column, key: str) -> Column:
    """The value under ``key`` as a variant; null when absent."""
    return F.try_variant_get(v, _path(key), "variant")


def field_type(v: Column, key: str) -> Column:
    """JSON type of the value under ``key``: STRING, BIGINT, DECIMAL(..), BOOLEAN, VOID, OBJECT<..>."""
    return F.schema_of_variant(field(v, key))


def field_text(v: Column, key: str) -> Column:
    """The value as text: strings as they are, numbers and booleans as their JSON
    text, objects and arrays as JSON; null when absent or JSON null."""
    return F.try_variant_get(v, _path(key), "string")


def field_as(v: Column, key: str, type_name: str) -> Column:
    """The value cast to a Spark type, null when it does not convert."""
    return F.try_variant_get(v, _path(key), type_name)


def is_numeric_type(type_col: Column) -> Column:
    cond = F.lit(False)
    for prefix in _NUMERIC_PREFIXES:
        cond = cond | type_col.startswith(prefix)
    return cond


def is_missing(v: Column, key: str) -> Column:
    """JavaScript falsiness of the field: absent, null, '', false or 0."""
    kind = field_type(v, key)
    text = field_text(v, key)
    return (
        kind.isNull()
        | (kind == "VOID")
        | ((kind == "STRING") & (text == ""))
        | ((kind == "BOOLEAN") & (text == "false"))
        | (is_numeric_type(kind) & (field_as(v, key, "double") == 0))
    )


def is_present(v: Column, key: str) -> Column:
    """Sent and not JSON null (an empty string counts as present)."""
    kind = field_type(v, key)
    return kind.isNotNull() & (kind != "VOID")


# Column form: extract the JSON type and text of each needed key once, then
# build checks on those columns. Each check references the extracted columns
# instead of re-reading the variant, which keeps generated code small.


def type_col(key: str) -> str:
    return f"_jt_{key}"


def text_col(key: str) -> str:
    return f"_js_{key}"


def extract(df, keys, v: str = "v"):
    """Add the JSON type and text of each body key as plain columns."""
    cols = []
    for key in keys:
        cols.append(field_type(F.col(v), key).alias(type_col(key)))
        cols.append(field_text(F.col(v), key).alias(text_col(key)))
    return df.select("*", *cols)


def jtype(key: str) -> Column:
    return F.col(type_col(key))


def text(key: str) -> Column:
    return F.col(text_col(key))


def missing(key: str) -> Column:
    """JavaScript falsiness of an extracted key: absent, null, '', false or 0."""
    kind, value = jtype(key), text(key)
    return (kind.isNull() | (kind == "VOID")
            | ((kind == "STRING") & (value == ""))
            | ((kind == "BOOLEAN") & (value == "false"))
            | (is_numeric_type(kind) & (value.try_cast("double") == 0)))


def present(key: str) -> Column:
    """An extracted key was sent and is not JSON null."""
    return jtype(key).isNotNull() & (jtype(key) != "VOID")
