"""Text rules of the web forms, as Spark column expressions.

The forms run in JavaScript, whose ``\\s`` and ``trim`` cover Unicode spaces and
whose ``$`` means the very end of the text. Java regular expressions differ on
all three, so the classes below are spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JavaScript white space: U+0009-000D, U+0020, U+00A0, U+1680, U+2000-200A,
# U+2028, U+2029, U+202F, U+205F, U+3000, U+FEFF.
WS = r"\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"
WS_CLASS = f"[{WS}]"

# Contact formats checked by every intake endpoint: an email is non-space,
# non-@ text, '@', the same, a dot, the same; a phone is an optional '+' and
# ten or more digits, spaces, hyphens or parentheses.
# Visible ASCII comes first in the email's class, as most characters are settled there.
_EMAIL_CHARS = rf"[!-?A-~[^@{WS}]]+"
EMAIL_PATTERN = rf"^{_EMAIL_CHARS}@{_EMAIL_CHARS}\.{_EMAIL_CHARS}\z"
PHONE_PATTERN = rf"^\+?[0-9{WS}\-()]{{10,}}\z"

# Text that begins, after optional white space and sign, with base-10 digits.
LEADING_INTEGER = rf"^{WS_CLASS}*([+-]?[0-9]+)"


def js_trim(col: Column | str) -> Column:
    """Strip JavaScript white space from both ends."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col,
                            rf"^{WS_CLASS}+|{WS_CLASS}+\z", "")


def is_blank(col: Column) -> Column:
    """True for text that is empty or only white space (null stays null)."""
    return col.rlike(rf"^{WS_CLASS}*\z")


def valid_email(col: Column) -> Column:
    return F.coalesce(col.rlike(EMAIL_PATTERN), F.lit(False))


def valid_phone(col: Column) -> Column:
    return F.coalesce(col.rlike(PHONE_PATTERN), F.lit(False))


def leading_integer(col: Column) -> Column:
    """parseInt-style leading base-10 integer as bigint; null when absent or too large."""
    digits = F.regexp_extract(col, LEADING_INTEGER, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def code_points(col: Column) -> Column:
    """Length in Unicode code points, as the database's character limits count."""
    return F.char_length(col)
