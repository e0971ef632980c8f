"""Price display in the Russian locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"
ROUBLE = "\u20bd"


def rouble_text(price: Column) -> Column:
    """Price as the catalog prints it: '5 490 000 ₽', '1 234,5 ₽'.

    Thousands are grouped with U+00A0, up to two decimals follow a comma with
    trailing zeros dropped, then U+00A0 and the rouble sign.
    """
    grouped = F.call_function("format_number", price, F.lit("#,##0.##"))
    return F.concat(F.translate(grouped, ",.", NBSP + ","), F.lit(NBSP + ROUBLE))
