"""Text-to-number rules for the feed's measures.

Every measure arrives as text. A text is a whole number when, with surrounding
white space removed, it is an optional sign followed by decimal digits and its
value fits a 32-bit signed integer; anything else (``n/d``, ``12,5``, ``1.0``,
``-``, empty, out of range) is missing.

Spark's own ``try_cast(text AS INT)`` follows exactly that rule (it strips
ASCII white space and control characters around the digits and rejects
fractions, exponents and overflow), and it is much cheaper than a regular
expression, so whole numbers use it directly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_CHARS = "0123456789+-. \t\n\r\f"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32_value(c) -> Column:
    """The 32-bit integer value of a text column, or null when it is not one."""
    return _col(c).try_cast("int")


def strict_int32_value(c, label: str) -> Column:
    """Like :func:`int32_value`, but a present text that is not a number makes
    the query fail with an error naming the column and the text."""
    text = _col(c)
    value = int32_value(text)
    return F.when(
        text.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"{label} is not a 32-bit integer: '"), text, F.lit("'"))),
    ).otherwise(value)


def decimal_value(c) -> Column:
    """The double value of a text column written with an optional sign and a
    dot as decimal separator, or null otherwise (``12,5`` and ``-`` are null)."""
    text = _col(c)
    # try_cast also reads exponents, NaN and Infinity; a text made only of
    # digits, signs, dots and white space can only be a plain decimal.
    plain = F.translate(text, _DECIMAL_CHARS, "") == ""
    return F.when(plain, text.try_cast("double"))
