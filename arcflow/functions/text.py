"""Text renderings of results."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The one-line state summary printed per name; the accent of "Saturé" is the
# composed character U+00E9.
STATE_SUMMARY_FORMAT = "Inconnu : %d / Fluide : %d / Dense : %d / Saturé : %d"


def state_summary(n_unknown, n_fluid, n_dense, n_saturated) -> Column:
    """``Inconnu : a / Fluide : b / Dense : c / Saturé : d``."""
    return F.format_string(
        STATE_SUMMARY_FORMAT, _col(n_unknown), _col(n_fluid), _col(n_dense), _col(n_saturated)
    )


def decimal_comma_display(x) -> Column:
    """A number rounded half away from zero to two decimals, written with both
    decimals, a decimal comma and no grouping: 25356.125 -> ``25356,13``."""
    return F.translate(F.format_string("%.2f", F.round(_col(x), 2)), ".", ",")


# Line-based formats escape with the control character "substitute", which
# ordinary text does not hold. It is always followed by the letter of its escape,
# so each can be undone on its own, the character itself last.
_ESCAPE = "\x1a"
_LINE_ESCAPES = [(_ESCAPE, _ESCAPE + "s"), ("\n", _ESCAPE + "n"), ("\r", _ESCAPE + "r")]
_BAR, _NO_VALUE = _ESCAPE + "p", _ESCAPE + "N"


def one_line(c) -> Column:
    """A text with its line breaks escaped."""
    c = _col(c)
    for char, escape in _LINE_ESCAPES:
        c = F.replace(c, F.lit(char), F.lit(escape))
    return c


def from_one_line(c) -> Column:
    """Inverse of :func:`one_line`."""
    c = _col(c)
    for char, escape in reversed(_LINE_ESCAPES):
        c = F.replace(c, F.lit(escape), F.lit(char))
    return c


def day_name_key(day, name) -> Column:
    """The ``day|name`` key of a stored daily total, on one line. Vertical
    bars in the day and null parts are escaped."""
    day = F.replace(one_line(day), F.lit("|"), F.lit(_BAR))
    return F.concat(F.coalesce(day, F.lit(_NO_VALUE)), F.lit("|"), F.coalesce(one_line(name), F.lit(_NO_VALUE)))


def split_day_name_key(key) -> tuple[Column, Column]:
    """Inverse of :func:`day_name_key`: (day, name). The key splits at its first
    vertical bar, and the name keeps any later ones."""
    parts = F.split(_col(key), r"\|", 2)
    day, name = (F.nullif(F.get(parts, F.lit(k)), F.lit(_NO_VALUE)) for k in (0, 1))
    return from_one_line(F.replace(day, F.lit(_BAR), F.lit("|"))), from_one_line(name)
