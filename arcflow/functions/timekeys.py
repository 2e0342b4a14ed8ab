"""Collection time keys.

A snapshot file is named ``<prefix>MM-dd-HH-mm.xml`` after the local clock
time of its poll, with no year and no zone. Readings carry the two halves as
``day`` (``MM-dd``) and ``minute`` (``HH-mm``); a timestamp needs a year from
the caller.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FILE_TIME = r"([0-9]{2}-[0-9]{2})-([0-9]{2}-[0-9]{2})\.xml$"
_DAY_MINUTE = r"^[0-9]{2}-[0-9]{2} [0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_time_keys(file_name) -> tuple[Column, Column]:
    """(day, minute) cut from the ``MM-dd-HH-mm`` just before the final
    ``.xml`` of a file name; both null when the name holds no such time. Any
    prefix is allowed."""
    name = _col(file_name)
    day = F.regexp_extract(name, _FILE_TIME, 1)
    minute = F.regexp_extract(name, _FILE_TIME, 2)
    return F.nullif(day, F.lit("")), F.nullif(minute, F.lit(""))


def snapshot_timestamp(day, minute, year: int) -> Column:
    """``year-MM-dd HH:mm:00`` as timestamp_ntz, null when day or minute is not
    two two-digit fields or they do not form a valid date and time."""
    d, m = _col(day), _col(minute)
    ok = F.concat(d, F.lit(" "), m).rlike(_DAY_MINUTE)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            F.lit(year),
            F.substring(d, 1, 2).cast("int"),
            F.substring(d, 4, 2).cast("int"),
            F.substring(m, 1, 2).cast("int"),
            F.substring(m, 4, 2).cast("int"),
            F.lit(0),
        ),
    )


def valid_time_keys(day, minute, year: int) -> Column:
    """True when day and minute form a valid date and time in ``year``."""
    return snapshot_timestamp(day, minute, year).isNotNull()


def file_time_text(ts) -> Column:
    """The ``MM-dd-HH-mm`` text a poller puts in a file name for a time."""
    return F.date_format(_col(ts), "MM-dd-HH-mm")
