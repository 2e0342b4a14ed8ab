"""Building blocks for the SQL statements kept beside each operator.

The SQL texts state, in plain DuckDB SQL over the stored tables, what an
operator returns; the tests run them and compare. They are never used to
compute results.
"""


def int_sql(c: str) -> str:
    """SQL for the 32-bit whole-number reading of a text column."""
    return rf"TRY_CAST(NULLIF(regexp_extract({c}, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER)"


def ts_sql(day: str, minute: str, year: int) -> str:
    """SQL for ``year-MM-dd HH:mm:00`` from day and minute texts, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({day}, '[0-9]{{2}}-[0-9]{{2}}') "
        f"AND regexp_full_match({minute}, '[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST(('{year}-' || {day} || ' ' || replace({minute}, '-', ':') || ':00') AS TIMESTAMP) END"
    )


NAMED = "name IS NOT NULL AND name <> ''"
