"""Column expressions used across the package. All of them are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from arcflow.functions.numbers import decimal_value, int32_value, strict_int32_value
from arcflow.functions.text import (
    decimal_comma_display,
    split_day_name_key,
    day_name_key,
    from_one_line,
    one_line,
    state_summary,
)
from arcflow.functions.timekeys import (
    file_time_keys,
    file_time_text,
    snapshot_timestamp,
    valid_time_keys,
)

__all__ = [
    "decimal_value",
    "int32_value",
    "strict_int32_value",
    "decimal_comma_display",
    "split_day_name_key",
    "day_name_key",
    "from_one_line",
    "one_line",
    "state_summary",
    "file_time_keys",
    "file_time_text",
    "snapshot_timestamp",
    "valid_time_keys",
]
