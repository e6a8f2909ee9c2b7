"""Column expressions shared by the operators (all JVM-side built-ins)."""

from sparkprofile.functions.columns import (
    array_length_or_zero,
    entity_names,
    normal_form_simple,
    number_text,
    quote_name,
)
from sparkprofile.functions.frames import empty_frame, small_frame, sql_literal
from sparkprofile.functions.time import utc_date_text, utc_time_text, utc_wallclock

__all__ = [
    "array_length_or_zero",
    "empty_frame",
    "entity_names",
    "normal_form_simple",
    "number_text",
    "quote_name",
    "small_frame",
    "sql_literal",
    "utc_date_text",
    "utc_time_text",
    "utc_wallclock",
]
