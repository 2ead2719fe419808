"""Column expressions used across the jobs. All run inside Spark's generated code; none is a
Python UDF."""

from syncwright.functions.clock import (completed_years, date_from_name, elapsed, format_time,
                                        hour_boundaries, hour_floor, lookback_start, wall_clock,
                                        within_lookback)
from syncwright.functions.labels import spark_type_label, type_label
from syncwright.functions.text import contains_all, sanitize, sanitize_text, starts_with_any

__all__ = [
    "completed_years", "contains_all", "date_from_name", "elapsed", "format_time",
    "hour_boundaries", "hour_floor", "lookback_start", "sanitize",
    "sanitize_text", "spark_type_label", "starts_with_any", "type_label", "wall_clock", "within_lookback",
]
