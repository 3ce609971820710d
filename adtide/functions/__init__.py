"""Column expressions shared by every job; all run inside the JVM."""

from adtide.functions.text import is_blank, not_blank
from adtide.functions.numbers import lenient_int, lenient_double, read_coordinate
from adtide.functions.time import request_time, request_day, request_hour

__all__ = [
    "is_blank", "not_blank", "lenient_int", "lenient_double", "read_coordinate",
    "request_time", "request_day", "request_hour",
]
