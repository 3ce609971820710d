"""Lenient number parsing as the upstream log writer's JVM reader does it.

Ints accept an optional sign and ASCII digits within 32 bits; anything else is 0.
Doubles accept Java literal syntax (surrounding control characters and spaces,
exponent, trailing f/d, leading dot, NaN, Infinity, hex with binary exponent);
anything else is 0.0. Spark's own casts are looser ("inf", " 7" as int), so each
value is checked against the grammar first and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"\A[+-]?[0-9]+\z"
DOUBLE_PATTERN = (
    r"\A[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)[\x00-\x20]*\z"
)
# Plain decimal or exponent notation with optional surrounding ASCII white space.
COORDINATE_PATTERN = r"\A[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*\z"


def lenient_int(c: Column) -> Column:
    """Int value of a raw field, 0 when it is not a valid 32-bit integer literal."""
    return F.when(c.rlike(INT_PATTERN), F.coalesce(c.try_cast("int"), F.lit(0))).otherwise(F.lit(0))


def lenient_double(c: Column) -> Column:
    """Double value of a raw field, 0.0 when it is not a valid Java double literal."""
    return F.when(c.rlike(DOUBLE_PATTERN), F.coalesce(c.try_cast("double"), F.lit(0.0))).otherwise(
        F.lit(0.0)
    )


def read_coordinate(c: Column) -> Column:
    """A coordinate string as a finite double, or null when unreadable."""
    v = F.when(c.rlike(COORDINATE_PATTERN), c.try_cast("double"))
    # NaN compares above infinity in Spark, so one test drops both.
    return F.when(F.abs(v) < F.lit(float("inf")), v)
