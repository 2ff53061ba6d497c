"""Missing-value handling for doubles: NaN counts as missing, as in the source data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Decimal number text: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def nan_to_null(c: Column | str) -> Column:
    """The double value, with NaN turned into null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def missing_double(c: Column | str) -> Column:
    """True where a double is null or NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | F.isnan(col)


def not_missing(c: Column | str, data_type: T.DataType) -> Column:
    """True where a value of the given type is present (not null, not NaN)."""
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()
