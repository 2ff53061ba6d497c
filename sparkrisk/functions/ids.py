"""Prefixed text ids ('CustomerId_42') turned into 64-bit numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = "^[0-9]+$"


def trim_space(c: Column) -> Column:
    """The text without white space at its ends."""
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def _checked(text: Column, value: Column, ok: Column, name: str, strict: bool) -> Column:
    if not strict:
        return F.when(ok, value)
    return F.when(text.isNull(), F.lit(None).cast("long")).otherwise(
        F.when(ok & value.isNotNull(), value).otherwise(
            F.raise_error(F.concat(F.lit(f"malformed {name}: "), text)).cast("long")
        )
    )


def id_number(c: Column | str, name: str, strict: bool = False) -> Column:
    """Remove every '<name>_', trim white space, and read the rest as a base-10 bigint.

    Text that is not then one or more ASCII digits (or overflows a bigint) gives
    null, or fails the job when ``strict``. Null stays null.
    """
    text = F.col(c) if isinstance(c, str) else c
    rest = trim_space(F.replace(text, F.lit(f"{name}_"), F.lit("")))
    value = rest.try_cast("long")
    ok = rest.rlike(_DIGITS)
    return _checked(text, value, ok, name, strict)


def prefixed_id_number(c: Column | str, name: str, strict: bool = False) -> Column:
    """Read text that, trimmed, is exactly '<name>_' followed by digits.

    Returns the digits as bigint; anything else is null (or an error when
    ``strict``). Null stays null.
    """
    text = F.col(c) if isinstance(c, str) else c
    trimmed = trim_space(text)
    digits = F.substr(trimmed, F.lit(len(name) + 2))
    value = digits.try_cast("long")
    ok = trimmed.startswith(F.lit(f"{name}_")) & digits.rlike(_DIGITS)
    return _checked(text, value, ok, name, strict)
