"""Column selection, id and amount cleanup, and validated ingestion of transactions.

All functions are narrow projections or filters except ``clean_transactions``,
whose full-row de-duplication is one hash aggregation (copies collapse map-side
before the shuffle, so even a very large group of copies costs one row per task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrisk.functions import event_time, id_number, nan_to_null, prefixed_id_number
from sparkrisk.schema import ID_COLUMNS, TRANSACTION_COLUMNS

_KINDS = {
    "numeric": (T.NumericType,),
    "text": (T.StringType,),
}


def select_by_type(df: DataFrame, kind: str = "numeric", exclude: list[str] = ()) -> DataFrame:
    """Keep the columns of one kind ('numeric' or 'text'), in table order, less ``exclude``."""
    if kind not in _KINDS:
        raise ValueError(f"unknown column kind {kind!r}; use one of {sorted(_KINDS)}")
    wanted = _KINDS[kind]
    keep = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, wanted) and f.name not in set(exclude)
    ]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop the listed columns; names that are not columns are ignored."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present)


def strip_id_prefixes(
    df: DataFrame, columns: list[str] = ID_COLUMNS, strict: bool = False
) -> DataFrame:
    """Turn '<Column>_<digits>' text ids into bigints, all columns in one projection.

    Every '<Column>_' is removed and white space trimmed; anything but digits left
    over becomes null (or fails the job when ``strict``).
    """
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: id_number(c, c, strict) for c in present})


def _abs_match(amount: Column, value: Column) -> Column:
    """Value equals |Amount| numerically; a null or NaN side is a mismatch."""
    return F.coalesce(
        (~F.isnan(amount)) & (value.cast("double") == F.abs(amount)), F.lit(False)
    )


def check_abs_value(df: DataFrame, amount: str = "Amount", value: str = "Value") -> DataFrame:
    """One row: ``all_match`` is true when every row has Value == |Amount| (true when empty).

    When either column is absent the check does not apply and ``all_match`` is null.
    """
    if amount not in df.columns or value not in df.columns:
        return df.sparkSession.range(1).select(F.lit(None).cast("boolean").alias("all_match"))
    return df.agg(
        F.coalesce(F.bool_and(_abs_match(F.col(amount), F.col(value))), F.lit(True)).alias(
            "all_match"
        )
    )


def abs_value_mismatches(
    df: DataFrame,
    amount: str = "Amount",
    value: str = "Value",
    columns: list[str] = ("TransactionId", "Amount", "Value"),
) -> DataFrame:
    """Rows where Value is not |Amount| (or either is missing), with the listed columns."""
    return df.filter(~_abs_match(F.col(amount), F.col(value))).select(*columns)


def repaired_value(amount: Column) -> Column:
    """Integer part of |Amount| as bigint; null for a null or NaN amount."""
    return F.abs(nan_to_null(amount)).try_cast("long")


def repair_value(df: DataFrame, amount: str = "Amount", value: str = "Value") -> DataFrame:
    """Overwrite Value with the truncated absolute Amount, keeping column order."""
    return df.withColumn(value, repaired_value(F.col(amount)))


def parse_timestamps(
    df: DataFrame, time_col: str = "TransactionStartTime", key: str = "TransactionId"
) -> DataFrame:
    """Key, original text and parsed wall-clock ``event_time`` per row."""
    return df.select(key, time_col, event_time(time_col).alias("event_time"))


def as_event_time(df: DataFrame, time_col: str) -> Column:
    """The event time of ``time_col`` whether it holds text or a timestamp already."""
    dtype = df.schema[time_col].dataType
    if isinstance(dtype, T.StringType):
        return event_time(time_col)
    if isinstance(dtype, (T.TimestampType, T.DateType)):
        return F.col(time_col).cast("timestamp_ntz")
    return F.col(time_col)


def date_features(df: DataFrame, time_col: str = "TransactionStartTime") -> DataFrame:
    """Replace the event time with hour, day of month, month and year (bigint).

    All four are null where the time is missing or invalid. The time is parsed
    once into a column and the four parts are read from it.
    """
    parsed = df.withColumn(time_col, as_event_time(df, time_col))
    t = F.col(time_col)
    return parsed.withColumns(
        {
            "transaction_hour": F.hour(t).cast("long"),
            "transaction_day": F.dayofmonth(t).cast("long"),
            "transaction_month": F.month(t).cast("long"),
            "transaction_year": F.year(t).cast("long"),
        }
    ).drop(time_col)


def check_transactions(rows: DataFrame) -> DataFrame:
    """Validate and clean transaction rows as they are (no de-duplication).

    Returns the rows with the cleaned columns, a boolean ``valid`` and
    ``failed_columns`` (names of the columns whose non-null text was invalid),
    plus, on invalid rows only, the raw values under ``raw_<column>`` for
    quarantining. Ids must be
    exactly '<Column>_<digits>' after trimming; the event time must have one of
    the accepted shapes; NaN amounts become null and Value is recomputed as the
    integer part of |Amount|.
    """
    cleaned = {c: prefixed_id_number(c, c) for c in ID_COLUMNS}
    cleaned["TransactionStartTime"] = event_time("TransactionStartTime")
    out = rows.select(
        *[F.col(c).alias(f"raw_{c}") for c in TRANSACTION_COLUMNS],
        *[
            (cleaned[c] if c in cleaned else F.col(c)).alias(c)
            for c in TRANSACTION_COLUMNS
        ],
    )
    # The checks read the cleaned columns, so that each text is parsed once.
    checks = [F.when(F.col(f"raw_{c}").isNotNull() & F.col(c).isNull(), F.lit(c)) for c in cleaned]
    checked = out.withColumn("failed_columns", F.array_compact(F.array(*checks))).withColumns(
        {
            "Amount": nan_to_null(F.col("Amount")),
            "Value": repaired_value(F.col("Amount")),
            "valid": F.size("failed_columns") == 0,
        }
    )
    # Raw values are kept only where the quarantine needs them, so a persisted
    # copy of the checked rows is about the size of the cleaned table.
    return checked.withColumns(
        {f"raw_{c}": F.when(~F.col("valid"), F.col(f"raw_{c}")) for c in TRANSACTION_COLUMNS}
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """``check_transactions`` of the distinct raw rows (rows repeated in full kept once)."""
    return check_transactions(raw.select(*TRANSACTION_COLUMNS).dropDuplicates())


def valid_rows(checked: DataFrame) -> DataFrame:
    """The cleaned table of ``clean_transactions`` output."""
    return checked.filter("valid").select(*TRANSACTION_COLUMNS)


def quarantined_rows(checked: DataFrame) -> DataFrame:
    """Rejected rows with their raw values and the failing columns."""
    return checked.filter(~F.col("valid")).select(
        *[F.col(f"raw_{c}").alias(c) for c in TRANSACTION_COLUMNS], "failed_columns"
    )
