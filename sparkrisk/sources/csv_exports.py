"""Parsing raw CSV export lines, held as rows of (file_name, line_number, line).

Each file's first line is its header and decides which field is which column.
Fields are comma-separated; a field in double quotes may hold commas, and a
doubled quote inside it stands for one quote. Spark's CSV parser splits every
line into text fields, which are then named by a join with the file's own header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrisk.functions.numeric import NUMBER_PATTERN
from sparkrisk.schema import TRANSACTION_SCHEMA

MISSING_CELLS = ["", "NA"]
#: Fields of a line of the transaction exports.
WIDTH = len(TRANSACTION_SCHEMA.fields)
#: A line with more commas than this, in cells or between them, counts as malformed.
MOST_COMMAS = 1 << 20


def _split_lines(lines: DataFrame, width: int) -> DataFrame:
    """Lines that aren't blank, with their text and an array of their ``width`` fields.

    The array is null for a line with more or fewer fields; an empty field is null in it.
    """
    text = F.when(F.contains("line", F.lit("\r")), F.regexp_replace("line", "\r$", "")).otherwise(F.col("line"))
    fields = [f"_{i}" for i in range(width)]
    schema = ", ".join(f"{name} string" for name in [*fields, "_malformed"])
    options = {"escape": '"', "columnNameOfCorruptRecord": "_malformed", "maxColumns": str(MOST_COMMAS + 2)}
    # The parser stops the job at a line of more than maxColumns fields.
    commas = F.length("__text") - F.length(F.replace("__text", F.lit(","), F.lit("")))
    parsable = (F.octet_length("__text") <= MOST_COMMAS) | (commas <= MOST_COMMAS)
    return (
        lines.withColumn("__text", text)
        .where(F.trim("__text") != "")
        .withColumn("__parsed", F.from_csv(F.when(parsable, F.col("__text")), schema, options))
        .withColumn(
            "__fields",
            F.when(F.col("__parsed._malformed").isNull() & parsable, F.array(*[f"__parsed.{name}" for name in fields])),
        )
        .drop("__parsed")
    )


def file_headers(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """Each file's header line: its text and its column names."""
    return _split_lines(lines.where(F.col("line_number") == 1), width).select(
        F.col("file_name").alias("header_file"),
        F.col("__text").alias("header_text"),
        F.col("__fields").alias("header"),
    )


def _with_headers(lines: DataFrame, headers: DataFrame, width: int, names: list[str]) -> DataFrame:
    """Data lines with their fields, their file's header and, in ``__cells``, the cells of the named columns.

    A missing cell is null. The names are looked up once for each header, not for each line.
    """
    places = F.array(*[(F.array_position("header", name) - 1).cast("int") for name in names])
    data = _split_lines(lines.where(F.col("line_number") != 1), width)
    joined = data.join(headers.withColumn("__places", places), F.col("file_name") == F.col("header_file"), "left")
    found = F.transform("__places", lambda place: F.get("__fields", place))
    return joined.withColumn("__cells", F.transform(found, lambda cell: F.when(~cell.isin(*MISSING_CELLS), cell)))


def parse_csv_exports(lines: DataFrame) -> DataFrame:
    """Typed transaction rows per data line, plus ``reason`` (null when the line parsed).

    Trailing carriage returns are dropped and blank lines skipped. A later line
    equal to the header, a line with more or fewer fields than the table has columns, or
    a non-empty, non-NA numeric cell that does not parse gets a reason instead.
    Empty and NA cells are null in every column; text stays as in the cell.
    """
    names = TRANSACTION_SCHEMA.fieldNames()
    data = _with_headers(lines, file_headers(lines), WIDTH, names)
    cells = {name: F.get("__cells", F.lit(i)) for i, name in enumerate(names)}
    typed = {}
    bad_numbers = []
    for f in TRANSACTION_SCHEMA.fields:
        if f.dataType.simpleString() == "string":
            typed[f.name] = cells[f.name]
        else:
            # Casting alone would take 10d for 10 and 0x1p3 for 8.
            value = F.when(cells[f.name].rlike(NUMBER_PATTERN), F.trim(cells[f.name]).try_cast(f.dataType))
            typed[f.name] = value
            bad_numbers.append(F.when(cells[f.name].isNotNull() & value.isNull(), F.lit(f.name)))
    bad = F.array_compact(F.array(*bad_numbers))
    reason = (
        F.when(F.col("header").isNull(), F.lit("no header"))
        .when(F.col("__text") == F.col("header_text"), F.lit("repeated header"))
        .when(F.col("__fields").isNull(), F.lit(f"field count other than {WIDTH}"))
        .when(F.size(bad) > 0, F.concat(F.lit("unparsed number in "), F.array_join(bad, ",")))
    )
    return data.select(
        "file_name",
        "line_number",
        "line",
        *[typed[f.name].alias(f.name) for f in TRANSACTION_SCHEMA.fields],
        reason.alias("reason"),
    )


def _well_formed(lines: DataFrame, headers: DataFrame, width: int, names: list[str]) -> DataFrame:
    """Data lines that have as many fields as their header and don't repeat it."""
    # A test for null fields would be made on the lines as they are read, and parse each of them twice.
    complete = F.array_size("__fields") == F.array_size("header")
    return _with_headers(lines, headers, width, names).where(complete & (F.col("__text") != F.col("header_text")))


def infer_column_types(lines: DataFrame, width: int = WIDTH, headers: DataFrame | None = None) -> DataFrame:
    """The narrowest type that fits every cell of a column in all files, and its missing cells.

    'bigint' for whole numbers within 64 bits, 'double' for decimal numbers, else 'string',
    also for columns without any value. No cell is sampled or skipped. ``width`` is the
    number of columns, ``headers`` their ``file_headers`` if already known.
    """
    headers = headers or file_headers(lines, width)
    names = headers.select(F.posexplode("header").alias("at", "column_name"))
    columns = names.groupBy("column_name").agg((F.min("at") + 1).cast("int").alias("position"))
    fields = F.arrays_zip(F.col("header").alias("name"), F.col("__fields").alias("field"))
    cells = _well_formed(lines, headers, width, []).select(F.explode(fields).alias("c")).select(
        "c.name", F.coalesce("c.field", F.lit("")).alias("cell")
    )
    present = ~F.col("cell").isin(*MISSING_CELLS)
    numeric = F.col("cell").rlike(NUMBER_PATTERN)
    whole = numeric & F.col("cell").rlike(r"^[+-]?[0-9]+$") & F.col("cell").try_cast("long").isNotNull()
    number = numeric & ~F.col("cell").rlike(r"\s")
    counts = cells.groupBy("name").agg(
        F.count_if(present).alias("present"),
        F.count_if(~present).alias("missing"),
        F.count_if(present & whole).alias("whole"),
        F.count_if(present & number).alias("number"),
    )
    data_type = (
        F.when(F.coalesce("present", F.lit(0)) == 0, "string")
        .when(F.col("whole") == F.col("present"), "bigint")
        .when(F.col("number") == F.col("present"), "double")
        .otherwise("string")
    )
    return columns.join(counts, columns["column_name"] == counts["name"], "left").select(
        "column_name", "position", data_type.alias("data_type"), F.coalesce("missing", F.lit(0)).cast("long").alias("missing")
    )


def typed_lines(lines: DataFrame, types: list[tuple[str, str]], headers: DataFrame | None = None) -> DataFrame:
    """The well-formed data lines as a table of the given (column, type) pairs, one for each column."""
    headers = headers or file_headers(lines, len(types))
    typed = [F.get("__cells", F.lit(i)).try_cast(t).alias(name) for i, (name, t) in enumerate(types)]
    data = _well_formed(lines, headers, len(types), [name for name, _ in types])
    return data.select("file_name", "line_number", *typed)
