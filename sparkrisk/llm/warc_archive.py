"""Archive web pages as WARC records with each payload stored once.

A content-addressed archive has two tables. ``payloads`` holds every distinct payload under
its SHA-256 digest. ``headers`` holds the exact header block of every record and the digest
of its payload. The first record of a payload is a response; later ones are revisits, which
in a WARC file have no payload of their own. Joining the tables gives back the original
records; reading verifies each payload against its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrisk.config import run_dir
from sparkrisk.sources.tables import read_table

#: Date of records whose capture time isn't known.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_LAST = (1 << 63) - 1
_BASE32_OF_SPARK = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all ``pages``, read the archive back, and describe each page's record."""
    folder = run_dir(spark, "warc_archive")
    write_archive(read_table(spark, tables_dir, "pages"), folder)
    return describe_archive(spark, folder)


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to ``folder``.

    The payload is the html in UTF-8; a null one is empty. Of the records with one payload of
    at least ``least_bytes``, that of the smallest page_id is a response and the others are
    revisits; records of smaller payloads are all responses. A null page_id comes last. Other
    columns are ignored.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.col("page_id").cast("long"), F.lit(_LAST)).alias("key"),
        F.col("url").cast("string"),
        F.sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )
    pages.select(
        "page_id", "key", "url", "digest", F.octet_length("payload").cast("long").alias("length"), _base32_sha1("payload").alias("sha1")
    ).write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")

    firsts = measured.groupBy("digest").agg(F.min("key").alias("first_id"))
    revisit = (F.col("length") >= least_bytes) & (F.col("key") != F.col("first_id"))
    records = measured.join(firsts, "digest").withColumn("revisit", revisit)
    records.select("digest", _header().alias("header")).write.parquet(f"{folder}/headers")

    # Joined and freed of repeats by the same two keys, payloads are exchanged once; and copies
    # of a common payload have different keys, so they don't meet in one task.
    keys = ["digest", "key"]
    first = pages.join(firsts.withColumnRenamed("first_id", "key"), keys, "left_semi").dropDuplicates(keys)
    first.select("digest", F.encode("payload", "UTF-8").alias("payload")).write.parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The original records: ``header`` (text up to and with the blank line) and ``payload``.

    A revisit comes with the payload it refers to. Fails if a payload doesn't match its digest.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    return spark.read.parquet(f"{folder}/headers").join(_verified(payloads), "digest").select("header", "payload")


def describe_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archive, from its header and its verified payload."""
    payloads = _verified(spark.read.parquet(f"{folder}/payloads")).select(
        "digest", F.octet_length("payload").cast("long").alias("payload_bytes"), _base32_sha1("payload").alias("payload_digest")
    )
    records = spark.read.parquet(f"{folder}/headers").join(payloads, "digest")
    return records.select(
        _field("X-Page-Id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        _field("WARC-Type").alias("record_type"),
        _field("X-Refers-To-Page-Id").cast("long").alias("refers_to"),
        _field("WARC-Target-URI").alias("url"),
    )


def _verified(payloads: DataFrame) -> DataFrame:
    wrong = F.raise_error(F.concat(F.lit("payload does not match digest "), "digest"))
    return payloads.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(wrong))


def _header() -> Column:
    """The header block of a record, as it stands in a WARC file."""
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id("page_id")),
        F.lit(f"WARC-Date: {UNKNOWN_DATE}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "sha1"),
        F.when(F.col("revisit"), F.concat(F.lit("WARC-Refers-To: "), _record_id("first_id"))),
        F.when(F.col("revisit"), F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(F.col("revisit"), F.lit(0).cast("long")).otherwise(F.col("length"))),
        F.concat(F.lit("X-Page-Id: "), "page_id"),
        F.when(F.col("revisit"), F.concat(F.lit("X-Refers-To-Page-Id: "), "first_id")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))  # nulls leave no line


def _record_id(page_id: str) -> Column:
    digits = F.md5(F.concat(F.lit("page "), F.coalesce(F.col(page_id).cast("string"), F.lit("")), "digest"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _field(name: str) -> Column:
    """A named field of the header block, null if there is none."""
    return F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)", 1), F.lit(""))


def _base32_sha1(payload: str) -> Column:
    """SHA-1 in RFC 4648 base 32: five hexadecimal digits make four characters."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), _BASE32_OF_SPARK, _BASE32)
