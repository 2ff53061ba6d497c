"""Find benchmark passages inside training documents (winnowing).

Every run of ``WINDOW`` item words that occurs in a document must be found. Both sides hash
their ``GRAM``-word grams and keep the smallest hash of each window. Equal windows hold equal
grams, so they keep the same one: joining these fingerprints misses no window. Documents
with a matching fingerprint are then compared with the item windows word by word, which
extends the matches to whole passages. Items of fewer words are one window each, with
fingerprints of their own length.

All of it is built-in SQL functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrisk.config import run_dir
from sparkrisk.sources.tables import read_table

#: Words of an item window, and of the hashed grams.
WINDOW, GRAM = 10, 5
#: Fingerprints and windows of the items are sent to every task up to this many, about 10 MB, and
#: documents are compared where they are read; beyond it Spark joins by exchanging both sides.
BROADCAST_ROWS = 100_000


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in passages of the benchmark."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows that contain a window of an item.

    All other rows stay as they are, whatever their columns, repeated rows included.
    """
    keyed = docs.select(F.struct("*").alias("whole"), *_row_key())
    _, hits = _find(docs, items)
    return keyed.join(hits.select("row", "copy"), ["row", "copy"], "left_anti").select("whole.*")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Words of each row of ``docs`` that lie in a window of an item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    are ignored. Words are runs of a-z, 0-9 and non-ASCII characters, with A-Z taken as a-z.
    Returns ``doc_id``, ``n_words``, ``n_hit`` and ``items``, the sorted ids (as text) of the items
    with a window in the row. Null and empty texts have no words. Without items there are
    no hits. Repeated rows each get their own result.
    """
    rows, hits = _find(docs, items)
    return rows.join(hits, ["row", "copy"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _find(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows with their word counts, and the hits of each distinct text that has any."""
    spark = docs.sparkSession
    folder = run_dir(spark, "decontaminate")
    words = items.select(F.col("item_id").cast("string").alias("item_id"), _words("text").alias("words"))
    words = words.where("size(words) > 0").withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    lengths = sorted(row.length for row in words.select("length").distinct().collect())  # at most WINDOW
    windows, prints = f"{folder}/windows", f"{folder}/prints"
    for length in lengths or [WINDOW]:
        own = words.where(F.col("length") == length)
        own.select("item_id", F.explode(_windows(length)).alias("window")).distinct().write.mode("append").parquet(windows)
        _fingerprints(own, [length]).select(F.explode("prints").alias("print")).distinct().write.mode("append").parquet(prints)
    windows, prints = spark.read.parquet(windows), spark.read.parquet(prints).distinct()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"), *_row_key())
    texts = _fingerprints(texts.withColumn("words", _words("text")), lengths)
    small = windows.count() <= BROADCAST_ROWS and prints.count() <= BROADCAST_ROWS
    compare = _compare_in_place if small else _compare_by_exchange
    rows, found = compare(texts, windows, prints, lengths, folder)
    covered = F.flatten(F.transform(F.collect_set(F.struct("at", "length")), lambda x: F.sequence(x.at, x.at + x.length - 1)))
    hits = found.groupBy("row", "copy").agg(
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set("item_id")).alias("items"),
    )
    hits.write.parquet(f"{folder}/hits")
    return rows, spark.read.parquet(f"{folder}/hits")


def _compare_in_place(
    texts: DataFrame, windows: DataFrame, prints: DataFrame, lengths: list[int], folder: str
) -> tuple[DataFrame, DataFrame]:
    """All rows, and the places of item windows in them, found without moving any text."""
    items = windows.groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))
    counted = texts.select(
        "doc_id", "row", "copy", "words", F.size("words").cast("long").alias("n_words"), F.posexplode_outer("prints").alias("index", "print")
    )
    matched = counted.join(F.broadcast(prints.withColumn("found", F.lit(True))), "print", "left")
    matched = matched.withColumn("place", F.when(F.col("found"), _place("index", lengths)))
    window = F.array_join(F.slice("words", F.col("place.at") + 1, F.col("place.length")), " ")
    matched.withColumn("window", window).join(F.broadcast(items), "window", "left").select(
        "doc_id", "row", "copy", "n_words", "place.*", "item_ids", (F.coalesce("index", F.lit(0)) == 0).alias("first")
    ).where("first or item_ids is not null").write.parquet(f"{folder}/rows")
    rows = texts.sparkSession.read.parquet(f"{folder}/rows")
    return rows.where("first"), rows.select("row", "copy", "at", "length", F.explode("item_ids").alias("item_id"))


def _place(index: str, lengths: list[int]) -> Column:
    """Where the window of a row's fingerprint number ``index`` starts, and its length."""
    places, before = [F.lit(None).cast("struct<at: int, length: int>")], F.lit(0)
    for length in lengths:
        after = before + F.greatest(F.size("words") - length + 1, F.lit(0))
        here = F.struct((F.col(index) - before).alias("at"), F.lit(length).alias("length"))
        places.append(F.when((F.col(index) >= before) & (F.col(index) < after), here))
        before = after
    return F.coalesce(*places)


def _compare_by_exchange(
    texts: DataFrame, windows: DataFrame, prints: DataFrame, lengths: list[int], folder: str
) -> tuple[DataFrame, DataFrame]:
    """The same for items of any number: only texts with a matching fingerprint are compared."""
    texts.withColumn("id", F.monotonically_increasing_id()).select(
        "id", "doc_id", "row", "copy", F.size("words").cast("long").alias("n_words"), F.explode_outer(F.array_distinct("prints")).alias("print")
    ).join(prints.withColumn("found", F.lit(True)), "print", "left").groupBy("id", "doc_id", "row", "copy", "n_words").agg(
        F.max("found").alias("found")
    ).write.parquet(f"{folder}/rows")
    rows = texts.sparkSession.read.parquet(f"{folder}/rows")

    marked = texts.select("row", "copy", "text").join(rows.where("found").select("row", "copy").distinct(), ["row", "copy"], "left_semi")
    marked = marked.select("row", "copy", _words("text").alias("words"))
    places = [
        marked.select("row", "copy", F.posexplode(_windows(length)).alias("at", "window")).withColumn("length", F.lit(length))
        for length in lengths or [WINDOW]
    ]
    found = places[0]
    for more in places[1:]:
        found = found.unionByName(more)
    return rows, found.join(windows, "window")


def _row_key() -> list[Column]:
    """Two hashes that stand for a row's id and text."""
    return [F.xxhash64("doc_id", "text").alias("row"), F.hash("text", "doc_id").alias("copy")]


def _words(text: str) -> Column:
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    text = F.coalesce(F.col(text).cast("string"), F.lit(""))
    # lower() is much faster, but it changes letters outside A-Z too.
    folded = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, upper, lower))
    return F.regexp_extract_all(folded, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def _each(column: str, size: int, function) -> Column:
    """Apply ``function`` to every run of ``size`` neighbouring elements."""
    last = F.size(column) - size + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: function(F.slice(column, i, size)))


def _windows(length: int) -> Column:
    return _each("words", length, lambda run: F.array_join(run, " "))


def _fingerprints(worded: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``prints``: the smallest gram hash of each window, for one window length after the other."""
    for gram in sorted({min(GRAM, length) for length in lengths}):
        worded = worded.withColumn(f"grams_{gram}", _each("words", gram, F.xxhash64))
    kept = [
        _each(f"grams_{min(GRAM, length)}", length - min(GRAM, length) + 1, F.array_min) for length in lengths
    ] or [F.array().cast("array<bigint>")]
    return worded.withColumn("prints", F.concat(*kept))
