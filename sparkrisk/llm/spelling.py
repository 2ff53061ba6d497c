"""Group the spelling variants of a corpus's words by their most frequent neighbour.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Near words are found with an index of grams of variable length. A dictionary of frequent
grams decides where grams end: the gram at a letter grows until it is rare, so common
endings become long grams and odd letter pairs stay short. What a gram is depends on its
own letters only, so one edit changes no more grams of a word than cover one letter. With
at most b of them affected, any b + 1 grams of a word hold one that a near word has too:
each word enters the lists of its b + 1 rarest grams, and words that meet there are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sparkrisk.config import materialize, run_dir
from sparkrisk.llm.words import Chunk, chunks, mixed, prefix_hashes, span_hashes, texts_at, words

SHORTEST_GRAM, LONGEST_GRAM = 2, 4
#: A gram is frequent if it makes up more than this share of all grams, so the dictionary
#: holds at most 16,384 grams of each length, whatever the vocabulary.
FREQUENT_SHARE = 1 / (1 << 14)
_ENTRY = pa.schema(
    {"word": pa.string(), "n": pa.int64(), "pairs": pa.int64(), "gram": pa.string(), "position": pa.int32(), "length": pa.int32()}
)
#: Stands for the end of a word in its last grams. Words don't hold it.
END = " "


def words_of(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """The words of each row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``word`` and ``n``, its
    occurrences in that text.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case; those
    of fewer than ``min_length`` letters are left out. Null and empty texts have none,
    repeated rows count again, and other columns are ignored.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(partial(_words, min_length=min_length), f"doc_id {doc_id}, word string, n long")


def _words(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    letters = np.zeros(256, np.uint8)  # each letter's own byte in lower case
    for byte in range(ord("a"), ord("z") + 1):
        letters[[byte, byte - 32]] = byte
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            data = letters[chunk.data]
            latin = np.flatnonzero(chunk.data == 0xC3)  # first of the two bytes of U+00C0 to U+00FF
            data[latin], data[latin + 1] = 0xC3, chunk.data[latin + 1]
            found = words(Chunk(0, data, chunk.offsets), spaces=b"\0")
            sizes = found.ends - found.starts
            wide = np.r_[0, np.cumsum(data == 0xC3)]
            texts = np.repeat(np.arange(len(chunk.offsets) - 1), np.diff(found.bounds))
            long = sizes - (wide[found.ends] - wide[found.starts]) >= min_length
            starts, sizes, texts = found.starts[long], sizes[long], texts[long]
            hashes = span_hashes(prefix_hashes(data, lower=False), starts, starts + sizes)
            _, first, n = np.unique(mixed(hashes + texts.astype(np.uint64)), return_index=True, return_counts=True)
            word = texts_at(data, starts[first], sizes[first])
            doc_id = batch.column("doc_id").take(pa.array(chunk.first_row + texts[first]))
            yield pa.RecordBatch.from_arrays([doc_id, word, pa.array(n)], ["doc_id", "word", "n"])


def spelling_variants(
    words: DataFrame, min_length: int = 5, min_count: int = 3, dominance: int = 2
) -> DataFrame:
    """Group the words of ``words`` (``word`` and ``n``, how often it occurs; rows add up) by spelling.

    Words of fewer than ``min_length`` letters or ``min_count`` occurrences are left out, as
    are nulls. Returns one row per distinct other word: ``word``; ``form``, its near word with
    the most occurrences (ties: the smallest in code-point order) if it has at least
    ``dominance`` times as many, else null; ``root``, the last word reached by following
    forms, or the word itself; ``n``, its occurrences; ``n_near``, its near words; ``form_n``,
    the occurrences of ``form``. No words give no rows.
    """
    if min_length <= LONGEST_GRAM:
        raise ValueError(f"min_length must exceed {LONGEST_GRAM}")  # else one edit may change every gram
    if dominance < 2:
        raise ValueError("dominance must be 2 or more")
    spark = words.sparkSession
    folder = run_dir(spark, "spelling")
    counts = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))
    counts.where(F.col("n") >= min_count).write.parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")

    counts.mapInArrow(partial(_entries, frequent=frequent_grams(counts)), from_arrow_schema(_ENTRY)).write.parquet(f"{folder}/entries")
    _near_words(spark.read.parquet(f"{folder}/entries")).write.parquet(f"{folder}/near")
    pairs = spark.read.parquet(f"{folder}/near")
    both = pairs.select("word", "n", "other", "other_n").union(pairs.select("other", "other_n", "word", "n"))
    best = both.groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best")
    )
    formed = -F.col("best.rank") >= dominance * F.col("n")
    best = best.select(
        "word",
        "n_near",
        F.when(formed, F.col("best.other")).alias("form"),
        F.when(formed, -F.col("best.rank")).alias("form_n"),
    )
    best.write.parquet(f"{folder}/forms")
    best = spark.read.parquet(f"{folder}/forms")
    roots = _last_forms(best.where("form is not null").select("word", F.col("form").alias("root")))
    return (
        counts.join(best, "word", "left")
        .join(roots, "word", "left")
        .select(
            "word",
            "form",
            F.coalesce("root", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            "form_n",
        )
    )


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``root`` of each ``word`` to the end, doubling the distance each time.

    Occurrences double with each step, so there are at most 63 steps and 6 doublings.
    """
    while True:
        further = forms.toDF("root", "next")
        forms = materialize(
            forms.join(further, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")
            )
        )
        moved = not forms.where("moved").isEmpty()
        forms = forms.drop("moved")
        if not moved:
            return forms


def _near_words(entries: DataFrame) -> DataFrame:
    """Pairs of near words with their occurrences, each pair once: ``word``, ``n``, ``other``, ``other_n``."""
    # An edit before a shared gram moves it by the difference in length, one after it doesn't.
    moves = F.array(*(F.struct(F.lit(p).alias("p"), F.lit(n).alias("n")) for p, n in ((0, 0), (0, 1), (1, 1))))
    longer = entries.withColumn("move", F.explode(moves)).select(
        F.col("word").alias("other"),
        F.col("n").alias("other_n"),
        F.col("pairs").alias("other_pairs"),
        "gram",
        (F.col("position") + F.col("move.p")).alias("position"),
        (F.col("length") + F.col("move.n")).alias("length"),
        (F.col("move.n") == 0).alias("level"),
    )
    # One edit changes at most two letter pairs of each word. Testing that first saves most
    # comparisons; "when" keeps the order of the tests.
    lost = F.bit_count(F.col("pairs").bitwiseAND(F.bitwise_not("other_pairs")))
    gained = F.bit_count(F.col("other_pairs").bitwiseAND(F.bitwise_not("pairs")))
    once = ~F.col("level") | (F.col("word") < F.col("other"))
    return (
        entries.join(longer, ["gram", "position", "length"])
        .where(F.when(once & (lost <= 2) & (gained <= 2), F.levenshtein("word", "other", 1) == 1))
        .select("word", "n", "other", "other_n")
        .distinct()
    )


def frequent_grams(counts: DataFrame) -> dict[str, int]:
    """The dictionary: frequent grams of the words in ``counts`` and how many words' places hold them."""
    ended = F.concat("word", F.lit(END))
    places = F.char_length("word")
    total = counts.agg(F.sum(places)).first()[0] or 0
    grams = F.flatten(
        F.array(
            *(
                F.transform(F.sequence(F.lit(1), places + 2 - size), lambda i, size=size: F.substring(ended, i, F.lit(size)))
                for size in range(SHORTEST_GRAM, LONGEST_GRAM + 1)
            )
        )
    )
    found = counts.select(F.explode(grams).alias("gram")).groupBy("gram").count()
    return {gram: n for gram, n in found.where(F.col("count") > total * FREQUENT_SHARE).collect()}


def variable_grams(word: str, frequent: dict[str, int]) -> list[str]:
    """The gram at each letter: the shortest that isn't frequent, or the longest allowed."""
    ended = word + END
    grams = []
    for start in range(len(word)):
        size = SHORTEST_GRAM
        while size < LONGEST_GRAM and start + size < len(ended) and ended[start : start + size] in frequent:
            size += 1
        grams.append(ended[start : start + size])
    return grams


def affected_grams(grams: list[str]) -> int:
    """The most grams of a word that one edit can change: those that cover one letter."""
    return max(
        sum(start + len(grams[start]) > letter for start in range(max(0, letter - LONGEST_GRAM + 1), letter + 1))
        for letter in range(len(grams))
    )


def _entries(batches: Iterator[pa.RecordBatch], frequent: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """The lists that each word enters: those of its rarest grams, one more than an edit can change."""
    for batch in batches:
        rows = []
        for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist(), strict=True):
            grams = variable_grams(word, frequent)
            ended, pairs = END + word + END, 0
            for i in range(len(word) + 1):
                pairs |= 1 << crc32(ended[i : i + 2].encode()) % 63
            order = sorted(range(len(grams)), key=lambda i: (frequent.get(grams[i], 0), grams[i], i))
            rows += [(word, n, pairs, grams[i], i, len(word)) for i in order[: affected_grams(grams) + 1]]
        yield pa.RecordBatch.from_pylist([dict(zip(_ENTRY.names, row, strict=True)) for row in rows], _ENTRY)
