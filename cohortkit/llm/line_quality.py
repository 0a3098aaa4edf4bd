"""Quality rules for documents: repetition inside a text, and lines that many documents of a host share.

Lines are compared by the hash of their normalised words. A line that stands in
more than a set number of a host's documents is boilerplate and counts as removed;
a document that keeps too little of its text is rejected. Copies of one document
count once: otherwise every line of a widely copied text would look like
boilerplate, and the whole group would go. Copies have the same normalised words throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import stored
from cohortkit.llm.udfs import arrow_function
from cohortkit.llm.words import hashed_words, text_blocks, window_hashes, word_spans
from cohortkit.operators.bitmaps import probably_in

WINDOW = 8
#: Tasks that share a line's occurrences when lines are taken out.
PARTS = 16
SYMBOLS = b"#*$%&|<>"

_SHAPE = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
          "digest:binary,line_hashes:array<bigint>,line_words:array<int>,line_at:array<int>>")


def repeated_words(h: np.ndarray, width: int = WINDOW) -> int:
    """Words that lie in a window of ``width`` words that stands twice or more in the text."""
    windows = window_hashes(h, width)
    _, back, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[back] > 1)
    if not len(again):
        return 0
    steps = np.zeros(len(h) + 1, np.int64)
    np.add.at(steps, again, 1)
    np.add.at(steps, again + width, -1)
    return int((np.cumsum(steps) > 0).sum())


def text_shape(text: Column) -> Column:
    """Counts of a text, and the hashes by which its lines and the text itself are compared.

    A null text has no words. ``line_hashes``, ``line_words`` and ``line_at`` (the line's
    number from 0) have an entry for every line with a word.
    """

    @arrow_function(_SHAPE)
    def shape(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in column:
            rows = []
            for (_, raw, at), (_, h, bounds), (_, exact, _) in zip(
                    text_blocks(texts), hashed_words(texts), hashed_words(texts, lower=False), strict=True):
                starts, ends = word_spans(raw, at)
                symbols = np.concatenate([[0], np.cumsum(np.isin(raw, np.frombuffer(SYMBOLS, np.uint8)))])
                points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])  # bytes that begin a character
                chars = np.concatenate([[0], np.cumsum(points[ends] - points[starts])])
                breaks = np.flatnonzero(raw == 10)
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    words = h[a:b]
                    cuts = breaks[np.searchsorted(breaks, at[i]):np.searchsorted(breaks, at[i + 1])]
                    line_at = np.concatenate([[a], a + np.searchsorted(starts[a:b], cuts), [b]])
                    filled = np.flatnonzero(np.diff(line_at))
                    edges = np.concatenate([[at[i]], cuts + 1, [at[i + 1] + 1]])
                    lines = [raw[edges[j]:edges[j + 1] - 1].tobytes() for j in filled]
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
                        words * (2 * np.arange(b - a, dtype=np.uint64) + np.uint64(1)), dtype=np.uint64)])
                    plain = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words, dtype=np.uint64)])
                    first, last = line_at[filled] - a, line_at[filled + 1] - a
                    line = sums[last] - sums[first] - (plain[last] - plain[first]) * (2 * first).astype(np.uint64)
                    digest = hashlib.blake2b(words.tobytes(), digest_size=16).digest()
                    rows.append((b - a, chars[b] - chars[a], symbols[at[i + 1]] - symbols[at[i]],
                                 len(lines) - len(set(lines)), repeated_words(exact[a:b]), digest,
                                 line.view(np.int64), (last - first).astype(np.int32), filled.astype(np.int32)))
            columns = list(zip(*rows, strict=True)) or [()] * 9
            kinds = [pa.int64()] * 5 + [pa.binary(), pa.list_(pa.int64())] + [pa.list_(pa.int32())] * 2
            names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "digest", "line_hashes",
                     "line_words", "line_at"]
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return shape(F.coalesce(text.cast("string"), F.lit("")))


def quality_verdicts(docs: DataFrame, host: str = "source", min_words: int = 20, max_repeated_percent: int = 30,
                     max_documents: int = 20, min_left_percent: int = 10) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, and the host column) with its counts and verdict.

    base_failed: fewer than ``min_words`` words, or more than ``max_repeated_percent`` of them
    in windows that repeat within the text. removed_lines: numbers (from 0) of the lines that stand in more than
    ``max_documents`` different documents of the host, null if there are none, and removed_words: their words. kept: not
    base_failed, and at least ``min_left_percent`` of the words stay. A null host counts as a host of its own; a null text
    has no words and is rejected; rows with equal or null doc_id are judged one by one; an empty table gives no rows.
    Other columns are ignored.
    """
    shapes = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                                text_shape(F.col("text")).alias("shape")).select("row", "doc_id", "host", "shape.*"))
    lines = shapes.select("row", "host", "digest", F.explode(F.arrays_zip("line_hashes", "line_words", "line_at")).alias("line")).select(
        "row", "digest", F.xxhash64("host", "line.line_hashes").alias("line"), F.col("line.line_words").alias("words"),
        F.col("line.line_at").alias("at"))
    often = stored(lines.groupBy("line").count().where(F.col("count") > max_documents).select("line"))
    # one row per line and document first, so that a very common line is counted by many tasks
    frequent = stored(probably_in(lines, often, "line").groupBy("line", "digest").agg(F.first("at")).groupBy("line").count()
                      .where(F.col("count") > max_documents).select("line"))
    parts = frequent.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    removed = (probably_in(lines, frequent, "line").withColumn("part", F.pmod("row", F.lit(PARTS)).cast("int"))
               .join(parts, ["line", "part"]).groupBy("row")
               .agg(F.sum("words").cast("bigint").alias("removed_words"), F.sort_array(F.collect_list("at")).alias("removed_lines")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    left = F.col("n_words") - F.col("removed_words")
    counts = shapes.drop("line_hashes", "line_words", "line_at", "digest")
    return (counts.join(removed, "row", "left").fillna(0, ["removed_words"]).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (100 * left >= min_left_percent * F.col("n_words")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "removed_words", "removed_lines"))


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines that ``removed`` numbers; all of it where that is null."""
    left = F.filter(F.split(text, "\n", -1), lambda _, at: ~F.array_contains(removed, at))
    return F.when(removed.isNull(), text).otherwise(F.array_join(left, "\n"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict of every document of a folder, with its source as the host."""
    return quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"))
