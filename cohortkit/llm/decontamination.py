"""Benchmark passages in training documents, found by winnowing.

The words of a text make overlapping grams. Of the grams in every window of successive words only
the one with the smallest hash is kept, so two texts that share a whole window keep a gram in common,
though each keeps only a part of its grams. The kept grams of documents are joined with those of
benchmark items, and every match is extended word by word to both sides. As each shared window holds a
kept gram, matches need no more context than one window, and none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.tables import stored
from cohortkit.llm.udfs import arrow_function
from cohortkit.llm.words import PUNCTUATION, hashed_words, mix, window_hashes
from cohortkit.operators.bitmaps import BITS, bitmap_of
from cohortkit.runtime import ship_package

_SHAPE = "struct<n_words:bigint,grams:array<struct<gram:bigint,at:bigint,around:binary>>>"


def winnow(h: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams to keep among the word hashes of several texts with limits ``bounds``.

    The last smallest gram of every window of ``window`` words within a text is kept.
    """
    count = len(h) - window + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = mix(window_hashes(h, gram) + np.uint64(window))  # grams of other windows must not match
    least, at = grams[:count].copy(), np.arange(count)
    for step in range(1, window - gram + 1):
        later = grams[step:step + count]
        lower = later <= least
        least[lower] = later[lower]
        at[lower] = np.flatnonzero(lower) + step
    end = np.repeat(bounds[1:], np.diff(bounds))  # of the text that a word belongs to
    kept = np.unique(at[np.arange(count) + window <= end[:count]])
    return kept, grams[kept]


def kept_grams(text: Column, windows: list[int], longest: int, wanted: np.ndarray | None = None) -> Column:
    """Number of words of a text and its kept grams, each with the words around it.

    ``windows`` are the window lengths to winnow by; those below ``longest`` have one gram each. With
    ``wanted``, a bitmap of hashes, other grams are left out; without it the text is a benchmark item, and
    windows shorter than ``longest`` only hold for a text of just that length.
    """
    # words beyond the ends of a document and of an item have different marks, so they never match
    beyond = np.uint64(wanted is None)

    @arrow_function(_SHAPE)
    def winnowed(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in column:
            parts, words = [], []
            for row, h, bounds in hashed_words(texts, gaps=PUNCTUATION):
                words.append(np.diff(bounds))
                for window in windows:
                    gram = (longest + 1) // 2 if window == longest else window  # a short item is a gram of its own
                    at, value = winnow(h, bounds, window, gram)
                    if wanted is not None:
                        bit = value & np.uint64(BITS - 1)
                        found = wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0
                        at, value = at[found], value[found]
                    owner = np.searchsorted(bounds, at, "right") - 1
                    if wanted is None and window < longest:
                        whole = np.diff(bounds)[owner] == window
                        at, value, owner = at[whole], value[whole], owner[whole]
                    places = at[:, None] + np.arange(gram - longest, longest)[None, :]
                    inside = (places >= bounds[owner][:, None]) & (places < bounds[owner + 1][:, None])
                    around = np.where(inside, h[np.where(inside, places, 0)] if len(h) else 0, beyond).astype(np.uint64)
                    parts.append((owner + row, value, at - bounds[owner], [x.tobytes() for x in around]))
            owner = np.concatenate([p[0] for p in parts] or [np.zeros(0, np.int64)])
            order = np.argsort(owner, kind="stable")
            limits = np.searchsorted(owner[order], np.arange(len(texts) + 1)).astype(np.int32)
            value = np.concatenate([p[1] for p in parts] or [np.zeros(0, np.uint64)])[order].view(np.int64)
            at = np.concatenate([p[2] for p in parts] or [np.zeros(0, np.int64)])[order]
            around = [x for p in parts for x in p[3]]
            grams = pa.StructArray.from_arrays([pa.array(value), pa.array(at), pa.array([around[i] for i in order], pa.binary())],
                                               ["gram", "at", "around"])
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(words or [np.zeros(0, np.int64)])), pa.ListArray.from_arrays(pa.array(limits), grams)],
                ["n_words", "grams"])

    return winnowed(F.coalesce(text.cast("string"), F.lit("")))


def extend(document: Column, item: Column, gram: Column, longest: int) -> Column:
    """How many words before and after a matching gram of ``gram`` words are equal, from the words around it."""

    @arrow_function("struct<before:int,after:int>")
    def extended(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right, sizes in columns:
            size = sizes.to_numpy()
            before, after = np.zeros(len(size), np.int32), np.zeros(len(size), np.int32)
            for n in np.unique(size):
                rows = np.flatnonzero(size == n)
                a, b = (np.frombuffer(b"".join(x.take(pa.array(rows)).to_pylist()), np.uint64).reshape(len(rows), -1)
                        for x in (left, right))
                same, first = a == b, longest - n
                before[rows] = np.cumprod(same[:, :first][:, ::-1], axis=1).sum(1)
                after[rows] = np.cumprod(same[:, first + n:], axis=1).sum(1)
            yield pa.StructArray.from_arrays([pa.array(before), pa.array(after)], ["before", "after"])

    return extended(document, item, gram)


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text) with the words that it shares with ``items`` (item_id, text).

    Words are runs of letters, digits and characters beyond ASCII, with A-Z as a-z. A document word is
    hit if it lies in ``window`` successive words that also stand in an item, or in all words of an item that has
    fewer. Returns doc_id, n_words, n_hit (words hit), item_ids (the items with such windows, sorted as text)
    and contaminated (n_hit > 0).

    Null, empty and wordless texts have no words and match nothing. Repeated documents have a row each, also with equal
    or null ids. Items that share an id count as one; an item without id marks words but isn't listed.
    Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    words = stored(items.select(F.col("item_id").cast("string"), kept_grams(F.col("text"), list(range(1, window + 1)), window)
                                .alias("kept")).select("item_id", "kept.*"))
    size = F.least("n_words", F.lit(window)).cast("int")
    known = stored(words.select("item_id", size.alias("size"), F.inline("grams")).select("item_id", "size", "gram", "around").distinct())
    windows = sorted(r["size"] for r in known.select("size").distinct().collect())
    wanted = bitmap_of(known, "gram")
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                               kept_grams(F.col("text"), windows, window, wanted).alias("kept")).select("row", "doc_id", "kept.*"))
    gram = F.when(F.col("size") == window, (window + 1) // 2).otherwise(F.col("size"))
    met = (texts.select("row", F.inline("grams")).withColumnRenamed("around", "near").join(known, "gram")
           .select("row", "at", "item_id", "size", gram.alias("words"), extend(F.col("near"), F.col("around"), gram, window).alias("more"))
           .where(F.col("more.before") + F.col("words") + F.col("more.after") >= F.col("size"))
           .select("row", "item_id", (F.col("at") - F.col("more.before")).alias("first"),
                   (F.col("at") + F.col("words") + F.col("more.after")).alias("end")))
    earlier = Window.partitionBy("row").orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest(F.col("first"), F.coalesce(F.max("end").over(earlier), F.lit(0)))
    hits = met.withColumn("fresh", F.greatest(fresh, F.lit(0))).groupBy("row").agg(
        F.sum("fresh").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return texts.drop("grams").join(hits, "row", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        (n_hit > 0).alias("contaminated"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of every document of a folder with the folder's benchmark items, the items as number and digest."""
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_overlap(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
