"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Every document keeps the smallest hashes of its shingles, all from one hash function: its
sketch. The first of them are posted in inverted lists together with the hashes that follow.
Within a list, documents are sorted by what follows, in an order of its own for each list, so
similar ones stand side by side, and each is compared with its next few neighbours. The document of a list that has most
exact copies and similar neighbours is its hub, in a group of copies the original; all others are
compared with it too. So the lists stay linear in cost whatever their length, and a hot one is split over many
tasks. The union of the two sketches estimates the similarity; the pairs that it leaves are
confirmed on the full sets. Documents with equal sets are one class from the start.

That brings large groups together, but many pages of one template fill a list without being similar
enough, and keep linked ones apart. So documents that stand in crowded parts of several lists, next to others than
their own group, are compared by their rarest shingles as well: two sets of the wanted similarity differ in so
few shingles that they must share one of these, however much of a template they hold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.components import connected_components, join_groups
from cohortkit.llm.tables import stored
from cohortkit.llm.udfs import arrow_function
from cohortkit.llm.words import hashed_words, mix, window_hashes
from cohortkit.operators.bitmaps import probably_in
from cohortkit.runtime import ship_package

#: Hashes of a sketch that are posted, hashes that follow each in its list, neighbours compared there.
POSTED, FOLLOWING, NEIGHBOURS = 12, 16, 4
#: How far an estimate may lie below the similarity. A pair at the similarity falls lower in under one of 300 lists.
SLACK = 0.3
#: Crowded lists from which on a document is compared by its rarest shingles too. Documents in fewer have
#: nine lists or more in which neighbours are all that can be similar.
CROWDED = 4
#: 64-bit numbers of a form.
FORMS = 4


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``width``-word shingles of each text; one for a text with fewer words."""
    for _, h, bounds in hashed_words(texts):
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            # other widths must not collide with full shingles: their hashes have another number of steps
            yield np.unique(window_hashes(h[a:b], min(width, b - a))) if b > a else np.zeros(0, np.uint64)


def form(s: np.ndarray) -> np.ndarray:
    """Bits of a set: one of the smallest hash in each of 256 parts. Similar sets differ in few of them."""
    out = np.zeros(64 * FORMS, bool)
    part, first = np.unique(s % np.uint64(64 * FORMS), return_index=True)
    out[part] = (s[first] >> np.uint64(8)) & np.uint64(1)
    return np.packbits(out).view(np.int64)


def sketch(text: Column, width: int) -> Column:
    """n_shingles, a digest of the whole set (null if empty) and its smallest hashes."""

    @arrow_function("struct<n_shingles:bigint,digest:binary,smallest:binary>")
    def sketches(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in column:
            size, digests, smallest = [], [], []
            for s in shingle_sets(texts, width):
                size.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                smallest.append(s[:POSTED + FOLLOWING].tobytes())
            yield pa.StructArray.from_arrays([pa.array(size, pa.int64()), pa.array(digests, pa.binary()), pa.array(smallest, pa.binary())],
                                             ["n_shingles", "digest", "smallest"])

    return sketches(text)


def full_set(text: Column, width: int) -> Column:
    """The sorted shingle hashes of a text."""

    @arrow_function("array<bigint>")
    def sets(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in column:
            yield pa.array([s.view(np.int64) for s in shingle_sets(texts, width)], pa.list_(pa.int64()))

    return sets(text)


def forms(hashes: Column) -> Column:
    """The forms of full sets."""

    @arrow_function("array<bigint>")
    def formed(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sets in column:
            limits, values = sets.offsets.to_numpy(), sets.values.to_numpy(zero_copy_only=False).view(np.uint64)
            yield pa.array([form(values[a:b]) for a, b in zip(limits[:-1], limits[1:], strict=True)], pa.list_(pa.int64()))

    return formed(hashes)


def posted(smallest: Column) -> Column:
    """The hashes of a sketch whose inverted lists have it."""

    @arrow_function("array<bigint>")
    def first(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sketches in column:
            yield pa.array([np.frombuffer(s, np.int64)[:POSTED] for s in sketches.to_pylist()], pa.list_(pa.int64()))

    return first(smallest)


def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Inverted-list entries of sketches (doc_id, copies, n_shingles, smallest)."""
    for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
        rows = []
        for doc, copies, n, smallest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            hashes = np.frombuffer(smallest, np.uint64)
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            for i, value in enumerate(hashes[:POSTED]):
                # the two smallest under a hash that only this list uses: alike for similar documents
                first = np.sort(mix(hashes[i + 1:i + 1 + FOLLOWING] ^ value))[:2] >> np.uint64(32)
                place = sum(int(x) << shift for x, shift in zip(first, (31, 0), strict=False))
                following = short[i + 1:i + 1 + FOLLOWING].tobytes()
                rows.append((int(value.view(np.int64)), place, following, doc, n, n - i - 1, copies))
        columns = list(zip(*rows, strict=True)) or [()] * 7
        kinds = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         ["value", "place", "following", "doc_id", "n", "rest", "copies"])


def _padded(following: list[bytes]) -> np.ndarray:
    """Rows of hashes, filled up with the largest value."""
    rows = np.full((len(following), FOLLOWING), np.iinfo(np.int64).max)
    for i, x in enumerate(following):
        rows[i, :len(x) // 4] = np.frombuffer(x, np.uint32)
    return rows


def estimate(a: np.ndarray, b: np.ndarray, rest_a: np.ndarray, rest_b: np.ndarray) -> np.ndarray:
    """Estimated similarity of pairs that share a hash, from the hashes that follow it in both sketches.

    Rows of ``a`` and ``b`` are sorted and padded with the largest value; rest has the number of hashes
    that follow in the full set. Only the range that both rows cover counts.
    """
    top = np.iinfo(np.int64).max
    ends = [np.where(rest <= FOLLOWING, top - 1, np.where(x == top, -1, x).max(1)) for x, rest in ((a, rest_a), (b, rest_b))]
    within = np.minimum(*ends)[:, None]
    in_a, in_b = a <= within, b <= within
    shared = ((a[:, :, None] == b[:, None, :]) & in_a[:, :, None]).any(2).sum(1)
    return (shared + 1) / (in_a.sum(1) + in_b.sum(1) - shared + 1)


def compare_neighbours(similarity: float):
    """A function over sorted inverted-list entries that gives the pairs worth confirming."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            value, doc, n, rest = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2, 3, 4))
            part = [value, _padded(batch.column(1).to_pylist()), doc, n, rest]
            if kept is not None:
                part = [np.concatenate([x, y]) for x, y in zip(kept, part, strict=True)]
            old = 0 if kept is None else len(kept[0])
            value, following, doc, n, rest = part
            found = []
            for step in range(1, NEIGHBOURS + 1):
                i = np.arange(max(0, old - step), len(value) - step)
                j = i + step
                near = (value[i] == value[j]) & (np.minimum(n[i], n[j]) >= similarity * np.maximum(n[i], n[j]))
                i, j = i[near], j[near]
                for k in range(0, len(i), 4096):
                    x, y = i[k:k + 4096], j[k:k + 4096]
                    likely = estimate(following[x], following[y], rest[x], rest[y])
                    good = likely >= similarity - SLACK
                    x, y = doc[x[good]], doc[y[good]]
                    found.append((np.minimum(x, y), np.maximum(x, y), likely[good]))
            kept = [x[-NEIGHBOURS:] for x in part]
            a, b, likely = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                                              pa.array(likely, pa.float64())], ["a", "b", "likely"])

    return compare


def compare_with_hubs(entries: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b, likely) of the documents in inverted lists with the hub of each list.

    ``pairs`` are those of neighbours. A hub's pairs are the likeliest to be confirmed, so they are
    marked with a ``likely`` above 1.
    """

    @arrow_function("double")
    def likely(following: pa.Array, rest: pa.Array, other: pa.Array, other_rest: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for i in range(0, len(following), 4096):
            x, y = (_padded(column[i:i + 4096].to_pylist()) for column in (following, other))
            out.append(estimate(x, y, *(column[i:i + 4096].to_numpy() for column in (rest, other_rest))))
        return pa.array(np.concatenate(out))

    degree = (pairs.where(F.col("likely") >= similarity).select(F.explode(F.array("a", "b")).alias("doc_id"))
              .groupBy("doc_id").count())
    hubs = (entries.join(degree, "doc_id").groupBy("value")
            .agg(F.max(F.struct(F.col("count") + F.col("copies"), "doc_id", "following", "n", "rest")).alias("hub")))
    sizes = F.least("n", "hub.n") >= similarity * F.greatest("n", "hub.n")
    met = entries.join(hubs, "value").where(sizes & (F.col("doc_id") != F.col("hub.doc_id")))
    return (met.select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b"),
                       likely("following", "rest", "hub.following", "hub.rest").alias("likely"))
            .where(F.col("likely") >= similarity - SLACK).withColumn("likely", F.col("likely") + 1))


def confirm(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full sets are at least as similar as ``similarity``."""
    left, right = (
        probably_in(sets, pairs.select(F.col(end).alias("doc_id")), "doc_id").select(
            F.col("doc_id").alias(end), F.col("hashes").alias(name)) for end, name in (("a", "left"), ("b", "right")))
    shared = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - shared
    return pairs.join(left, "a").join(right, "b").where(100 * shared >= round(100 * similarity) * union).select("a", "b")


def crowded(entries: DataFrame, grouped: DataFrame) -> DataFrame:
    """doc_id and root of the documents that neighbours may not have told all about.

    ``grouped`` has the group (root) of each doc_id. In a list, documents with the same smallest following hash stand
    together. Where more of them do than are compared, and not all of one group, the part is crowded.
    """
    placed = stored(entries.join(grouped, "doc_id").select("doc_id", "root", "value", F.shiftright("place", 31).alias("near")))
    parts = (placed.groupBy("value", "near").agg(F.count("*").alias("size"), F.min("root").alias("low"), F.max("root").alias("high"))
             .where((F.col("size") > NEIGHBOURS + 1) & (F.col("low") < F.col("high"))))
    return placed.join(parts, ["value", "near"]).groupBy("doc_id", "root").count().where(F.col("count") >= CROWDED).drop("count")


def compare_rarest(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, likely, root_a, root_b) of documents in different groups that can be similar to ``percent``.

    ``sets`` has doc_id, root (its group) and hashes. Hashes are ordered by the number of sets that have them. Two similar
    sets share one of the first, for the smaller set even within a shorter part. The first that they share tells how many
    they can share at most. The largest group of a hash is only compared with the others. Sets of the
    wanted similarity whose forms differ in more bits than allowed have a chance of about one in three million.
    """
    n = F.size("hashes").alias("n")
    single = sets.select("doc_id", "root", n, F.explode("hashes").alias("value"))
    often = stored(single.groupBy("value").agg(F.count("*").alias("often")).where("often > 1"))
    of_document = Window.partitionBy("doc_id")
    place = F.row_number().over(of_document.orderBy("often", "value")) - 1 + F.col("n") - F.count("*").over(of_document)
    entries = stored(single.join(often, "value").withColumn("place", place).where(100 * (F.col("n") - F.col("place")) >= percent * F.col("n")))
    groups = entries.groupBy("value", "root").count().groupBy("value").agg(
        F.max_by("root", F.struct("count", "root")).alias("largest"), F.count("*").alias("groups"))
    met = stored(entries.join(groups.where("groups > 1"), "value").join(
        sets.select("doc_id", forms(F.col("hashes")).alias("form")), "doc_id"))
    larger, smaller = (met.select("value", *(F.col(c).alias(f"{c}_{end}") for c in ("doc_id", "root", "n", "form", "place", "largest")))
                       for end in ("a", "b"))
    smaller = smaller.where((100 + percent) * (F.col("n_b") - F.col("place_b")) >= 2 * percent * F.col("n_b"))
    outside = [F.col(f"root_{end}") != F.col(f"largest_{end}") for end in ("a", "b")]
    both = larger.where(outside[0]).join(smaller, "value").unionByName(larger.where(~outside[0]).join(smaller.where(outside[1]), "value"))
    shared = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    differing = sum((F.bit_count(F.col("form_a")[i].bitwiseXOR(F.col("form_b")[i])) for i in range(FORMS)), F.lit(0))
    bits = 64 * FORMS
    mean = bits * (100 - percent) / 200
    allowed = mean + 5 * (mean * (1 - mean / bits)) ** 0.5
    ordered = (F.col("n_a") > F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("doc_id_a") > F.col("doc_id_b")))
    possible = (ordered & (F.col("root_a") != F.col("root_b")) & ((100 + percent) * shared >= percent * (F.col("n_a") + F.col("n_b")))
                & (differing <= allowed))
    return both.where(possible).select(
        F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"), (1 - 2 * differing / bits).alias("likely"), "root_a", "root_b").distinct()


def paired_sets(docs: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """doc_id and hashes (the full set) of the documents in ``pairs`` (a, b)."""
    paired = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    return stored(probably_in(docs, paired, "doc_id").join(paired, "doc_id").select(
        "doc_id", full_set(F.col("text"), width).alias("hashes")))


def group_similar(pairs: DataFrame, sets: DataFrame, similarity: float, roots: DataFrame | None = None) -> DataFrame:
    """(node, root) of the documents that confirmed ``pairs`` (a, b, likely, root_a, root_b) connect, on top of known groups ``roots``.

    Large groups have many pairs. The likeliest pair of every document is confirmed first; pairs
    inside a group that has come together need no confirmation any more.
    """
    order = F.struct("likely", F.xxhash64("a", "b"), "a", "b")
    chosen = stored(pairs.groupBy("root_b").agg(F.max(order).alias("best")).select("best.a", "best.b"))
    found = stored(confirm(chosen, sets, similarity))
    roots = connected_components(found) if roots is None else join_groups(roots, found)
    left = pairs.select("a", "b").join(chosen, ["a", "b"], "left_anti")
    for end in ("a", "b"):
        root = roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
        left = left.join(root, end, "left").withColumn(f"root_{end}", F.coalesce(f"root_{end}", end))
    found = stored(confirm(stored(left.where("root_a != root_b").select("a", "b")), sets, similarity))
    return roots if found.isEmpty() else join_groups(roots, found)


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Groups of similar documents of ``docs`` (doc_id, text).

    Documents are linked if the sets of their ``width``-word shingles (A-Z as a-z) have a Jaccard
    similarity of at least ``similarity``, a whole number of percent. Returns one row per input row: doc_id,
    n_shingles, component_id (the smallest doc_id that links lead to, itself included) and kept
    (doc_id = component_id). Null, empty and blank texts have no shingles and no links; other columns
    are ignored. doc_id is expected to be unique and not null.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    percent = round(100 * similarity)
    sketches = stored(docs.select("doc_id", sketch(F.col("text"), width).alias("s")).select("doc_id", "s.*"))
    classes = stored(sketches.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"), F.first("smallest").alias("smallest")))
    entries = (classes.select("doc_id", "copies", "n_shingles", "smallest").mapInArrow(
        post, "value bigint, place bigint, following binary, doc_id bigint, n bigint, rest bigint, copies bigint"))
    repeated = classes.select(F.explode(posted(F.col("smallest"))).alias("value")).groupBy("value").count().where("count > 1").select("value")
    entries = stored(entries.join(repeated, "value"))
    order = [F.col("value"), F.col("place"), F.xxhash64("value", "doc_id")]
    neighbours = stored(entries.repartitionByRange(*order).sortWithinPartitions(*order)
                        .select("value", "following", "doc_id", "n", "rest")
                        .mapInArrow(compare_neighbours(similarity), "a bigint, b bigint, likely double")
                        .groupBy("a", "b").agg(F.max("likely").alias("likely")))
    pairs = stored(neighbours.unionAll(compare_with_hubs(entries, neighbours, similarity))
                   .groupBy("a", "b").agg(F.max("likely").alias("likely"))
                   .withColumns({"root_a": F.col("a"), "root_b": F.col("b")}))
    roots = group_similar(pairs, paired_sets(docs, pairs, width), similarity)
    grouped = classes.select("doc_id").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("root", "doc_id").alias("root"))
    unsure = stored(crowded(entries, grouped))
    sets = stored(probably_in(docs, unsure, "doc_id").join(unsure, "doc_id").select("doc_id", "root", full_set(F.col("text"), width).alias("hashes")))
    roots = group_similar(stored(compare_rarest(sets, percent)), sets, similarity, roots).withColumnRenamed("node", "doc_id")
    named = classes.join(roots, "doc_id", "left").select("digest", F.coalesce("root", "doc_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(named, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of a folder, on two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=2)
