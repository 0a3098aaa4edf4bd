"""Near-duplicate vectors by cosine, found with a forest of random projection trees.

Every tree splits the vectors again and again by their projection on a random direction. A
split lies where few vectors are, and those close to it go to both sides, so that similar
vectors rarely part; many trees make up for the rest. Vectors are compared within the leaves
only. A pair that meets in several leaves counts in the first of them. Large leaves are
compared in blocks, so no task holds more than two blocks, and what leaves a task grows with
its vectors, not with their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.components import connected_components
from cohortkit.llm.tables import stored
from cohortkit.runtime import ship_package

#: Rows of a block within a large leaf, and rows compared at a time.
BLOCK, _STRIP = 2048, 256


@dataclass
class Tree:
    """Nodes of one tree: direction of a level by row; per node its threshold, or nan for a leaf, and first child."""

    directions: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    spill: float

    def leaves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rows, leaves) of the unit vectors in ``unit``; a row may have several leaves."""
        rows, nodes, out = np.arange(len(unit)), np.zeros(len(unit), np.int64), []
        for direction in [*self.directions, None]:
            at_leaf = np.isnan(self.thresholds[nodes])
            out.append((rows[at_leaf], nodes[at_leaf]))
            rows, nodes = rows[~at_leaf], nodes[~at_leaf]
            if direction is None or not len(rows):
                break
            offset = (unit @ direction)[rows] - self.thresholds[nodes]
            low, high = offset <= self.spill, offset >= -self.spill
            child = self.children[nodes]
            rows, nodes = np.concatenate([rows[low], rows[high]]), np.concatenate([child[low], child[high] + 1])
        return np.concatenate([r for r, _ in out]), np.concatenate([n for _, n in out])


def grow_tree(sample: np.ndarray, total: int, leaf: int, spill: float, random: np.random.Generator) -> Tree:
    """Split ``sample`` until a leaf stands for at most ``leaf`` of the ``total`` vectors.

    A node also stays whole if every split would send more than a third of it to both sides (many
    vectors are nearly equal), or if too few of the sample are left to place one.
    """
    scale = spill / math.sqrt(sample.shape[1])  # a unit vector's projection varies by 1 / sqrt(dimensions)
    thresholds, children, directions = [math.nan], [0], []
    level = [(0, np.arange(len(sample)))]
    while level:
        direction = random.standard_normal(sample.shape[1])
        direction /= np.linalg.norm(direction)
        at, below = sample @ direction, []
        for node, rows in level:
            if len(rows) * total <= leaf * len(sample) or len(rows) < 32:
                continue
            places = np.sort(at[rows])
            tried = np.quantile(places, np.linspace(0.1, 0.9, 33))
            shared = np.searchsorted(places, tried + scale, "right") - np.searchsorted(places, tried - scale)
            larger = np.abs(np.searchsorted(places, tried) - len(rows) / 2)
            best = int(np.argmin(shared + 0.2 * larger))
            if 3 * shared[best] > len(rows):
                continue
            thresholds[node], children[node] = tried[best], len(thresholds)
            below += [(len(thresholds), rows[at[rows] <= tried[best] + scale]),
                      (len(thresholds) + 1, rows[at[rows] >= tried[best] - scale])]
            thresholds += [math.nan] * 2
            children += [0] * 2
        directions.append(direction)
        level = below
    return Tree(np.array(directions), np.array(thresholds), np.array(children), scale)


def unit_vectors(column: pa.Array) -> np.ndarray:
    """The vectors of a list column without nulls, all of one length, scaled to unit length in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def leading_components(column: pa.Array, n: int) -> np.ndarray:
    """The first ``n`` components (0 where there are fewer) of vectors of any length, each scaled to unit length before."""
    lengths, values = column.value_lengths().to_numpy(), column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts, rows = np.cumsum(lengths) - lengths, np.repeat(np.arange(len(column)), lengths)
    at = np.arange(len(values)) - starts[rows]
    scaled = values / np.sqrt(np.bincount(rows, values * values))[rows]
    out = np.zeros((len(column), n))
    out[rows[at < n], at[at < n]] = scaled[at < n]
    return out


def merge_labels(labels: np.ndarray, links: np.ndarray, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Give all rows that ``links`` (rows by others) connect the smallest of their labels."""
    i, j = np.nonzero(links)
    pairs = np.unique(np.sort(np.stack([labels[rows[i]], labels[others[j]]], 1), axis=1), axis=0)
    parent = np.arange(len(labels))
    for a, b in pairs[pairs[:, 0] < pairs[:, 1]].tolist():
        while parent[a] != a:
            a = parent[a]
        while parent[b] != b:
            b = parent[b]
        parent[max(a, b)] = min(a, b)
    while (parent[parent] != parent).any():
        parent = parent[parent]
    return parent[labels]


def compare_blocks(similarity: float):
    """A function over two blocks of a leaf that gives each vector its new links and the smallest vector they lead to."""

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        leaf, _, first, second = (k.as_py() for k in key)
        table = table.sort_by("vec_id").combine_chunks()
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        unit = unit_vectors(table["embedding"].combine_chunks())
        block = table["block"].to_numpy()
        member = table["leaves"].to_pylist()
        earlier = np.full((len(ids), max(map(len, member))), -1)  # leaves before this one
        for i, leaves in enumerate(member):
            found = [x for x in leaves if x < leaf]
            earlier[i, :len(found)] = found
        left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
        count, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for start in range(0, len(left), _STRIP):
            rows = left[start:start + _STRIP]
            links = unit[rows] @ unit[right].T >= similarity
            if first == second:
                links &= rows[:, None] < right[None, :]
            i, j = np.nonzero(links)
            for at in range(0, len(i), 1 << 18):
                x, y = i[at:at + (1 << 18)], j[at:at + (1 << 18)]
                a, b = earlier[rows[x]], earlier[right[y]]
                met = np.zeros(len(x), bool)
                for column in a.T:
                    met |= ((column[:, None] == b) & (column[:, None] >= 0)).any(1)
                links[x[met], y[met]] = False
            np.add.at(count, rows, links @ copies[right])
            np.add.at(count, right, copies[rows] @ links)
            labels = merge_labels(labels, links, rows, right)
        linked = np.flatnonzero(count)
        return pa.table({"vec_id": ids[linked], "links": count[linked], "least": ids[labels[linked]]})

    return compare


def similar_vectors(vectors: DataFrame, similarity: float = 0.95, trees: int = 8, leaf: int = 1000,
                    spill: float = 0.2, sample: int = 50_000, seed: int = 0) -> DataFrame:
    """Links between all rows of ``vectors`` (vec_id, embedding) with a cosine of at least ``similarity``.

    Returns vec_id, n_links (other vectors linked directly), component_id (the smallest vec_id that links
    lead to, itself included) and kept (vec_id = component_id). Vectors that are null, empty or zero, or
    hold null or non-finite values, have no links. Only vectors of equal length are compared. Equal vectors
    are compared as one.

    The trees are placed by at most ``sample`` vectors of the most common length, and every vector is then put into them. A leaf
    has about ``leaf`` vectors while there are at most some ``leaf * sample / 32``; beyond that, raise ``sample``.
    """
    ship_package(vectors.sparkSession)
    plain = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = plain.where(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
    lengths = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    alone = vectors.select(F.col("vec_id").cast("bigint"))
    if lengths is None:
        return alone.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    members = stored(usable.select("vec_id", "embedding", F.xxhash64("embedding").alias("digest")))
    classes = stored(members.groupBy("digest", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    total = classes.count()
    rows = classes.where(F.size("embedding") == lengths.n).orderBy(F.xxhash64("vec_id")).limit(sample).select("embedding").toPandas()["embedding"]
    placed = np.stack(rows)
    placed /= np.linalg.norm(placed, axis=1, keepdims=True)
    dimensions, random = placed.shape[1], np.random.default_rng(seed)
    forest = vectors.sparkSession.sparkContext.broadcast(
        [grow_tree(placed, total, leaf, spill, random) for _ in range(trees)])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = leading_components(batch.column(1), dimensions)
            owners, leaves, first = [], [], 0
            for tree in forest.value:
                row, node = tree.leaves(unit)
                owners.append(row)
                leaves.append(node + first)
                first += len(tree.thresholds)
            owner, found = np.concatenate(owners), np.concatenate(leaves)
            order = np.lexsort((found, owner))
            limits = np.searchsorted(owner[order], np.arange(len(unit) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(limits), pa.array(found[order]))],
                ["vec_id", "embedding", "copies", "leaves"])

    located = stored(classes.select("vec_id", "embedding", "copies").mapInArrow(
        place, "vec_id bigint, embedding array<double>, copies bigint, leaves array<bigint>"))
    in_leaf = located.withColumn("leaf", F.explode("leaves")).withColumn("size", F.size("embedding"))
    blocks = in_leaf.groupBy("leaf", "size").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = in_leaf.join(blocks, ["leaf", "size"]).withColumn("block", own).select("*", other).select(
        "vec_id", "embedding", "copies", "leaves", "leaf", "size", "block", F.least("block", "other").alias("first"),
        F.greatest("block", "other").alias("second"))
    found = stored(dealt.groupBy("leaf", "size", "first", "second").applyInArrow(
        compare_blocks(similarity), "vec_id bigint, links bigint, least bigint"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    named = (classes.join(links, "vec_id", "left").join(roots, classes["vec_id"] == roots["node"], "left")
             .select("digest", classes["embedding"].alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                     .alias("links"), F.coalesce("root", classes["vec_id"]).alias("root")))
    equal = members.join(named, (members["digest"] == named["digest"]) & (members["embedding"] == named["same"]))
    resolved = equal.select(F.col("vec_id").alias("id"), "links", "root")
    component = F.coalesce("root", "vec_id")
    return alone.join(resolved, alone["vec_id"] == resolved["id"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings of a folder."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
