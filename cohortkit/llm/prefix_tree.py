"""The tree of shared beginnings among conversations, from their sorted order.

Conversations are sorted by their turns, so all that begin alike stand together. A sparse table over the
number of turns that neighbours share answers the minimum of any range at once. Each candidate beginning, one that two
neighbours share, searches by it for the first and the last conversation that has it, each on its own: the
members of a node are the rows between. Sums over them come from running sums.

Blocks of sorted rows are handled one by one. A node whose members reach into the next block is open: its
parts are added up afterwards. There are at most as many open nodes as blocks times turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.tables import stored
from cohortkit.runtime import ship_package
from cohortkit.storage import cut_lineage

#: Bytes of a turn's digest. A conversation's path is the digests of its turns in order.
DIGEST = 16

_PART = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved bigint, node binary, parent binary, ends string, ends_sha256 string, first_end bigint")


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their beginning."""
    n = min(len(a), len(b)) // DIGEST
    x, y = (np.frombuffer(p, f"V{DIGEST}", n) for p in (a, b))
    differ = np.flatnonzero(x != y)
    return int(differ[0]) if len(differ) else n


class SparseTable:
    """Minimum of any range of ``values`` from those of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, step = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum from ``first`` to ``last``, both included."""
        out = np.empty(len(first), self.levels[0].dtype)
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        for k in np.unique(level):
            rows = level == k
            out[rows] = np.minimum(self.levels[k][first[rows]], self.levels[k][last[rows] - (1 << k) + 1])
        return out

    def last_above(self, at: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The furthest row so that all values after ``at`` up to it reach ``bound``."""
        at = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            inside = at + (1 << k) < len(self.levels[0])
            inside[inside] = self.levels[k][at[inside] + 1] >= bound[inside]
            at[inside] += 1 << k
        return at

    def first_above(self, at: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The earliest row so that all values after it up to ``at`` reach ``bound``."""
        at = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            inside = at - (1 << k) >= 0
            inside[inside] = self.levels[k][at[inside] - (1 << k) + 1] >= bound[inside]
            at[inside] -= 1 << k
        return at


@dataclass
class Block:
    """Successive rows of the sorted conversations: ids, paths, and characters of their turns.

    ``before`` and ``after`` count the turns that the first and the last row share with the rows next to the block;
    they are -1 at the ends of the table.
    """

    ids: np.ndarray
    paths: list[bytes]
    sizes: np.ndarray
    before: int
    after: int

    def __post_init__(self):
        self.length = np.array([len(p) // DIGEST for p in self.paths])
        self.shared = np.array([0] + [shared_turns(a, b) for a, b in zip(self.paths, self.paths[1:], strict=False)])
        self.common = SparseTable(self.shared)
        self.place = np.cumsum(self.length) - self.length
        self.run = np.append(0, np.cumsum(self.sizes))
        # turns that a row shares with the first and with the last row of the block
        self.with_first = np.minimum.accumulate(np.append(self.length[0], self.shared[1:]))
        self.with_last = np.minimum.accumulate(np.append(self.shared[1:], self.length[-1])[::-1])[::-1]

    def spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last row of every node of the block, and its depth."""
        n = len(self.ids)
        at = np.arange(1, n)
        first = np.append(self.common.first_above(at, self.shared[1:]), np.arange(n))
        last = np.append(self.common.last_above(at, self.shared[1:]), np.arange(n))  # a row alone has the rest of its turns
        spans, which = np.unique(np.stack([first, last], 1), axis=0, return_index=True)
        first, last, deepest = *spans.T, np.append(self.shared[1:], self.length)[which]
        around = np.append(self.shared, 0)
        outer = np.maximum(np.where(first > 0, around[first], -1), np.where(last < n - 1, around[last + 1], -1))
        rows = np.repeat(np.arange(len(spans)), deepest - outer)  # the same rows have all beginnings between the two depths
        depth = deepest[rows] - (np.cumsum(deepest - outer)[rows] - 1 - np.arange(len(rows)))
        return first[rows], last[rows], depth

    def text_before(self, row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Characters in the first ``depth`` turns of rows."""
        return self.run[self.place[row] + np.maximum(depth, 0)] - self.run[self.place[row]]

    def open_end(self, row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """1 or 2 if the first ``depth`` turns of a row go on before or after the block, else 0."""
        before = (self.with_first[row] >= depth) & (self.before >= depth)
        after = (self.with_last[row] >= depth) & (self.after >= depth)
        return np.where(depth < 0, 0, np.where(before, 1, np.where(after, 2, 0)))

    def beginnings(self, ends: np.ndarray, depth: np.ndarray) -> pa.Array:
        """Digests of open nodes: of the first ``depth`` turns of the first (1) or last (2) row; null for others."""
        known = {}
        for end, path in ((1, self.paths[0]), (2, self.paths[-1])):
            digest = hashlib.blake2b(digest_size=DIGEST)
            known[end] = [digest.digest()]
            for at in range(0, len(path) if (ends == end).any() else 0, DIGEST):
                digest.update(path[at:at + DIGEST])
                known[end].append(digest.copy().digest())
        return pa.array([known[e][d] if e else None for e, d in zip(ends.tolist(), depth.tolist(), strict=True)], pa.binary())

    def table(self) -> pa.RecordBatch:
        """The block's part of every node."""
        first, last, depth = self.spans()
        n, ids = len(self.ids), SparseTable(self.ids)
        old = np.append(self.before, self.shared[1:])  # turns that the row before has as well
        leaves = np.append(0, np.cumsum(np.append(self.shared[1:], self.after) < self.length))
        # a node saves its text once for every member but the first: for each row, what isn't new in it
        repeated = np.append(0, np.cumsum(self.text_before(np.arange(n), old)))
        above = self.text_before(first, depth - 1)
        saved = (repeated[last + 1] - repeated[first + 1] - (last - first + 1) * above
                 + self.text_before(first, np.maximum(old[first], depth - 1)))
        forks = np.flatnonzero(self.length > self.shared)
        forks = np.sort(self.shared[forks] * (n + 1) + forks)  # by the depth at which a row leaves the one before
        children = (np.searchsorted(forks, depth * (n + 1) + last, "right") - np.searchsorted(forks, depth * (n + 1) + first, "right")
                    + ((old[first] <= depth) & (self.length[first] > depth)))
        parent = ids.least(self.common.first_above(first, depth - 1), self.common.last_above(last, depth - 1))
        node, upper = self.open_end(first, depth), self.open_end(first, depth - 1)
        equal = np.append((self.shared[1:] == self.length[1:]) & (self.length[1:] == self.length[:-1]), False)
        stop = np.flatnonzero(~equal)[np.searchsorted(np.flatnonzero(~equal), first)] + 1  # after the last copy of a row
        ends = [",".join(map(str, self.ids[a:b].tolist())) if whole else ""
                for a, b, whole in zip(first.tolist(), stop.tolist(), (self.length[first] == depth).tolist(), strict=True)]
        numbers = [pa.array(x.astype(np.int64)) for x in (last - first + 1, children, leaves[last + 1] - leaves[first], saved)]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids.least(first, last)), pa.array(depth), pa.array(parent, mask=(depth == 0) | (upper > 0)), *numbers,
             self.beginnings(node, depth), self.beginnings(upper, depth - 1),
             pa.array([e if o else None for e, o in zip(ends, node.tolist(), strict=True)], pa.string()),
             pa.array([None if o else hashlib.sha256(e.encode()).hexdigest() for e, o in zip(ends, node.tolist(), strict=True)], pa.string()),
             pa.array(self.ids[first])], [field.split()[0] for field in _PART.split(", ")])


def conversation_paths(turns: DataFrame) -> DataFrame:
    """conv_id and turns (digest and characters of each, in order) of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by number, null first; of those with one number, repeated rows included, the order is that of their
    digests. A null role or text is empty. Rows without conv_id belong to no conversation. Only 16 bytes and a
    number a turn are gathered, not the texts.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turn = F.struct("turn", digest.alias("digest"), F.char_length(text).cast("bigint").alias("size"))
    return (turns.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"], t["size"])).alias("turns")))


def hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined texts of every node in rows (node, ends) that are sorted by node."""
    last, digest = None, None
    for batch in batches:
        out = []
        for node, ends in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if node != last:
                out += [(last, digest.hexdigest())] if digest else []
                last, digest = node, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in out], pa.binary()), pa.array([r[1] for r in out], pa.string())],
                                         ["node", "hash"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([digest.hexdigest()])], ["node", "hash"])


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """The tree of all beginnings of ``conversations`` (conv_id, turns as of ``conversation_paths``).

    A node stands for the conversations that start with the same turns, the root (depth 0) for all of them. Returns
    conv_id (the smallest of its members), depth (turns), parent_conv_id (null for the root), n_convs, n_children, n_leaves
    (nodes without children in its subtree, itself included), saved (characters of text that its subtree needn't hold again
    if every node holds its last turn once) and ends_sha256 (SHA-256 of the conv_ids that end there, ascending and joined by
    commas). Conversations without turns are members of the root only; without conversations there is no node. Equal
    conversations all count. Rows with the same conv_id count as different conversations.
    """
    ship_package(conversations.sparkSession)
    path = F.array_join(F.transform("turns", lambda t: F.hex(t["digest"])), "")
    rows = conversations.select("conv_id", F.unhex(path).alias("path"), F.col("turns.size").alias("sizes"))
    ordered = cut_lineage(rows.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"))
    ordered = ordered.withColumn("part", F.spark_partition_id())

    def outermost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first = first or batch.slice(0, 1)
                last = batch.slice(batch.num_rows - 1)
        if first:
            yield pa.RecordBatch.from_arrays([first["part"], first["path"], last["path"]], ["part", "first", "last"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = [-1 if a is None else shared_turns(a, b) for a, b in zip(batch["before"].to_pylist(), batch["first"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["part"], pa.array(shared, pa.int64())], ["part", "shared"])

    edges = ordered.select("part", "path").mapInArrow(outermost, "part int, first binary, last binary")
    before = F.lag("last").over(Window.orderBy("part"))  # one row a partition
    met = sorted(map(tuple, edges.select("part", "first", before.alias("before")).mapInArrow(meet, "part int, shared bigint").collect()))
    limits = {part: (shared, after) for (part, shared), (_, after) in zip(met, [*met, (None, -1)][1:], strict=True)}

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is None:
                before = limits[batch["part"][0].as_py()][0]
            else:
                shared = shared_turns(held["path"][-1].as_py(), batch["path"][0].as_py())
                yield _block(held, before, shared).table()
                before = shared
            held = batch
        if held is not None:
            yield _block(held, before, limits[held["part"][0].as_py()][1]).table()

    parts = stored(ordered.mapInArrow(blocks, _PART))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    ends = (parts.where("ends != ''").select("node", "first_end", "ends").repartition("node").sortWithinPartitions("node", "first_end")
            .select("node", "ends").mapInArrow(hash_ends, "node binary, hash string"))
    merged = stored(parts.where("node IS NOT NULL").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"), *sums)
        .join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("hash", F.sha2(F.lit("").cast("binary"), 256))))
    whole = parts.where("node IS NULL").unionByName(
        merged.drop("hash", "node").withColumn("parent_conv_id", F.lit(None).cast("bigint")), allowMissingColumns=True)
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("upper"))
    return whole.join(above, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "upper").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved", "ends_sha256")


def _block(batch: pa.RecordBatch, before: int, after: int) -> Block:
    return Block(batch["conv_id"].to_numpy(), batch["path"].to_pylist(), batch["sizes"].flatten().to_numpy(zero_copy_only=False).astype(np.int64),
                 before, after)
