"""Matching treated to control rows on a score.

The greedy rules are stated one treated row after another, but their result is also the only stable
one: no treated row and control would both rather have each other, where controls prefer the
earlier treated row. So it can be reached in any order, by rows that ask for controls and controls
that drop a later row for an earlier one. Controls are cut into blocks by score. In each round a
task serves one block, to which rows come that may find their nearest control there; rows that
don't, or that are dropped, go on to another block. A few rounds settle all but the last rows, and
only blocks with newcomers are served again. No pair table is built.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.primitives import global_row_index, global_scan
from cohortkit.runtime import ship_package
from cohortkit.storage import written

#: Controls of a block, and the newcomers that it serves in a round (at most twice as many of each).
BLOCK_ROWS = 500_000

#: A row looks for controls in the block of its own score and in those to the left and right of it. For each
#: direction it keeps the next block, and the distance and number of a control that none there can beat.
DIRECTIONS = range(3)
SEEKER = ("turn bigint, score double, direction int, control bigint, "
          + ", ".join(f"block{i} bigint, distance{i} double, number{i} bigint" for i in DIRECTIONS))


def pooled(treated: DataFrame, control: DataFrame, id_col: str, score_col: str,
           group_cols: Sequence[str] = ()) -> DataFrame:
    """One frame: group columns, _role (1 treated, 0 control), _id, _score."""
    def side(df, role):
        return df.select(*[F.col(g) for g in group_cols], F.lit(role).alias("_role"),
                         F.col(id_col).cast("string").alias("_id"), F.col(score_col).cast("double").alias("_score"))
    return side(treated, 1).unionByName(side(control, 0))


class Blocks:
    """Ranges of the controls by score, numbered group by group in ascending order.

    ``edges`` has the group, score and number of the first control of every block. A score at which several
    blocks begin has blocks of its own, cut by number, so that the nearest control is always found in the
    order in which ties are served: the first block of that score, then the next.
    """

    def __init__(self, edges: Sequence[tuple[str, float, int]]):
        starts: dict[tuple[str, float], list[int]] = {}
        for group, low, number in sorted(edges):
            starts.setdefault((group, low), []).append(number)
        for group, low in [key for key, numbers in starts.items() if len(numbers) > 1]:
            starts.setdefault((group, float(np.nextafter(low, np.inf))), [-1])
        edges = [(group, low, number) for (group, low), numbers in sorted(starts.items()) for number in (-1, *numbers[1:])]
        self.low = np.array([low for _, low, _ in edges], dtype=float)
        self.group = np.array([group for group, _, _ in edges], dtype=object)
        #: no control of the block has a smaller number
        self.least = np.array([number for _, _, number in edges], dtype=np.int64)
        self.span: dict[str, tuple[int, int]] = {}
        for i, (group, _, _) in enumerate(edges):
            self.span[group] = (self.span.get(group, (i, i))[0], i + 1)
        #: first and last block of the same score, and the next one on the way to lower scores
        self.first, self.last = np.arange(len(edges)), np.arange(len(edges))
        for i in range(1, len(edges)):
            if self.least[i] >= 0:
                self.first[i] = self.first[i - 1]
        for i in reversed(range(len(edges) - 1)):
            if self.least[i + 1] >= 0:
                self.last[i] = self.last[i + 1]
        before = self.first - 1
        self.lower = np.where(self.last > np.arange(len(edges)), np.arange(len(edges)) + 1,
                              np.where(before < 0, -1, self.first[before]))
        self.high = self.low.copy()
        self.size = np.zeros(len(edges), dtype=np.int64)
        #: the latest turn that holds a control of the block; none while a control is free
        self.latest = np.full(len(edges), np.inf)

    def locate(self, groups: pd.Series, scores: pd.Series, numbers: pd.Series | None = None) -> np.ndarray:
        """The block of each control, or without ``numbers`` the first one of each score; -1 for groups without controls."""
        out = np.full(len(scores), -1, dtype=np.int64)
        for group, at in groups.groupby(groups).indices.items():
            if group in self.span:
                a, b = self.span[group]
                place = a + np.maximum(np.searchsorted(self.low[a:b], scores.to_numpy()[at], side="right") - 1, 0)
                out[at] = self.first[place]
        if numbers is not None:
            for first in np.unique(out[(out >= 0) & (self.last[out] > out)]):
                at = np.flatnonzero(out == first)
                least = self.least[first:self.last[first] + 1]
                out[at] = first + np.searchsorted(least, numbers.to_numpy()[at], side="right") - 1
        return out

    def step(self, block: np.ndarray, move: int, scores: np.ndarray, caliper: float) -> tuple[np.ndarray, np.ndarray]:
        """The neighbours of blocks, and how far their nearest score is at least (infinite beyond the caliper)."""
        target = block + 1 if move > 0 else self.lower[block]
        inside = np.clip(target, 0, len(self.low) - 1)
        distance = np.abs(scores - (self.high if move < 0 else self.low)[inside])
        ends = (inside != target) | (self.group[inside] != self.group[block]) | (distance > caliper)
        return inside, np.where(ends, np.inf, distance)

    def route(self, seekers: pd.DataFrame, caliper: float) -> pd.DataFrame:
        """Lead rows without a control to the block that may hold their nearest one; drop those with none left."""
        turn, score = seekers["turn"].to_numpy(), seekers["score"].to_numpy()
        seeking = seekers["control"].to_numpy() < 0
        block, distance, number = (seekers[[f"{name}{i}" for i in DIRECTIONS]].to_numpy().T.copy()
                                   for name in ("block", "distance", "number"))
        for i, move in zip(DIRECTIONS, (0, -1, 1), strict=True):
            while True:
                taken = np.flatnonzero(seeking & np.isfinite(distance[i]) & (self.latest[block[i]] < turn))
                if not len(taken):
                    break
                if move:
                    block[i, taken], distance[i, taken] = self.step(block[i, taken], move, score[taken], caliper)
                    number[i, taken] = self.least[block[i, taken]]
                else:
                    distance[i, taken] = np.inf
        nearest = np.lexsort((number.T, distance.T), axis=1)[:, 0]
        out = pd.DataFrame({"turn": turn, "score": score, "control": seekers["control"].to_numpy(),
                            "direction": np.where(seeking, nearest, seekers["direction"].to_numpy())})
        for i in DIRECTIONS:
            out[f"block{i}"], out[f"distance{i}"], out[f"number{i}"] = block[i], distance[i], number[i]
        return out[~seeking | np.isfinite(distance.min(axis=0))]


class FreeControls:
    """Controls of a block by score and number, with union-find links to the next free one on each side."""

    def __init__(self, scores: np.ndarray, numbers: np.ndarray):
        order = np.lexsort((numbers, scores))
        self.scores, self.numbers = scores[order], numbers[order]
        self.first_equal = np.searchsorted(self.scores, self.scores, side="left")
        self.after = list(range(len(scores) + 1))
        self.before = list(range(len(scores) + 1))  # shifted by one: 0 stands for none

    @staticmethod
    def _end(links: list[int], k: int) -> int:
        end = k
        while links[end] != end:
            end = links[end]
        while links[k] != end:
            links[k], k = end, links[k]
        return end

    def nearest(self, score: float) -> tuple[float, int, int] | None:
        """Distance, number and place of the nearest free control, ties by number."""
        at = int(np.searchsorted(self.scores, score, side="left"))
        places = [self._end(self.after, at)]
        left = self._end(self.before, at)
        if left:
            places.append(self._end(self.after, int(self.first_equal[left - 1])))
        found = [(abs(score - float(self.scores[k])), int(self.numbers[k]), k) for k in places if k < len(self.scores)]
        return min(found, default=None)

    def take(self, place: int) -> None:
        self.after[place] = place + 1
        self.before[place + 1] = place


def serve_block(seekers: pd.DataFrame, controls: pd.DataFrame, caliper: float, strict: bool) -> pd.DataFrame:
    """Give each row, in turn, its nearest free control of the block, unless another block may have a nearer one."""
    free = FreeControls(controls["score"].to_numpy(), controls["number"].to_numpy())
    seekers = seekers.sort_values("turn").reset_index(drop=True)
    direction = seekers["direction"].to_numpy()
    distance, number = (seekers[[f"{name}{i}" for i in DIRECTIONS]].to_numpy().copy() for name in ("distance", "number"))
    held = np.full(len(seekers), -1, dtype=np.int64)
    for row, (score, i) in enumerate(zip(seekers["score"].to_numpy(), direction, strict=True)):
        best = free.nearest(score)
        if best is None:
            continue
        if best[0] > caliper or (strict and best[0] >= caliper):
            distance[row, i] = np.inf
            continue
        distance[row, i], number[row, i] = best[:2]
        if all(best[:2] < (distance[row, j], number[row, j]) for j in DIRECTIONS if j != i):
            held[row] = best[1]
            free.take(best[2])
    seekers["control"] = held
    for i in DIRECTIONS:
        seekers[f"distance{i}"], seekers[f"number{i}"] = distance[:, i], number[:, i]
    return seekers


def _greedy(pool: DataFrame, caliper: float, group_cols: Sequence[str] = (), capacity: int = 1,
            strict: bool = False, block_rows: int | None = None) -> DataFrame:
    """Pairs of the rule: treated rows in ascending id order each take up to ``capacity`` free controls of
    their group, nearest first (ties by control id), within the caliper. ``turn`` numbers the picks in order."""
    block_rows = block_rows or BLOCK_ROWS
    spark = pool.sparkSession
    ship_package(spark)
    g = list(group_cols)
    rows = pool.where(F.col("_score").isNotNull() & ~F.isnan("_score"))
    rows = written(global_row_index(rows, ["_role", *g, "_id", "_score"], "_n"), "matching-rows")
    slim = rows.select("_role", F.to_json(F.struct(F.lit(0).alias("_"), *g)).alias("group"),
                       F.col("_n").alias("number"), F.col("_score").alias("score"))
    controls, treated = slim.where("_role = 0").drop("_role"), slim.where("_role = 1").drop("_role")

    # one driver row for each block
    slots = global_row_index(controls, ["group", "score", "number"], "_i").groupBy("group", F.floor(F.col("_i") / block_rows))
    blocks = Blocks([(r["group"], *r["first"]) for r in slots.agg(F.min(F.struct("score", "number")).alias("first")).collect()])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.assign(block=blocks.locate(pdf["group"], pdf["score"], pdf["number"]))[["block", "number", "score"]]

    controls = written(controls.mapInPandas(place, "block bigint, number bigint, score double"), "matching-controls")
    for r in controls.groupBy("block").agg(F.max("score").alias("high"), F.count("*").alias("size")).collect():
        blocks.high[r["block"]], blocks.size[r["block"]] = r["high"], r["size"]
    blocks.latest[blocks.size == 0] = -1

    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            home = blocks.locate(pdf["group"], pdf["score"])
            pdf, home = pdf[home >= 0], home[home >= 0]
            score = pdf["score"].to_numpy()
            out = pd.DataFrame({"turn": pdf["number"].to_numpy() * capacity, "score": score, "direction": 0, "control": -1})
            for i, move in zip(DIRECTIONS, (0, -1, 1), strict=True):
                start = blocks.last[home] if move < 0 else home
                block, distance = blocks.step(start, move, score, caliper) if move else (home, np.zeros(len(home)))
                out[f"block{i}"], out[f"distance{i}"], out[f"number{i}"] = block, distance, blocks.least[block]
            for pick in range(capacity):
                yield out.assign(turn=out["turn"] + pick)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield blocks.route(pdf, caliper)

    def serve(seekers: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        return serve_block(seekers.drop(columns="at"), members, caliper, strict)

    at = F.element_at(F.array(*[f"block{i}" for i in DIRECTIONS]), F.col("direction") + 1)
    state = treated.mapInPandas(start, SEEKER) if len(blocks.low) else spark.createDataFrame([], SEEKER)
    while len(blocks.low):
        state = written(state.mapInPandas(route, SEEKER).withColumn("at", at), "matching-routes")
        # a block serves its earliest newcomers first; the others wait or find it taken
        in_turn = Window.partitionBy("at").orderBy("part")
        parts = state.where("control < 0").groupBy("at", F.floor(F.col("turn") / block_rows).alias("part")).count()
        served = (parts.withColumn("ahead", F.sum("count").over(in_turn) - F.col("count")).where(F.col("ahead") < block_rows)
                  .groupBy("at").agg(((F.max("part") + 1) * block_rows).alias("until")).collect())
        if not served:
            break
        limits = F.broadcast(spark.createDataFrame([(r["at"], r["until"]) for r in served], "at bigint, until bigint"))
        state = state.join(limits, "at", "left")
        comes = F.col("until").isNotNull() & ((F.col("control") >= 0) | (F.col("turn") < F.col("until")))
        members = controls.join(limits.select(F.col("at").alias("block")), "block", "left_semi")
        columns = [f.split()[0] for f in SEEKER.split(", ")]
        settled = (state.where(comes).select(*columns, "at").groupBy("at")
                   .cogroup(members.groupBy("block")).applyInPandas(serve, SEEKER))
        state = written(settled.unionByName(state.where(~comes).select(*columns)).withColumn("at", at), "matching-state")
        held = state.where("control >= 0").groupBy("at").agg(F.count("*").alias("n"), F.max("turn").alias("latest"))
        for r in held.collect():
            if r["n"] == blocks.size[r["at"]]:
                blocks.latest[r["at"]] = r["latest"]
        state = state.drop("at")

    left = rows.select(*g, F.col("_n").alias("_t"), F.col("_id").alias("id_treated"), F.col("_score").alias("score_treated"))
    right = rows.select(F.col("_n").alias("control"), F.col("_id").alias("id_control"), F.col("_score").alias("score_control"))
    return (state.where("control >= 0").select("turn", "control", F.floor(F.col("turn") / capacity).alias("_t"))
            .join(left, "_t").join(right, "control")
            .select(*g, "id_treated", "id_control", "score_treated", "score_control",
                    F.abs(F.col("score_treated") - F.col("score_control")).alias("distance"), "turn"))


def match_nearest(pool: DataFrame, caliper: float, group_cols: Sequence[str] = (),
                  block_rows: int | None = None) -> DataFrame:
    """Greedy one-to-one nearest matching without replacement (inclusive caliper)."""
    return _greedy(pool, caliper, group_cols, block_rows=block_rows).drop("turn")


def match_radius(pool: DataFrame, caliper: float, group_cols: Sequence[str] = ()) -> DataFrame:
    """Each treated row in order takes every still-free control within the
    caliper; equivalently each control goes to the first treated row (by id)
    with |score difference| ≤ caliper.

    No task holds a whole group and there is no pair table: treated scores are cut into buckets of
    the caliper's width, so a control's window, shrunk by a tiny margin, is
    the upper part of one bucket, whole middle buckets and the lower part of
    another. The smallest treated rank in a bucket's upper (lower) part is a
    running minimum over the bucket in descending (ascending) score order,
    read at the window edge by one ordered scan over treated and control rows
    together. Treated scores within the margin of the window edges are
    checked exactly against the caliper through a join on distinct scores."""
    h = float(caliper)
    g = list(group_cols)
    treated = global_row_index(pool.where(F.col("_role") == 1), g + ["_id"], "_rank")
    treated = treated.withColumn("_k", F.floor(F.col("_score") / F.lit(h)).cast("long"))
    controls = pool.where(F.col("_role") == 0).select(*g, F.col("_id").alias("_cid"), F.col("_score").alias("_cs"))
    top = pool.agg(F.max(F.abs("_score"))).collect()[0][0] or 0.0
    eps = 1e-9 * (abs(top) + h)

    def gkey(k):
        return F.concat_ws("\u0001", *[F.col(x).cast("string") for x in g], k.cast("string"))

    ckey = F.concat_ws("\u0001", *[F.col(x).cast("string") for x in g], F.col("_cid"))

    def side(order_sign: float, q):
        """Running min of treated ranks in the edge bucket, read at edge q."""
        t_rows = treated.select(gkey(F.col("_k")).alias("_gk"), (F.col("_score") * order_sign).alias("_o"),
                                F.lit(0).alias("_kind"), F.col("_rank").alias("_v"),
                                F.lit(None).cast("string").alias("_ck"))
        kq = F.floor(q / F.lit(h)).cast("long")
        q_rows = controls.select(gkey(kq).alias("_gk"), (q * order_sign).alias("_o"), F.lit(1).alias("_kind"),
                                 F.lit(None).cast("long").alias("_v"), ckey.alias("_ck"))
        scanned = global_scan(t_rows.unionByName(q_rows), ["_o", "_kind"], "_v", "_best", "min", "_gk")
        return scanned.where(F.col("_kind") == 1).select("_ck", "_best")

    q1 = F.col("_cs") - F.lit(h) + F.lit(eps)
    q2 = F.col("_cs") + F.lit(h) - F.lit(eps)
    low = side(-1.0, q1)
    high = side(1.0, q2)
    k1 = F.floor(q1 / F.lit(h)).cast("long")
    k2 = F.floor(q2 / F.lit(h)).cast("long")
    bucket_min = treated.groupBy(gkey(F.col("_k")).alias("_gk")).agg(F.min("_rank").alias("_best"))
    middle = (controls.select(ckey.alias("_ck"), *g, k2.alias("_k2"),
                              F.explode(F.sequence(k1 + 1, F.greatest(k1 + 1, k2 - 1))).alias("_m"))
                      .where(F.col("_m") < F.col("_k2"))
                      .select("_ck", gkey(F.col("_m")).alias("_gk"))
                      .join(bucket_min, "_gk").select("_ck", "_best"))
    # treated scores within the margin of either window edge, checked exactly
    zone = 4 * eps
    distinct = (treated.groupBy(*g, "_score").agg(F.min("_rank").alias("_zr"))
                       .withColumn("_z", F.floor(F.col("_score") / F.lit(zone)).cast("long")))
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    edges = controls.select(*g, ckey.alias("_ck"), "_cs", F.explode(F.array(
        F.floor((F.col("_cs") - F.lit(h)) / F.lit(zone)), F.floor((F.col("_cs") + F.lit(h)) / F.lit(zone)))).alias("_e"))
    edges = (edges.select(*g, "_ck", "_cs", "_e", F.explode(offsets).alias("_d"))
                  .select(*g, "_ck", "_cs", (F.col("_e").cast("long") + F.col("_d")).alias("_z")))
    border = (edges.join(distinct, g + ["_z"])
                   .where(F.abs(F.col("_score") - F.col("_cs")) <= F.lit(h))
                   .select("_ck", F.col("_zr").alias("_best")))
    best = (low.unionByName(high).unionByName(middle).unionByName(border).where(F.col("_best").isNotNull())
               .groupBy("_ck").agg(F.min("_best").alias("_rank")))
    pairs = (controls.withColumn("_ck", ckey).join(best, "_ck")
                     .join(treated.select(*g, "_rank", F.col("_id").alias("id_treated"),
                                          F.col("_score").alias("score_treated")), g + ["_rank"]))
    out = pairs.select(*g, "id_treated", F.col("_cid").alias("id_control"), "score_treated",
                       F.col("_cs").alias("score_control"),
                       F.abs(F.col("score_treated") - F.col("_cs")).alias("distance"))
    return out.where(F.col("distance") <= F.lit(h))


def match_kernel(pool: DataFrame, caliper: float, k: int, block_rows: int | None = None,
                 kernel: str = "epanechnikov") -> DataFrame:
    """Kernel matching: up to k free controls per treated row by weight, stopping once pairs + k exceed
    the number of controls. Adds ``weight``.

    The "epanechnikov" weight is 1 - (d/h)² and needs a distance below the caliper h. The "gaussian" weight
    exp(-d²/2h²) never reaches zero, so it takes controls at any distance, and h only sets how fast it falls."""
    if kernel not in ("epanechnikov", "gaussian"):
        raise ValueError(f"unknown kernel {kernel!r}")
    widest = float("inf") if kernel == "gaussian" else caliper
    pairs = _greedy(pool, widest, capacity=k, strict=True, block_rows=block_rows)
    n_controls = pool.where(F.col("_role") == 0).count()
    keep = max(1, n_controls - k + 1)
    out = global_row_index(pairs, ["turn"], "_i").where(F.col("_i") < keep).drop("_i", "turn")
    share = F.pow(F.col("distance") / F.lit(float(caliper)), 2)
    return out.withColumn("weight", F.exp(-share / 2) if kernel == "gaussian" else 1 - share)
