"""Shared passages against a search through every window of every item."""

import os
import re

import numpy as np
from pyspark.sql import functions as F

from cohortkit.llm import decontamination


def words(text):
    return re.findall(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower())


def searched(docs, items, window=10):
    """n_words, n_hit and item ids by document, from all windows of all items."""
    places = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            places.setdefault(tuple(w[i:i + window]), set()).add(item)
    sizes = {len(k) for k in places}
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in places:
                    hit.update(range(i, i + size))
                    found |= places[tuple(w[i:i + size])]
        out.append((doc, len(w), len(hit), sorted(str(x) for x in found if x is not None), bool(hit)))
    return sorted(out, key=str)


def test_overlap_equals_search(spark):
    rng = np.random.default_rng(3)

    def draw(n):  # few different words, so that chance matches occur as well
        return rng.choice(["uno", "dos", "tres", "Ça", "4"], n).tolist()

    items = [(i, " ".join(draw(n))) for i, n in enumerate([10, 11, 25, 40, 9, 7, 7, 12])]
    items += [(8, None), (9, " .,- "), (10, items[2][1]), (2, items[3][1]), (None, items[0][1]), (11, "tres 4 x")]
    docs = []
    for i in range(60):
        text = draw(int(rng.integers(0, 60)))
        for _ in range(i % 3):
            part = (items[int(rng.integers(0, 8))][1]).split()
            a = int(rng.integers(0, len(part)))
            at = int(rng.integers(0, len(text) + 1))
            text[at:at] = part[a:a + int(rng.integers(8, 14))]
        docs.append((i, [" ", ", ", "\n"][i % 3].join(text).upper() if i % 2 else " ".join(text)))
    docs += [(60, None), (60, ""), (61, docs[1][1]), (61, docs[1][1]), (None, docs[2][1]), (62, " ".join(draw(30_000)))]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, item_id string, size int")
    found = decontamination.benchmark_overlap(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted([tuple(r) for r in found.collect()], key=str) == searched(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in decontamination.benchmark_overlap(docs, items).collect()] == [(1, 2, 0, [], False)]
    assert decontamination.benchmark_overlap(docs.limit(0), items).collect() == []


def test_folder_digests(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    found = decontamination.contaminated_documents(spark, folder)
    digest = {r[0]: r[1] for r in spark.createDataFrame(
        [(d, ",".join(x)) for d, _, _, x, _ in searched(docs, items)], "doc_id long, ids string").select(
            "doc_id", F.sha2(F.col("ids").cast("binary"), 256)).collect()}
    expected = {d: (d, n, hit, len(ids), digest[d], bad) for d, n, hit, ids, bad in searched(docs, items)}
    assert {r.doc_id: tuple(r) for r in found.collect()} == expected
    assert any(r[5] for r in expected.values())
