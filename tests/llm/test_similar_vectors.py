"""Vectors of several lengths against a comparison of all pairs."""

import numpy as np

from cohortkit.llm.similar_vectors import similar_vectors


def test_vectors_of_every_length_are_linked(spark):
    draw = np.random.default_rng(3)
    rows = []
    for length, n in ((8, 60), (2, 40), (12, 30)):
        rows += [(len(rows) + i, v.tolist()) for i, v in enumerate(draw.standard_normal((n, length)))]
    rows += [(1000, [*rows[0][1], 0.0]), (1001, [0.0] * 8), (1002, []), (1003, None)]  # close only to one of another length
    found = {r.vec_id: r.n_links for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    for i, a in rows:
        expected = sum(i != j and bool(a) and bool(b) and len(a) == len(b) and any(a) and any(b)
                       and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95 for j, b in rows)
        assert found[i] == expected
    assert sum(found.values()) > 40
