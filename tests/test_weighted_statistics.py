"""A row with a count must give what that many equal rows give."""

import math

import numpy as np
import pytest

from cohortkit.operators import binning, correlation, woe
from tests.helpers import multiset


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up members: counted rows, and the same rows written out."""
    rng = np.random.default_rng(1)
    rows = [(float(rng.integers(0, 12)) if i % 9 else None, float("nan") if i % 13 == 0 else float(rng.normal()), 7.0,
             int(rng.integers(0, 2)), 2000 if i == 5 else int(rng.integers(1, 6))) for i in range(150)]
    schema = "a double, b double, same double, y int, n int"
    return (spark.createDataFrame(rows, schema).withColumnRenamed("n", "times"),
            spark.createDataFrame([(*r[:4], 1) for r in rows for _ in range(r[4])], schema), rows)


def test_correlations(tables):
    counted, written_out, rows = tables
    found = correlation.correlation_screen(counted, ["a", "b", "same"], "y", 0.01, "times").collect()
    assert multiset(found) == multiset(correlation.correlation_screen(written_out, ["a", "b", "same"], "y", 0.01).collect())
    x, y = np.array([(r[0], r[3]) for r in rows if r[0] is not None for _ in range(r[4])]).T
    by_name = {r.feature: r for r in found}
    assert math.isclose(by_name["a"].pearson, np.corrcoef(x, y)[0, 1], abs_tol=1e-9) and by_name["a"].n == len(x)
    assert by_name["same"].pearson is None and not by_name["same"].keep_spearman


def test_bins_and_weight_of_evidence(tables):
    counted, written_out, rows = tables
    specs = woe.fit_bins(counted, ["a", "b"], "y", weight="times")
    same = woe.fit_bins(written_out, ["a", "b"], "y")
    assert {k: v.edges for k, v in specs.items()} == {k: v.edges for k, v in same.items()}
    table = woe.woe_table(counted, specs, "y", "times").collect()
    assert multiset(table) == multiset(woe.woe_table(written_out, same, "y").collect())
    assert sum(r["count"] for r in table if r.feature == "a") == sum(r[4] for r in rows if r[0] is not None)
    with pytest.raises(ValueError):
        woe.fit_bins(counted, ["a"], "y", method="mdlp", weight="times")


@pytest.mark.parametrize("method", ["equal_width", "equal_freq", "chi2", "kmeans", "mdlp"])
def test_infinities_leave_edges_in_order(spark, method):
    values = [float(i) for i in range(40)] + [float("inf")] * 4 + [float("-inf")] * 2 + [float("nan"), None]
    df = spark.createDataFrame([(v, int((v or 0) > 20)) for v in values], "v double, y int")
    edges = binning.fit(df, "v", method, 5, "y").edges
    assert len(edges) > 1 and all(a < b for a, b in zip(edges, edges[1:], strict=False))
    if method in ("equal_width", "equal_freq"):
        assert (edges[0], edges[-1]) == (-1, 40)
