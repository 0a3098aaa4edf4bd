"""Groups of linked rows: right after every addition, and without a task for every partition in every pass."""

import numpy as np
import pytest

from cohortkit.llm.components import connected_components, join_groups


def least_reachable(links):
    """{node: smallest node that links lead to}, one link after another."""
    root = {x: x for link in links for x in link}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {x: low if r == high else r for x, r in root.items()}
    return root


def links_of(spark, links):
    return spark.createDataFrame(links, "a long, b long")


def test_added_links_join_groups(spark):
    random = np.random.default_rng(5)
    first, more = ([(int(a), int(b)) for a, b in random.integers(0, 150, (n, 2)) if a != b] for n in (60, 40))
    roots = connected_components(links_of(spark, first))
    assert dict(roots.collect()) == least_reachable(first)
    joined = join_groups(roots, links_of(spark, more)).collect()
    assert len(joined) == len(dict(joined)) and dict(joined) == least_reachable(first + more)


@pytest.fixture
def many_partitions(spark):
    wanted = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_few_links_take_few_tasks(spark, many_partitions):
    context = spark.sparkContext
    context.setJobGroup("few links", "a chain of links")
    try:
        found = connected_components(links_of(spark, [(i, i + 1) for i in range(40)])).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = {s for job in status.getJobIdsForGroup("few links") for s in status.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for s in stages if (info := status.getStageInfo(s)))
    assert {r.root for r in found} == {0}
    assert 0 < tasks < 1000
