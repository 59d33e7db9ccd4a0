"""Connected components against a search from every node."""

from __future__ import annotations

import random

import pytest
from gridledger.llm import components


@pytest.mark.parametrize("task_edges", [1_000_000, 60])
def test_components_equal_a_search(spark, monkeypatch, task_edges):
    monkeypatch.setattr(components, "TASK_EDGES", task_edges)
    rng = random.Random(task_edges)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(150)] + [(i, i + 1) for i in range(400, 480)] + [(7, 7), (999, 999)]
    expected = {}
    for start in range(1000):  # the first node to reach another is the smallest
        reached = {start}
        while more := {y for a, b in edges for x, y in ((a, b), (b, a)) if x in reached} - reached:
            reached |= more
        if len(reached) > 1:
            for node in reached:
                expected.setdefault(node, start)
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long").repartition(5))
    assert sorted(map(tuple, found.collect())) == sorted(expected.items())


def test_no_edges(spark):
    assert components.connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).collect() == []
