"""Connected components against a plain search, settled by one task or by turns of joins."""

from __future__ import annotations

import random

import pytest

from lakeforge.llm.components import connected_components


@pytest.mark.parametrize("few", [0, 1_000_000])
def test_components_equal_a_plain_search(spark, few):
    chance = random.Random(7)
    links = [(chance.randrange(-200, 200), chance.randrange(-200, 200)) for _ in range(170)] + [(i, i + 1) for i in range(1000, 1006)] + [(5, 5)]
    around = {}
    for a, b in links:
        if a != b:
            around.setdefault(a, set()).add(b)
            around.setdefault(b, set()).add(a)
    wanted = {}
    for start in sorted(around):
        waiting = [start] if start not in wanted else []
        while waiting:
            node = waiting.pop()
            if node not in wanted:
                wanted[node] = start
                waiting += around[node]
    table = spark.createDataFrame(links, "a long, b long")
    assert {r.node: r.component for r in connected_components(table, few).collect()} == wanted
    assert connected_components(table.limit(0), few).count() == 0
