"""Connected components against a plain union of sets."""

import random

import pytest

from collospark.llm.components import components


def expected(edges: list[tuple]) -> dict[int, int]:
    root = {n: n for edge in edges if None not in edge for n in edge}
    for a, b in edges:
        if a is not None and b is not None:
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {n: new if r == old else r for n, r in root.items()}
    return {n: r for n, r in root.items() if n != r}


pick = random.Random(5)
GRAPHS = {
    "hub": [(5000, n) for n in range(1000, 1600)] + [(n, 3) for n in range(1600, 1700)] + [(1700, 1699)],
    "path": [(n, n + 1) for n in range(40)],
    "random": [(pick.randrange(300), pick.randrange(300)) for _ in range(200)],
    "odd": [(1, 1), (2, None), (7, 4), (4, 7), (7, 4)],
    "empty": [],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_smallest_reachable_node(spark, name):
    found = components(spark.createDataFrame(GRAPHS[name], "a bigint, b bigint")).collect()
    assert len({r["id"] for r in found}) == len(found)
    assert {r["id"]: r["root"] for r in found} == expected(GRAPHS[name])
