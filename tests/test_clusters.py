"""Connected components on long chains, hubs and odd edges."""

from __future__ import annotations

from cinesift.operators.clusters import connected_components


def _components(spark, edges):
    df = spark.createDataFrame(edges, "id_a long, id_b long")
    return {r["id"]: r["cluster_id"] for r in connected_components(df).collect()}


def test_long_path_that_numbers_its_nodes_against_the_grain(spark):
    path = [0, *range(500, 0, -1)]
    assert _components(spark, list(zip(path, path[1:]))) == dict.fromkeys(range(501), 0)


def test_hub_and_separate_pair(spark):
    hub = [(1000, n) for n in range(2, 900)]
    got = _components(spark, [*hub, (5000, 4000)])
    assert got == dict.fromkeys([*range(2, 900), 1000], 2) | {5000: 4000, 4000: 4000}


def test_loops_repeats_and_nulls_are_ignored(spark):
    assert _components(spark, [(1, 1), (2, 3), (3, 2), (2, 3), (None, 4), (4, None)]) == {2: 2, 3: 2}
    assert _components(spark, []) == {}
