"""Connected components of edge tables."""

from __future__ import annotations

import random

from terracarbon.operators.components import _large_star, _small_star, connected_components


def test_components_are_named_by_their_smallest_node(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [(k + 1, k) for k in range(400, 440)] + [(7, 7), (900, 900), edges[0], edges[0][::-1]]
    least = {n: n for edge in edges if edge[0] != edge[1] for n in edge}
    for _ in least:
        for a, b in edges:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted(least.items())


def test_a_round_plans_few_reads_of_its_edges(spark, capsys):
    edges = spark.createDataFrame([(2, 1), (3, 2)], "a long, b long").checkpoint()
    _small_star(_large_star(edges)).explain()
    assert 1 <= capsys.readouterr().out.count("Scan ExistingRDD") <= 4
