import random

from stratoflow.operators.components import connected_components


def test_chains_stars_and_random_graphs(spark):
    draw = random.Random(9)
    chain = list(range(100, 140))
    draw.shuffle(chain)
    links = [*zip(chain, chain[1:]), *[(200, k) for k in range(190, 230)], *[(draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(60)], (7, 7)]
    root = {n: n for pair in links for n in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert sorted(map(tuple, found)) == sorted((n, root[n]) for n in linked)
