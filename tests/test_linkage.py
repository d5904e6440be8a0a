import random

from servicebay.operators.linkage import connected_components


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(7)
    edges = [(i + d, f"chain{i}") for i in range(100, 160) for d in (0, 1)]  # one long chain in order of ids
    edges += [(i, "star") for i in range(300, 400)] + [(500, "alone"), (500, "alone"), (501, None)]
    edges += [(rng.randrange(600, 700), f"r{rng.randrange(70)}") for _ in range(120)]
    label = {n: n for n, _ in edges}
    changed = True
    while changed:
        changed = False
        for n, k in edges:
            least = min(label[m] for m, other in edges if k is not None and other == k or m == n)
            changed, label[n] = changed or least < label[n], min(least, label[n])
    got = {r.client_id: r.label for r in connected_components(
        spark.createDataFrame(edges, "client_id long, key string")).collect()}
    assert all(label[n] == found for n, found in got.items())
    assert all(label[n] == n for n in label if n not in got)
