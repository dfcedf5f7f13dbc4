"""Device groups against a union-find, on made-up links."""

import random
from collections import Counter

from keystone.plans.accounts import device_groups


def by_union_find(rows):
    users, devices = {u for u, _ in rows if u is not None}, {}
    above = {u: u for u in users}

    def root(u):
        while above[u] != u:
            u = above[u]
        return u

    for user, device in rows:
        if user is not None and device is not None:
            a, b = sorted((root(user), root(devices.setdefault(device, user))))
            above[b] = a
    size, held = Counter(map(root, users)), Counter(root(u) for u in devices.values())
    return sorted((u, root(u), size[root(u)], held[root(u)]) for u in users)


def test_groups_equal_a_union_find(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(300), rng.randrange(400)) for _ in range(330)]
    rows += [(u, 1000) for u in range(500, 560)]  # a device that many share
    chain = rng.sample(range(2000, 2060), 60)
    rows += [(u, 3000 + n + side) for n, u in enumerate(chain) for side in (0, 1)]  # a long chain in mixed order
    rows += [(None, 5), (None, None), (-7, None), (9000, 9000), rows[0], rows[0]]
    found = device_groups(spark.createDataFrame(rows, "user_id long, device_id long"))
    assert sorted(map(tuple, found.collect())) == by_union_find(rows)
    assert device_groups(spark.createDataFrame([], "user_id long, device_id long")).count() == 0
