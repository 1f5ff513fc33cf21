"""Products bought together, against plain counting on small made-up baskets."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest

from orderlake.operators.affinity import product_affinity


def counted(facts, known):
    baskets = defaultdict(set)
    for customer, product in facts:
        if customer is not None and product in known:
            baskets[customer].add(product)
    pairs = Counter(p for basket in baskets.values() for p in itertools.combinations(sorted(basket), 2))
    buyers = Counter(p for basket in baskets.values() for p in basket)
    return {(a, b): (n, n * len(baskets) / (buyers[a] * buyers[b])) for (a, b), n in pairs.items() if n > 1}


@pytest.mark.parametrize("share", [3, 2000])
def test_pairs_equal_plain_counting(spark, share):
    rng = random.Random(4)
    facts = [(rng.randrange(30), rng.randrange(40)) for _ in range(400)]
    facts += [(99, p) for p in range(80)] * 2 + [(98, p) for p in range(0, 80, 3)]  # two who buy nearly everything
    facts += [(None, 1), (5, None), (5, 777)]
    got = product_affinity(spark.createDataFrame(facts, "customer_id long, product_id long"),
                           spark.createDataFrame([(p,) for p in range(80)], "product_id long"), share).collect()
    want = counted(facts, set(range(80)))
    assert {(r.product_a, r.product_b): r.customers for r in got} == {k: n for k, (n, _) in want.items()} and len(got) == len(want)
    assert all(r.lift == pytest.approx(want[r.product_a, r.product_b][1]) for r in got)


def test_one_customer_with_everything_makes_no_pairs(spark):
    facts = [(1, p) for p in range(500)] + [(2, 3), (3, 4)]
    got = product_affinity(spark.createDataFrame(facts, "customer_id long, product_id long"), spark.range(500).toDF("product_id"))
    assert got.count() == 0
