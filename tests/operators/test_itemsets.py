import math
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

from tests.support import assert_same_rows, create_df, collect_sorted_rows
from topicworks.operators.itemsets import find_frequent_itemsets


def test_frequent_pairs_and_triples_match_brute_force(spark):
    rng = Random(11)
    large_basket = [f"rare{i}" for i in range(30)]
    baskets = [rng.choices("aabbcdefgé", k=rng.randrange(7)) for _ in range(114)]
    baskets += [large_basket] * 6
    counts = Counter(
        itemset
        for basket in baskets
        for size in (1, 2, 3)
        for itemset in combinations(sorted(set(basket)), size)
    )
    support = {itemset: count / len(baskets) for itemset, count in counts.items()}
    expected = [
        (
            list(itemset),
            len(itemset),
            count,
            support[itemset],
            support[itemset] / math.prod(support[(item,)] for item in itemset),
        )
        for itemset, count in counts.items()
        if len(itemset) > 1 and count >= 6
    ]

    baskets_df = create_df(spark, "id int, items array<string>", enumerate(baskets))
    result_df = find_frequent_itemsets(
        baskets_df, "id", "items", min_baskets=2, min_support=Fraction(1, 20)
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)
