"""Test the generic operators against brute force, with a third of the rows on one hot key."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, spark_partition_id

from hirelake.operators import skew
from hirelake.operators.components import connected_components
from hirelake.operators.itemsets import cooccurrence_matrix, frequent_itemsets
from hirelake.operators.keyed import fingerprint
from hirelake.operators.ordering import with_lead_values, with_position, with_run_number
from hirelake.operators.quantiles import exact_quantiles
from hirelake.operators.ridge import fit_open_levels
from hirelake.operators.set_similarity import nearest_sets
from tests.support import (
    simulate_large_inputs,
    create_df,
    sort_rows,
    rows,
    collect_sorted,
)

SKEWED_SCHEMA = "id int, key string, value int"


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(2)
    keys = ["hot"] * 20 + [None, "", *map(str, range(38))]
    return [
        (n, rng.choice(keys), rng.choice([None, 1, 1, 1, 2, n])) for n in range(1500)
    ]


def group_by_key(records):
    groups = defaultdict(list)
    for row in records:
        groups[row[1]].append(row)
    return groups


def largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in rows(df.select(spark_partition_id(), "*"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_positions_are_consecutive_across_partitions(cluster, skewed):
    numbered_df = with_position(
        create_df(cluster, SKEWED_SCHEMA, skewed), [desc("id")], by=["key"]
    )
    expected = [
        (*row, position)
        for group in group_by_key(skewed).values()
        for position, row in enumerate(reversed(group), start=1)
    ]
    assert collect_sorted(numbered_df) == sort_rows(expected)
    assert largest_task_share(numbered_df) < 0.3


def test_lead_values_cross_partition_boundaries(cluster, skewed):
    actual = rows(
        with_lead_values(create_df(cluster, SKEWED_SCHEMA, skewed), ["id"], "id", 3),
        "id",
        "following",
    )
    ids = [*range(len(skewed)), None, None, None]
    assert sorted(actual) == [(n, ids[n + 1 : n + 4]) for n in range(len(skewed))]


def test_run_numbers_continue_across_partitions(cluster, skewed):
    numbered_df = with_run_number(
        create_df(cluster, SKEWED_SCHEMA, skewed), ["key"], ["id"], ["value"]
    )
    expected = [
        (*row, run_number)
        for group in group_by_key(skewed).values()
        for run_number, (_, run) in enumerate(
            groupby(group, key=lambda row: row[2]), start=1
        )
        for row in run
    ]
    assert collect_sorted(numbered_df) == sort_rows(expected)
    assert largest_task_share(numbered_df) < 0.3


def test_quantiles_are_exact(cluster, skewed):
    probabilities = {
        "least": 0.0,
        "p37": 0.37,
        "median": 0.5,
        "p95": 0.95,
        "greatest": 1.0,
    }
    actual = rows(
        exact_quantiles(
            create_df(cluster, SKEWED_SCHEMA, skewed), ["key"], "value", probabilities
        )
    )
    groups = group_by_key(skewed)
    assert {row[0] for row in actual} == set(groups)
    for key, count, *quantiles in actual:
        values = [value for _, _, value in groups[key] if value is not None]
        assert count == len(values)
        assert quantiles == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )


@pytest.mark.parametrize("limit", [0, skew.BROADCAST_BYTES])
def test_lookup_join_above_and_below_broadcast_threshold(
    cluster, skewed, monkeypatch, limit
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    notes = {"hot": "busy", "": "blank", "unused": "absent"}
    lookup_df = create_df(cluster, "key string, note string", notes.items())
    joined_df = skew.lookup_join(
        create_df(cluster, SKEWED_SCHEMA, skewed), lookup_df, ["key"], ["id"], "left"
    )
    assert collect_sorted(joined_df, "id", "note") == sort_rows(
        (n, notes.get(key)) for n, key, _ in skewed
    )
    assert limit or largest_task_share(joined_df) < 0.3


def test_salted_join_balances_partitions_when_both_sides_are_skewed(spark, monkeypatch):
    session = simulate_large_inputs(spark)
    session.conf.set("spark.sql.shuffle.partitions", "32")
    left_df = create_df(
        session,
        "key string, id int",
        [("hot" if n else "alone", n) for n in range(300)],
    )
    right_df = create_df(
        session, "key string, note int", [("hot", n) for n in range(200)]
    )
    join_results = []
    original_join = type(left_df).join

    def record_join(*args):
        join_results.append(original_join(*args))
        return join_results[-1]

    monkeypatch.setattr(type(left_df), "join", record_join)
    joined_df = skew.salted_join(left_df, right_df, ["key"], ["id"], "left")
    expected = [(0, None), *((a, b) for a in range(1, 300) for b in range(200))]
    assert collect_sorted(joined_df, "id", "note") == sort_rows(expected)
    assert all(largest_task_share(df) < 0.25 for df in join_results if df.count() > 32)


def test_group_totals_avoid_partition_skew_on_hot_key(cluster, skewed):
    aggregations = {"size": (F.sum, lit(1)), "first": (F.min, "id")}
    result_df = skew.with_group_totals(
        create_df(cluster, SKEWED_SCHEMA, skewed), ["key"], ["id"], aggregations
    )
    groups = group_by_key(skewed)
    expected = [
        (n, len(groups[k]), groups[k][0][0]) for n, k, _ in skewed if k is not None
    ]
    assert collect_sorted(result_df, "id", "size", "first") == sort_rows(expected)
    assert largest_task_share(result_df) < 0.3


def test_fingerprints_differ_exactly_when_values_differ(spark):
    values = [
        ("a", None, 0.0),
        ("a", None, -0.0),
        (None, "a", 0.0),
        ("a", "", 0.0),
        ("", "a", 0.0),
    ]
    df = create_df(spark, "x string, y string, z double", values)
    fingerprints = [str(row) for row in rows(df.select(fingerprint(df.columns)))]
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints)) == 4


def test_connected_components_of_long_chain_star_and_cycle(cluster):
    nodes = random.Random(3).sample(range(1000), 400)
    chain = nodes[:100]
    star = nodes[100:397]
    cycle = nodes[397:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *combinations(cycle, 2),
    ]
    components_df = connected_components(create_df(cluster, "a int, b int", edges * 2))
    expected = [
        (n, min(component))
        for component in (chain, star, cycle)
        for n in component
        if n != min(component)
    ]
    assert collect_sorted(components_df) == sort_rows(expected)


def test_frequent_itemsets_and_cooccurrence_matrix_match_brute_force(cluster):
    rng = random.Random(4)
    vocabulary = list("abcdefghij")
    baskets = [
        rng.sample([*vocabulary, "unknown"], rng.randrange(9)) for _ in range(200)
    ]
    baskets += [["a", "b", "c"]] * 100 + [vocabulary]
    baskets_df = create_df(
        cluster, "items array<string>", [(basket,) for basket in baskets]
    )
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 5)
        for subset in combinations(sorted(set(basket) - {"unknown"}), size)
    )
    actual = rows(
        frequent_itemsets(baskets_df, "items", vocabulary, min_count=15, max_size=4)
    )
    assert {tuple(items): n for items, n in actual} == {
        s: n for s, n in counts.items() if n >= 15
    }
    expected_matrix = [
        [counts[tuple(sorted({a, b}))] for b in vocabulary] for a in vocabulary
    ]
    assert (
        cooccurrence_matrix(baskets_df, "items", vocabulary).tolist() == expected_matrix
    )


def test_ridge_converges_to_closed_form_solution(cluster):
    rng = random.Random(5)
    features = [*map(str, range(300)), "x", "y"]
    skewed_levels = ["0"] * 150 + features[:300]
    samples = [
        ([rng.choice(skewed_levels), rng.choice("xy")], rng.gauss())
        for _ in range(6000)
    ]
    design = np.array(
        [[feature in levels for feature in features] for levels, _ in samples],
        dtype=float,
    )
    expected = np.linalg.solve(
        design.T @ design + 5 * np.eye(302), design.T @ [y for _, y in samples]
    )
    effects_df = fit_open_levels(
        create_df(cluster, "levels array<string>, y double", samples), 5
    )
    assert dict(rows(effects_df, "level", "effect")) == pytest.approx(
        dict(zip(features, expected)), abs=1e-9
    )


def generate_similar_sets(rng, sizes, count):
    """Generate distinct sets by adding and removing a few items from random base sets."""
    base_sets = [set(rng.sample(range(90), size)) for size in sizes]
    variants = set()
    while len(variants) < count:
        base_set = rng.choice(base_sets)
        dropped = rng.sample(sorted(base_set), rng.randrange(len(base_set) // 3))
        added = rng.sample(range(90), rng.randrange(len(base_set) // 4 + 1))
        variants.add(frozenset(base_set - set(dropped) | set(added)))
    return variants


@pytest.mark.parametrize("sizes, share", [([5, 7, 10, 13], 1), ([14, 17, 30, 60], 0.9)])
def test_nearest_sets(cluster, sizes, share):
    def jaccard(a, b):
        return len(set(a) & set(b)) / len(set(a) | set(b))

    sets = generate_similar_sets(random.Random(6), sizes, 200)
    sets_df = create_df(
        cluster, "items array<int>", [(sorted(items),) for items in sets]
    )
    actual = rows(nearest_sets(sets_df, universe=90, k=3, threshold=0.7))
    assert all(
        a != b and 0.7 <= similarity == jaccard(a, b) for a, b, similarity in actual
    )
    assert len({(tuple(a), tuple(b)) for a, b, _ in actual}) == len(actual)
    assert max(Counter(tuple(a) for a, _, _ in actual).values()) == 3
    top_similarities = (
        sorted(jaccard(a, b) for b in sets if a != b)[-3:] for a in sets
    )
    optimal_total = sum(
        value for values in top_similarities for value in values if value >= 0.7
    )
    assert (
        sum(similarity for _, _, similarity in actual) >= share * optimal_total - 1e-9
    )


@pytest.mark.parametrize("pool, sizes", [(56, range(37, 41)), (22, range(5, 12))])
def test_nearest_sets_has_full_recall_when_most_pairs_are_below_threshold(
    cluster, pool, sizes
):
    rng = random.Random(3)
    samples = (rng.sample(range(80 - pool, 80), rng.choice(sizes)) for _ in range(2500))
    bitmasks = {
        tuple(sorted(items)): sum(1 << item for item in items) for items in samples
    }
    sets_df = create_df(
        cluster, "items array<int>", [(list(items),) for items in bitmasks]
    )
    actual = defaultdict(list)
    for items, _, similarity in rows(
        nearest_sets(sets_df, universe=90, k=3, threshold=0.7)
    ):
        actual[tuple(items)].append(similarity)
    for items, a in bitmasks.items():
        similarities = (
            (a & b).bit_count() / (a | b).bit_count()
            for b in bitmasks.values()
            if a != b
        )
        assert (
            sorted(actual[items])
            == sorted(value for value in similarities if value >= 0.7)[-3:]
        )
