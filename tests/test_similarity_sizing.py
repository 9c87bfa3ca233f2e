"""Test that set similarity search scales its partition count with row count, using synthetic sets."""

import random
from collections import defaultdict

from pyspark.sql.functions import spark_partition_id

from hirelake.operators import set_similarity, sizing
from tests.support import simulate_large_inputs, create_df, rows


def test_partitioning_depends_on_pair_count_not_shuffle_partitions_config(
    spark, monkeypatch
):
    session = simulate_large_inputs(spark)
    rng = random.Random(5)
    session.conf.set("spark.sql.shuffle.partitions", "1")
    monkeypatch.setattr(sizing, "TASK_BYTES", 32 * 1024)
    sets = {frozenset(rng.sample(range(12), 7)) for _ in range(400)}
    max_partition_shares = {}

    def spy_on(func_name):
        original_func = getattr(set_similarity, func_name)

        def record_partition_share(*args):
            pairs_df = original_func(*args)
            partition_sizes = [
                size for _, size in rows(pairs_df.groupBy(spark_partition_id()).count())
            ]
            max_partition_shares[func_name] = max(partition_sizes) / sum(
                partition_sizes
            )
            return pairs_df

        monkeypatch.setattr(set_similarity, func_name, record_partition_share)

    for func_name in ("_sorted_pairs", "_grid_join"):
        spy_on(func_name)
    sets_df = create_df(
        session, "items array<int>", [(sorted(items),) for items in sets]
    )
    actual = defaultdict(list)
    for items, _, similarity in rows(
        set_similarity.nearest_sets(sets_df, 12, 3, 0.7, orders=6)
    ):
        actual[frozenset(items)].append(similarity)

    assert max_partition_shares["_sorted_pairs"] < 0.5
    assert max_partition_shares["_grid_join"] < 0.5
    for a in sets:
        similarities = (len(a & b) / len(a | b) for b in sets if a != b)
        assert (
            sorted(actual[a])
            == sorted(value for value in similarities if value >= 0.7)[-3:]
        )
