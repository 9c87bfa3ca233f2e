"""Check approximate, graph and similarity queries, which have no SQL form, against brute force."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from hirelake.plans import sketches
from hirelake.plans.skill_network import skill_pairs
from hirelake.queries import estimates, skills, sql_parts
from tests.support import (
    START,
    create_df,
    rows,
    run_sql,
    compute_expected_silver,
    arrow_to_rows,
)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_postings(spark, any_dir):
    reference_sql = f"""
    SELECT job_publisher, {sql_parts.utc_date("fetched_at", "week")} AS week, count(DISTINCT job_id)
    FROM posting_feed WHERE job_id IS NOT NULL AND job_publisher IS NOT NULL
    GROUP BY ROLLUP (job_publisher, week)
    """
    expected = {
        row[:2]: approx_count(row[2])
        for row in arrow_to_rows(run_sql(reference_sql, any_dir))
    }
    actual = rows(estimates.approx_distinct_postings(spark, any_dir))
    assert len(actual) == len(expected)
    assert {row[1:3]: row[3] for row in actual} == expected


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    feed_df = spark.range(400_000).select(
        (col("id") % 150_001).cast("string").alias("job_id"),
        (col("id") % 2).cast("string").alias("job_publisher"),
        lit(START).alias("fetched_at"),
    )
    weekly_df = sketches.posting_sketches(feed_df)
    assert all(len(sketch) < 140_000 for (sketch,) in rows(weekly_df, "sketch"))
    counts = rows(sketches.distinct_postings(weekly_df))
    assert [row[3] for row in counts] == [approx_count(150_001)] * 5
    counts_with_duplicates = rows(
        sketches.distinct_postings(sketches.posting_sketches(feed_df.union(feed_df)))
    )
    assert set(counts_with_duplicates) == set(counts)


def test_employers_per_skill(spark, any_dir):
    reference_sql = f"""
    SELECT skill, count(*), count(DISTINCT {sql_parts.name_key("employer_name")})
    FROM {sql_parts.SKILL_MENTIONS} GROUP BY skill ORDER BY skill
    """
    expected = [
        (skill, n, approx_count(employers))
        for skill, n, employers in arrow_to_rows(run_sql(reference_sql, any_dir))
    ]
    assert (
        sorted(rows(estimates.approx_employers_per_skill(spark, any_dir))) == expected
    )


def test_employer_count_ignores_null_and_blank_names(spark):
    data = [(None, ["SQL"]), (" ", ["SQL", "dbt"]), ("a", ["dbt"]), (" A", ["dbt"])]
    silver_df = create_df(spark, "employer_name string, skills array<string>", data)
    assert sorted(rows(sketches.employers_per_skill(silver_df))) == [
        ("SQL", 2, 0),
        ("dbt", 3, 1),
    ]


def test_salary_quantiles(spark, any_dir):
    salaries = defaultdict(list)
    for posting in compute_expected_silver(any_dir):
        for skill in (
            posting["skills"] if (posting["mid_salary_annual"] or 0) > 0 else ()
        ):
            salaries[skill].append(posting["mid_salary_annual"])
    actual = rows(estimates.approx_salary_quantiles(spark, any_dir))
    assert {row[0]: row[1] for row in actual} == {
        skill: len(salaries[skill]) for skill in salaries
    }
    for skill, count, *quantiles in actual:
        values = sorted(salaries[skill])
        tolerance = 0.01 * count + 1
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_frequent_employers_when_cardinality_exceeds_sketch_capacity(spark):
    expected = {"agency": 30_000, "Agency ": 500, "": 700, "nearly": 399}
    names = [
        *Counter(expected).elements(),
        *(f"small {n}" for n in range(68_401)),
        *[None] * 5000,
    ]
    random.Random(8).shuffle(names)
    feed_df = create_df(
        spark, "employer_name string", [(name,) for name in names]
    ).repartition(3)
    del expected["nearly"]
    assert dict(rows(sketches.frequent_employers(feed_df))) == pytest.approx(
        expected, abs=100
    )


def test_skill_pairs_counts_only_listed_skills(spark):
    silver_df = create_df(
        spark, "skills array<string>", [(["SQL", "dbt", "Ada"],), (["Ada"],), ([],)]
    )
    assert rows(skill_pairs(silver_df)) == [("SQL", "dbt", 1, 1, 1, 3)]
    assert rows(skill_pairs(silver_df, ["SQL", "Ada"])) == [
        ("Ada", "SQL", 1, 2, 1, 1.5)
    ]


def build_skill_graph(data_dir):
    edges = defaultdict(Counter)
    for posting in compute_expected_silver(data_dir):
        for a, b in combinations(posting["skills"], 2):
            edges[a][b] += 1
            edges[b][a] += 1
    return edges


def test_centrality_is_the_fixed_point_of_pagerank(spark, any_dir):
    edges = build_skill_graph(any_dir)
    actual = rows(skills.skill_centrality(spark, any_dir))
    assert {skill: n for skill, n, _ in actual} == {
        skill: len(edges[skill]) for skill in edges
    }
    scores = {skill: score for skill, _, score in actual}
    for skill, score in scores.items():
        inflow = sum(
            scores[neighbor] * weight / edges[neighbor].total()
            for neighbor, weight in edges[skill].items()
        )
        assert score == pytest.approx(0.15 / len(edges) + 0.85 * inflow)


def test_community_modularity_is_at_least_greedy_baseline(spark, any_dir):
    edges = build_skill_graph(any_dir)
    degree = {skill: neighbors.total() for skill, neighbors in edges.items()}
    total_degree = sum(degree.values())

    def modularity_term(left, right):
        return sum(
            edges[a][b] - degree[a] * degree[b] / total_degree
            for a in left
            for b in right
        )

    greedy_communities = [[skill] for skill in sorted(edges)]
    while len(greedy_communities) > 1:
        left, right = max(
            combinations(greedy_communities, 2), key=lambda pair: modularity_term(*pair)
        )
        if modularity_term(left, right) <= 0:
            break
        greedy_communities.remove(right)
        left += right

    actual = rows(skills.skill_communities(spark, any_dir))
    members = {
        name: [row[0] for row in actual if row[1] == name] for _, name, _ in actual
    }
    assert sorted(row[0] for row in actual) == sorted(edges)
    assert all(
        (min(members[name]), len(members[name])) == (name, n) for _, name, n in actual
    )
    modularity = sum(
        modularity_term(community, community) for community in members.values()
    )
    assert (
        modularity
        >= sum(
            modularity_term(community, community) for community in greedy_communities
        )
        - 1e-6
    )


def test_similar_postings(spark, any_dir):
    skill_sets = {
        p["job_id"]: set(p["skills"])
        for p in compute_expected_silver(any_dir)
        if len(p["skills"]) >= 5
    }

    def jaccard(a, b):
        return len(skill_sets[a] & skill_sets[b]) / len(skill_sets[a] | skill_sets[b])

    actual = rows(skills.similar_postings(spark, any_dir))
    assert all(
        a != b and 0.7 <= similarity == jaccard(a, b) for a, b, similarity in actual
    )
    assert len({row[:2] for row in actual}) == len(actual)
    assert max(Counter(row[0] for row in actual).values()) <= 5
    top_scores = (
        sorted(jaccard(a, b) for b in skill_sets if a != b)[-5:] for a in skill_sets
    )
    max_total_score = sum(
        score for scores in top_scores for score in scores if score >= 0.7
    )
    assert sum(row[2] for row in actual) >= 0.98 * max_total_score
