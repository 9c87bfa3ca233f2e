"""Test the models against exact solutions where available, otherwise on held-out postings."""

import hashlib
import math
from collections import Counter
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, replace, when

from hirelake.models import imputation, suggestions, term_discovery
from hirelake.models.features import is_held_out
from hirelake.models.roles import cluster_roles
from hirelake.plans.postings import enrich
from hirelake.queries import models
from hirelake.queries.common import silver_postings
from hirelake.schemas import MIN_YEARS_COLUMN
from hirelake.sources.scratch import materialize
from tests.support import (
    aliases,
    postings,
    rows,
    compute_expected_silver,
    collect_sorted,
)


@pytest.fixture(scope="module")
def silver(spark, data_dir):
    return materialize(silver_postings(spark, data_dir))


def split(predictions_df, unknown=None):
    """Split (label, prediction) pairs into training and held-out sets, skipping unknown labels."""
    splits = {False: [], True: []}
    for job_id, held_out, label, prediction in rows(predictions_df):
        assert held_out == (hashlib.sha256(job_id.encode()).hexdigest()[0] in "0123")
        assert prediction is not None
        if label != unknown:
            splits[held_out].append((label, prediction))
    return splits[False], splits[True]


def test_salary_estimates_outperform_median_baseline(silver):
    model = imputation.estimate_salaries(silver)
    training, held_out = split(model.predictions)
    baseline = median(actual for actual, _ in training)
    error = median(abs(actual - estimate) for actual, estimate in held_out)
    assert error <= 0.9 * median(abs(actual - baseline) for actual, _ in held_out)
    assert model.quality.first().median_error == pytest.approx(error, rel=0.05)


def test_salary_estimates_fit_valid_high_salaries_and_ignore_outliers(spark):
    def make_posting(title, pay):
        return {
            "job_title": title,
            "min_salary": pay,
            "max_salary": pay,
            "salary_period": "YEAR",
        }

    typical = [make_posting("clerk", 90 + n % 21) for n in range(400)]
    records = [
        *typical,
        *[make_posting("chief", 1000)] * 200,
        *[make_posting("clerk", 1e12)] * 8,
    ]
    predictions_df = imputation.estimate_salaries(
        enrich(postings(spark, *records))
    ).predictions
    estimates = dict(rows(predictions_df, "actual_salary", "estimated_salary"))
    assert (estimates[1000], estimates[1e12]) == pytest.approx((1000, 100), rel=0.2)


def test_remote_probabilities_meet_auc_threshold(silver):
    model = imputation.predict_remote(silver)
    _, held_out = split(model.predictions)
    positives, negatives = (
        [p for label, p in held_out if label is target] for target in (True, False)
    )
    auc = mean((a > b) + (a == b) / 2 for a in positives for b in negatives)
    assert auc >= 0.85
    assert model.quality.first().auc == pytest.approx(auc)


def test_experience_range_predictions_outperform_majority_class_baseline(silver):
    model = imputation.predict_experience_range(silver)
    training, held_out = split(model.predictions, unknown="Not Found")
    ((majority_class, _),) = Counter(label for label, _ in training).most_common(1)
    accuracy = mean(label == predicted for label, predicted in held_out)
    baseline = mean(label == majority_class for label, _ in held_out)
    assert accuracy >= baseline + 0.15
    assert model.quality.first()[1:] == pytest.approx((accuracy, baseline))


SUPERVISED_MODELS = [
    (imputation.estimate_salaries, "min_salary", 9e9),
    (imputation.predict_remote, "is_remote", True),
    (imputation.predict_experience_range, MIN_YEARS_COLUMN, 40.0),
]


@pytest.mark.parametrize("fit, label, junk", SUPERVISED_MODELS)
def test_held_out_labels_do_not_leak_into_predictions(spark, odd_dir, fit, label, junk):
    def collect_predictions(df):
        return {row[0]: row[-1] for row in rows(fit(df).predictions)}

    silver_df = silver_postings(spark, odd_dir)
    corrupted_df = silver_df.withColumn(
        label, when(is_held_out(), junk).otherwise(col(label))
    )
    assert collect_predictions(corrupted_df) == collect_predictions(silver_df)


def test_models_handle_one_or_zero_labeled_postings(spark):
    pay = {"min_salary": 100, "max_salary": 200, "salary_period": "YEAR"}
    labeled = {"job_id": "a", "job_description": "9+ years", "is_remote": True, **pay}
    for records, expected in [([labeled, {}], [150, None, "8+"]), ([{}], [None] * 3)]:
        silver_df = enrich(postings(spark, *records))
        actual = [
            {row[-1] for row in rows(fit(silver_df).predictions)}
            for fit, *_ in SUPERVISED_MODELS
        ]
        assert actual == [{prediction} for prediction in expected]


def solve_ridge(samples, penalty):
    """Return each level's closed-form ridge coefficient, given (levels, target) pairs."""
    features = sorted({level for levels, _ in samples for level in levels})
    design = np.array(
        [[feature in levels for feature in features] for levels, _ in samples],
        dtype=float,
    )
    system = design.T @ design + np.diag(
        [penalty * (feature[0] != "intercept") for feature in features]
    )
    return dict(
        zip(
            features,
            np.linalg.solve(system, design.T @ [target for _, target in samples]),
        )
    )


def get_postings_with_salary(input_dir):
    return [
        posting
        for posting in compute_expected_silver(input_dir)
        if (posting["mid_salary_annual"] or 0) > 0
    ]


def test_pay_factors_match_closed_form_ridge_solution(spark, any_dir):
    def get_levels(posting):
        base_levels = [
            ("intercept", "intercept"),
            ("experience", posting["experience_range"]),
        ]
        return base_levels + [("skill", skill) for skill in posting["skills"]]

    samples = [
        (get_levels(p), math.log(p["mid_salary_annual"]))
        for p in get_postings_with_salary(any_dir)
    ]
    counts = Counter(level for levels, _ in samples for level in levels)
    expected = {
        level: (counts[level], pytest.approx(math.exp(effect), rel=1e-9))
        for level, effect in solve_ridge(samples, penalty=10).items()
    }
    actual = rows(models.skill_pay_regression(spark, any_dir))
    assert {row[:2]: row[2:] for row in actual} == expected


def test_city_pay_indexes_match_closed_form_ridge_solution(spark, any_dir):
    def get_levels(posting):
        city = ("city", posting["state"], posting["city"])
        return [
            city,
            ("by", posting["employer_name"]),
            ("range", posting["experience_range"]),
        ]

    required = ("state", "city", "employer_name")
    valid_postings = [
        p
        for p in get_postings_with_salary(any_dir)
        if all(p[name] is not None for name in required)
    ]
    log_pay = np.log([posting["mid_salary_annual"] for posting in valid_postings])
    effects = solve_ridge(
        list(zip(map(get_levels, valid_postings), log_pay - log_pay.mean())), penalty=5
    )
    city_counts = Counter(get_levels(posting)[0] for posting in valid_postings)
    mean_effect = mean(effects[city] for city in city_counts.elements())
    expected = {
        city[1:]: (
            count,
            pytest.approx(math.exp(effects[city] - mean_effect), rel=1e-8),
        )
        for city, count in city_counts.items()
    }
    assert {
        row[:2]: row[2:] for row in rows(models.city_pay_index(spark, any_dir))
    } == expected


def test_role_clusters_are_compact_and_deterministic(spark, any_dir):
    silver_df = materialize(silver_postings(spark, any_dir).select("job_id", "skills"))
    skills_by_job = {job_id: skills for job_id, skills in rows(silver_df) if skills}
    roles = cluster_roles(silver_df)
    members = collect_sorted(roles.members)
    assert sorted(row[0] for row in members) == sorted(skills_by_job)

    vocabulary = sorted(
        {skill for skills in skills_by_job.values() for skill in skills}
    )
    points = np.array(
        [[skill in skills_by_job[row[0]] for skill in vocabulary] for row in members],
        dtype=float,
    )
    cluster_ids, assignments = np.unique(
        [row[2] for row in members], return_inverse=True
    )
    centroids = np.array(
        [points[assignments == i].mean(axis=0) for i in range(len(cluster_ids))]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), assignments]
    assert set(cluster_ids) <= set(range(8))
    assert [row[3] for row in members] == pytest.approx(assigned_sq_distances)
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.82 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert dict(rows(roles.profiles, "cluster_id", "cluster_size")) == Counter(
        cluster_ids[assignments]
    )
    assert collect_sorted(cluster_roles(silver_df.repartition(7)).members) == members


def test_skill_suggestions_outperform_popularity_baseline(spark, data_dir):
    metrics = models.skill_suggestion_quality(spark, data_dir).first()
    assert metrics.hit_rate > metrics.baseline_hit_rate + 0.05


def test_skill_suggestions_come_from_similar_employers(spark):
    # Synthetic data: two employer groups, plus a new employer with some of the smaller group's skills.
    stacks = ["Kafka, Flink, Scala"] * 5 + ["Excel, Tableau"] * 9 + [None]
    records = [
        {"employer_name": f"Firm {n}", "job_description": s}
        for n, s in enumerate(stacks)
    ]
    records += [
        {"employer_name": name, "job_description": "Kafka"} for name in ("New", None)
    ]
    records += [{"employer_name": " NEW", "job_description": "Flink"}]
    suggestions_df = suggestions.suggest_skills(enrich(postings(spark, *records)))
    assert rows(suggestions_df, "employer", "position", "skill") == [
        ("new", 1, "Scala")
    ]


def test_proposes_unknown_terms_that_cooccur_with_known_skills(spark):
    # Zorbix Hub and Quill are fictional tools.
    descriptions = [
        "Daily work with SQL, Zorbix Hub, Python and Quill. Cover for teeth, eyes and pets",
        "<li>Python, dbt or ZORBIX HUB</li><li>SQL and quill</li>Cover for teeth, eyes and pets",
        "Kafka and Onlyonce",
        None,
    ]
    postings_df = postings(spark, *({"job_description": text} for text in descriptions))
    terms_df = term_discovery.propose_terms(
        postings_df, aliases(spark, ("Quill", "quill", True))
    )
    assert rows(terms_df, "term", "posting_count", "usually_with") == [
        ("zorbix hub", 2, "Python")
    ]


def test_proposes_terms_from_leading_long_and_bulleted_list_items(spark):
    # All unknown tools are fictional.
    benefits = (
        "Perks:\n- Dental cover\n- Free lunch\n<ul><li>Gym</li><li>Paid leave</li></ul>"
    )
    text_by_term = {
        "zorbix": "Zorbix, SQL and Python",
        "frob studio": "You will work every day with Frob Studio, SQL and Python",
        "lumix": "hands-on experience with lumix, sql and python",
        "quillo": "<ul><li>SQL</li>\n<li class='x'>Quillo</li><li>Python</li></ul>",
        "vantor": "Our stack\r\n- Vantor\r\n- SQL\r\n- Python",
        "glimmer": "You bring: • SQL. • Several years of deep knowledge of Glimmer. • Python",
        "nebulix": "SQL, Python or Nebulix would be a big plus",
    }
    descriptions = [f"{text}\n\n{benefits}" for text in text_by_term.values()] * 5
    postings_df = postings(spark, *({"job_description": text} for text in descriptions))
    terms_df = term_discovery.propose_terms(postings_df, aliases(spark))
    assert dict(rows(terms_df, "term", "posting_count")) == dict.fromkeys(
        text_by_term, 5
    )


def test_rediscovers_skills_replaced_with_unknown_aliases(spark, silver):
    replacements = {"Airflow": "zorbflow", "Kafka": "zorbka", "Snowflake": "zorbflake"}
    text_col = col("job_description")
    for skill, alias in replacements.items():
        text_col = replace(text_col, lit(skill), lit(alias))
    terms_df = term_discovery.propose_terms(
        silver.withColumn("job_description", text_col), aliases(spark)
    )
    assert set(replacements.values()) <= {
        term for (term,) in rows(terms_df.filter("position <= 20"), "term")
    }
