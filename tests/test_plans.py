"""Test the physical plan properties that the jobs need to scale to large tables."""

import re

import pytest

from hirelake.jobs.silver import read_silver
from hirelake.plans.gold import to_gold
from hirelake.queries.catalog import QUERIES
from hirelake.queries.common import create_silver_warehouse


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plan(cluster, odd_dir, plan_of):
    return lambda name: plan_of(QUERIES[name].run(cluster, odd_dir))


def get_scanned_columns(plan_text):
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan_text)))
    )


@pytest.mark.parametrize(
    "name",
    [
        "skill_demand",
        "extract_skills",
        "extraction_coverage",
        "custom_dictionary_skills",
        "skill_demand_weekly",
        "skill_category_demand",
        "skill_demand_as_of",
        "skill_pairs",
        "rising_skills",
        "employer_profiles",
        "approx_salary_quantiles",
    ],
)
def test_skill_regex_is_evaluated_once_without_python_udfs(plan, name):
    plan_text = plan(name)
    assert plan_text.count("javaLetterOrDigit}_ ]*") == 1
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop", plan_text.split("\n\n")[0]
    )


@pytest.mark.parametrize("name", ["dedupe_postings", "cast_fields", "flatten_postings"])
def test_partial_deduplication_runs_before_single_shuffle(plan, name):
    plan_text = plan(name)
    assert re.search(r"row_number\(\), 1, Partial", plan_text)
    assert len(re.findall(r"\d\) Exchange", plan_text)) == 1


def test_each_document_is_parsed_once(plan):
    assert (
        plan("flatten_postings").count("StructField(parts,ArrayType(StructType(") == 1
    )


def test_gold_scans_prune_columns_and_push_down_filters(cluster, odd_dir, plan_of):
    silver_df = read_silver(cluster, create_silver_warehouse(cluster, odd_dir).silver)
    skills_plan, experience_plan, locations_plan = map(plan_of, to_gold(silver_df))
    assert get_scanned_columns(skills_plan) == {"skills"}
    assert get_scanned_columns(experience_plan) == {"extracted_min_years_experience"}
    assert get_scanned_columns(locations_plan) == {
        "state",
        "city",
        "min_salary",
        "max_salary",
        "salary_period",
    }
    assert re.search(r"PushedFilters: .*IsNotNull\(state\)", locations_plan)


def test_upserted_silver_is_read_with_single_scan(plan):
    plan_text = plan("silver_upsert")
    assert not re.search("Exchange|Join|Window|Union", plan_text)
    assert plan_text.count("ReadSchema") == 1
