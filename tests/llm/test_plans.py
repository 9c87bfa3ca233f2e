"""Test the physical plan properties that the operators need to scale to a large corpus."""

import re

import pytest

from hirelake.llm import quality, queries
from hirelake.llm.chat import format_turns
from hirelake.llm.corpus import read


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_text_shuffles(plan):
    return len(re.findall(r"\) Exchange\nInput .*\btext#", plan))


@pytest.mark.parametrize("query", [queries.section_token_counts, queries.secret_spans])
def test_scan_uses_one_python_operator_and_no_shuffle(
    cluster, data_dir, plan_of, query
):
    plan = plan_of(query(cluster, data_dir))
    assert len(re.findall(r"\) (MapInArrow|ArrowEvalPython)", plan)) == 1
    assert "Exchange" not in plan and "struct<doc_id:bigint,text:string>" in plan


def test_quality_metrics_split_text_once_in_jvm(cluster, data_dir, plan_of):
    plan = plan_of(
        quality.evaluate_rules(
            quality.compute_metrics(read(cluster, data_dir, "documents"))
        )
    )
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_turn_text_is_shuffled_once_and_page_text_is_not_shuffled(
    cluster, data_dir, plan_of
):
    assert (
        count_text_shuffles(
            plan_of(format_turns(read(cluster, data_dir, "conversations")))
        )
        == 1
    )
    assert count_text_shuffles(plan_of(queries.page_texts(cluster, data_dir))) == 0
