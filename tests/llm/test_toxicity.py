"""Test FTRL against the published update rule, and the classifier on held-out texts. Insults are synthetic."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hirelake.llm.corpus import SCHEMAS
from hirelake.llm.ftrl import Ftrl, SparseRow
from hirelake.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    featurize,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    to_row_counts,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, rows

INSULT = "You utter grobnak, you snerdle!"


def labels(spark, records):
    return with_clashing_columns(
        create_df(
            spark, SCHEMAS["labels"], [(doc_id, 1, label) for doc_id, label in records]
        )
    )


@pytest.fixture(scope="module")
def model(cluster):
    records = [
        (n, f"{generate_text(n, 40, 300)} {INSULT * (n % 5 == 0)}") for n in range(600)
    ]
    label_records = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (900, 0),
    ]
    docs_df = documents(cluster, records + EDGE_CASE_DOCS)
    return train_toxicity(docs_df, labels(cluster, label_records), shard_chars=70_000)


def test_ftrl_matches_published_update_rule():
    rng = np.random.default_rng(1)
    learner = Ftrl(alpha=0.5, beta=1, l1=1, l2=0.1, epochs=1)
    targets = rng.integers(2, size=300).tolist()
    features = (np.append(target, 2 + rng.permutation(28)[:5]) for target in targets)
    examples = [SparseRow(indices, rng.random(6)) for indices in features]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        denominator = (learner.beta + math.sqrt(n[i])) / learner.alpha + learner.l2
        return (
            0
            if abs(z[i]) <= learner.l1
            else -(z[i] - math.copysign(learner.l1, z[i])) / denominator
        )

    for example_index in np.random.default_rng(0).permutation(300):
        x = dict(zip(*examples[example_index]))
        p = 1 / (1 + math.exp(-sum(compute_weight(i) * x[i] for i in x)))
        for i in x:
            g = (p - targets[example_index]) * x[i]
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / learner.alpha * compute_weight(i)
            n[i] += g * g
    expected = {i: compute_weight(i) for i in range(30) if compute_weight(i)}
    assert dict(zip(*learner.fit(examples, targets, 30))) == pytest.approx(
        expected, abs=1e-4
    )
    assert len(expected) < 30


def test_features_ignore_case_and_punctuation_and_include_skip_grams():
    texts = pa.array(["go to it", " GO, to...it! ", "go on it", "it on go"])
    baseline, reformatted, substituted, reordered = (
        set(row.features) for row in featurize(texts)
    )
    assert baseline == reformatted
    assert len(baseline & substituted) == len(baseline & reordered) + 1


def test_detects_insult_at_end_of_long_text(spark, model):
    toxic_docs = [
        (1, f"{generate_text('new', 40, 300)} {INSULT.upper()}"),
        (None, f"{LONG_TEXT} {INSULT}"),
    ]
    docs_df = documents(spark, EDGE_CASE_DOCS + toxic_docs)
    scored = rows(score_toxicity(docs_df, model))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in scored
    )
    filtered_df = drop_toxic(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and len(scored) == len(EDGE_CASE_DOCS) + 2
    )
    assert to_row_counts(filtered_df, "doc_id", "text") == Counter(EDGE_CASE_DOCS)


def test_learns_rare_insult_absent_from_most_shards(cluster):
    insults = dict.fromkeys(range(0, 2000, 5), INSULT)
    insults |= dict.fromkeys(range(1, 26, 5), "zurglefritz")
    records = [
        (n, f"{generate_text(n, 20, 300)} {insults.get(n, '')}") for n in range(2000)
    ]
    labels_df = labels(cluster, [(n, int(n in insults)) for n in range(2000)])
    sharded_model = train_toxicity(
        documents(cluster, records), labels_df, shard_chars=25_000
    )
    clean_text = generate_text("new", 20, 300)
    holdout_df = documents(cluster, [(1, f"{clean_text} zurglefritz"), (2, clean_text)])
    assert dict(
        rows(score_toxicity(holdout_df, sharded_model), "doc_id", "predicted")
    ) == {1: 1, 2: 0}


def test_model_is_sparse_and_round_trips_through_save_and_load(spark, model, tmp_path):
    assert len(model.weights.features) < 1000
    model.save(spark, f"{tmp_path}/model")
    loaded = ToxicityModel.load(spark, f"{tmp_path}/model")
    assert np.array_equal(loaded.weights, model.weights)


def test_empty_training_set_yields_score_of_one_half(spark):
    empty_model = train_toxicity(documents(spark, []), labels(spark, []))
    assert rows(score_toxicity(documents(spark, [(1, INSULT)]), empty_model)) == [
        (1, 0.5, 0)
    ]
    assert rows(score_toxicity(documents(spark, []), empty_model)) == []
