"""Shared helpers for the supervised models: token features and a deterministic 25% holdout."""

from typing import NamedTuple

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    lit,
    lower,
    nvl,
    regexp_extract_all,
    sha2,
    transform,
)

from hirelake.sources.scratch import materialize

NUM_HASHED_FEATURES = 2**14


class EvaluationResult(NamedTuple):
    """A model's predictions for all postings and a single row of holdout metrics."""

    predictions: DataFrame
    quality: DataFrame


def is_held_out() -> Column:
    """Flag 25% of job IDs as held out. The split is stable as the table grows."""
    return sha2("job_id", 256) < "4"


def extract_words(text: Column | str) -> Column:
    """Tokenize text into lowercase words. Null input yields an empty array."""
    lowered = lower(nvl(text, lit("")))
    return regexp_extract_all(lowered, lit(r"\p{javaLetterOrDigit}+"), 0)


def array_tokens(name: str, values: Column) -> Column:
    """Build a 'name=value' token for each element of an array."""
    return transform(values, lambda value: concat(lit(f"{name}="), value))


def column_tokens(**values: Column) -> Column:
    """Build a 'name=value' token for each named column. Nulls get their own token."""
    return array(
        *(
            concat_ws("=", lit(name), value.cast("string"))
            for name, value in values.items()
        )
    )


def build_examples(
    postings: DataFrame, label_col: str, tokens: Column, num_features: int
) -> DataFrame:
    """Materialize `job_id`, `held_out`, the label and a `features` vector of hashed tokens.

    Feature hashing needs no vocabulary, so the model size is fixed and unseen values need no
    special handling.
    """
    held_out = is_held_out().alias("held_out")
    tokenized = postings.select("job_id", held_out, label_col, tokens.alias("tokens"))
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    return materialize(hasher.transform(tokenized).drop("tokens"))
