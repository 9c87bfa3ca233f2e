"""Skill extraction with a user-defined dictionary: a table of `skill`, `term` and `whole_word`."""

from collections.abc import Iterator
from functools import reduce
from itertools import batched, chain, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    array_size,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    flatten,
    lit,
    sort_array,
    when,
)

from hirelake.functions.lexicon import Lexicon, Term
from hirelake.functions.text import name_key
from hirelake.sources.scratch import materialize

# A lexicon is serialized into every task's plan, so larger dictionaries take several passes.
TERMS_PER_PASS = 5_000


def normalize_terms(aliases: DataFrame) -> DataFrame:
    """Trim, lowercase and deduplicate each skill's terms. `whole_word` defaults to true."""
    return (
        aliases.select("skill", name_key("term").alias("term"), "whole_word")
        .dropna(subset=["skill", "term"])
        .groupBy("skill", "term")
        .agg(bool_and(coalesce("whole_word", lit(True))).alias("whole_word"))
    )


def _iter_lexicons(aliases: DataFrame, terms_per_pass: int) -> Iterator[Lexicon]:
    for batch in batched(normalize_terms(aliases).toLocalIterator(), terms_per_pass):
        yield Lexicon(
            (skill, [Term(term, whole_word)]) for skill, term, whole_word in batch
        )


def with_alias_matches(
    df: DataFrame,
    aliases: DataFrame,
    key: str = "job_id",
    text_col: str = "job_description",
    terms_per_pass: int = TERMS_PER_PASS,
) -> DataFrame:
    """Add `matches`, an array that lists a skill once for each of its terms found in the text."""
    text = col(text_col)
    lexicons = _iter_lexicons(aliases, terms_per_pass)
    first_lexicons = list(islice(lexicons, 2)) or [Lexicon([])]
    if len(first_lexicons) == 1:
        return df.withColumn("matches", first_lexicons[0].labels_in(text))

    pass_results = (
        materialize(df.select(key, lexicon.labels_in(text).alias("matches")))
        for lexicon in chain(first_lexicons, lexicons)
    )
    matches = flatten(collect_list("matches")).alias("matches")
    return df.join(reduce(DataFrame.union, pass_results).groupBy(key).agg(matches), key)


def match_alias_skills(
    postings: DataFrame, aliases: DataFrame, terms_per_pass: int = TERMS_PER_PASS
) -> DataFrame:
    """Return one row per posting and matched skill, with its `matched_terms` count."""
    term_count = array_size("matches") - array_size(
        array_remove("matches", col("skill"))
    )
    return (
        with_alias_matches(postings, aliases, terms_per_pass=terms_per_pass)
        .withColumn("skill", explode(array_distinct("matches")))
        .select("job_id", "skill", term_count.cast("bigint").alias("matched_terms"))
    )


def alias_usage(postings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return every alias with its `posting_count`, which is 0 for unmatched or invalid aliases."""
    alias_label = when(col("skill").isNotNull(), col("alias_id").cast("string"))
    counts = (
        with_alias_matches(postings, aliases.withColumn("skill", alias_label))
        .select(explode_outer(col("matches").cast("array<bigint>")).alias("alias_id"))
        .groupBy("alias_id")
        .agg(count("*").alias("posting_count"))
    )
    return aliases.join(counts, "alias_id", "left").fillna({"posting_count": 0})


def _added_skills() -> Column:
    return sort_array(array_except("matches", "skills"))


def with_alias_skills(silver: DataFrame, aliases: DataFrame) -> DataFrame:
    """Append newly matched alias skills, sorted by name, to each posting's `skills`."""
    matched = with_alias_matches(silver, aliases)
    return matched.withColumn("skills", concat("skills", _added_skills())).select(
        silver.columns
    )


def postings_with_added_skills(silver: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return only the postings that `with_alias_skills` changes, with their `added_skills`."""
    # A filter would be pushed down below the projection and search each text a second time.
    non_empty_additions = explode(
        F.filter(array(_added_skills()), lambda added: array_size(added) > 0)
    )
    return (
        with_alias_matches(silver, aliases)
        .select(*silver.columns, non_empty_additions.alias("added_skills"))
        .withColumn("skills", concat("skills", "added_skills"))
    )
