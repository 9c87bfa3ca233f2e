"""Propose skill dictionary entries from unknown terms that co-occur with known skills in lists.

Postings list their tools, as in "Daily practice with dbt, Power BI and Somethingnew". An unmatched
item is likely a skill when most other items in its lists are known skills, which rules out lists
such as "Cover for teeth, eyes and pets". Consecutive bullets are treated as one list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    flatten,
    inline_outer,
    lit,
    max_by,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    sqrt,
    struct,
    transform,
    trim,
    try_divide,
    when,
)

from hirelake.functions.skills import SKILLS, skill_category
from hirelake.functions.text import ascii_lower
from hirelake.operators.ordering import with_position
from hirelake.plans.aliases import with_alias_matches
from hirelake.sources.scratch import materialize

# Clauses split on line breaks, bullets, HTML tags, entities, and sentence or heading terminators.
_BULLET = r"(?m:^)\h*+(?:[-*–·▪◦]|\d++[.)])\h"
_CLAUSE_DELIMITER = (
    rf"{_BULLET}|(?![\w ])(?:\R|•|<[^<>]*+>|&(?!amp;)\w++;|[.!?:;](?=\s|<|\z))"
)
_LIST_SEPARATOR = r"(?i),\s++(?:(?:and|or)\s)?|\s(?:and|or)\s"

_BULLET_START = rf"(?:{_BULLET}|•|(?i:<li\b)[^<>]*+>)"
_BULLET_TEXT = r"(?:[^•<\r\n]++|<(?!(?i:/?[ou]l|li)\b))*+"
_TAG_OR_TRAILING_PUNCTUATION = r"<[^<>]*+>|[.,;](?=\s*+(<|\z))"
_BULLET_LIST = rf"(?:{_BULLET_START}{_BULLET_TEXT}(?:\R(?:\h++(?=[•<]))?)?){{2,}}+"

# An item of up to four words is used as is, unless it may start with an introductory phrase. In
# that case, and for longer items, the term is a sequence of capitalized words at either end or the
# text after a linking word.
_SHORT_PHRASE = r"\A\S++(?: \S++){0,3}\z"
_LINKING_WORD = (
    r"(?i:\b(?:with|in|of|on|around|using|like|including|as|to|for|use|know|is|are)) "
)
_CAPITALIZED = r"\p{Lu}\S*+(?: \p{Lu}\S*+)*+"
_TRAILING_TERM_PATTERNS = (
    rf"\A.*{_LINKING_WORD}(\S++(?: \S++)?)\z",
    rf"\A({_CAPITALIZED})\z",
    rf" ({_CAPITALIZED})\z",
)

# Smoothing pseudocount: score each term as if this many extra postings had a `known_share` of 0.
PRIOR_POSTINGS = 2


def _extract_lists(text: Column) -> Column:
    """Extract an (`items`, `bulleted`) struct for each clause and bullet list in the text."""

    def build_list_struct(items: Column, bulleted: bool) -> Column:
        trimmed = transform(items, lambda item: trim(item))
        return struct(trimmed.alias("items"), lit(bulleted).alias("bulleted"))

    def parse_bullet_list(block: Column) -> Column:
        texts = regexp_extract_all(block, lit(f"{_BULLET_START}({_BULLET_TEXT})"), 1)
        return build_list_struct(
            transform(
                texts, lambda t: regexp_replace(t, _TAG_OR_TRAILING_PUNCTUATION, "")
            ),
            True,
        )

    def parse_inline_list(clause: Column) -> Column:
        return build_list_struct(split(clause, _LIST_SEPARATOR), False)

    return concat(
        transform(split(text, _CLAUSE_DELIMITER), parse_inline_list),
        transform(regexp_extract_all(text, lit(_BULLET_LIST), 0), parse_bullet_list),
    )


def _extract_candidate_term(item: Column, may_have_prefix: Column) -> Column:
    """Extract the candidate skill name from a list item."""

    def extract_or_null(pattern: str) -> Column:
        return nullif(regexp_extract(item, pattern, 1), lit(""))

    leading_term = when(item.rlike(_SHORT_PHRASE), item).otherwise(
        extract_or_null(rf"\A({_CAPITALIZED})")
    )
    return coalesce(
        when(~may_have_prefix, leading_term),
        *map(extract_or_null, _TRAILING_TERM_PATTERNS),
        item,
    )


def _find_unmatched_items(postings: DataFrame) -> DataFrame:
    """Return list items that match no built-in rule, with the known skills from the same list."""

    def is_skill_evidence(entry: Column) -> Column:
        # Full-sentence bullets also list duties and degrees, so only bare-name bullets count.
        is_bare_name = entry["items"].rlike(_SHORT_PHRASE) & ~entry["items"].rlike(
            _LINKING_WORD + "|: "
        )
        return (array_size(entry["found"]) > 0) & (is_bare_name | ~col("bulleted"))

    known_count = array_size(F.filter("entries", is_skill_evidence))
    # Skip single-item lists, which provide no co-occurrence evidence.
    lists = (
        postings.select("job_id", inline_outer(_extract_lists(col("job_description"))))
        .filter(array_size("items") > 1)
        .withColumn("found", transform("items", lambda item: SKILLS.labels_in(item)))
        .withColumn("entries", arrays_zip("items", "found"))
        .withColumn("known_share", try_divide(known_count, array_size("items") - 1))
        .withColumn("company", array_distinct(flatten("found")))
    )
    entry = posexplode_outer("entries").alias("place", "entry")
    return (
        lists.select("job_id", "bulleted", "known_share", "company", entry)
        .filter("array_size(entry.found) = 0 AND (known_share >= 0.5 OR NOT bulleted)")
        .withColumn(
            "spelling",
            _extract_candidate_term(col("entry.items"), expr("bulleted OR place = 0")),
        )
        .withColumn("term", ascii_lower("spelling"))
    )


def _aggregate_by_term_and_skill(items: DataFrame) -> DataFrame:
    """Aggregate by term and co-occurring skill. Rows with a null `companion` hold term totals."""
    cooccurring_skill = explode(array_append("company", lit(None).cast("string")))
    return (
        items.groupBy("term", "job_id")
        .agg(
            F.max("known_share").alias("known_share"),
            max_by("company", struct("known_share", "company")).alias("company"),
            F.min("spelling").alias("spelling"),
        )
        .withColumn("companion", cooccurring_skill)
        .groupBy("term", "companion")
        .agg(
            count("*").alias("postings"),
            F.sum(col("known_share").cast("decimal(7,6)")).alias("known"),
            F.min(struct("job_id", "spelling")).alias("example"),
        )
    )


def _aggregate_by_term(pairs: DataFrame) -> DataFrame:
    # Downweight skills that co-occur with many terms. One total per skill is safe to broadcast.
    skill_totals = pairs.groupBy("companion").agg(
        F.sum("postings").alias("with_any_term")
    )
    affinity = col("postings") / sqrt("with_any_term")
    return (
        pairs.join(broadcast(skill_totals), "companion", "left")
        .groupBy("term")
        .agg(
            F.max("postings").alias("posting_count"),
            (F.max("known").cast("double") / F.max("postings")).alias("known_share"),
            max_by("companion", struct(affinity, "companion")).alias("usually_with"),
            F.min("example").alias("example"),
        )
    )


def propose_terms(
    postings: DataFrame,
    aliases: DataFrame,
    min_postings: int = 2,
    min_known_share: float = 0.5,
) -> DataFrame:
    """Rank terms that match no built-in rule or alias by score, with supporting evidence.

    `known_share` is the mean share of known skills among the items listed with the term.
    `usually_with` is the most strongly associated skill, whose `category` is suggested for the term.
    """
    terms = _aggregate_by_term(
        materialize(_aggregate_by_term_and_skill(_find_unmatched_items(postings)))
    ).filter(
        (col("posting_count") >= min_postings)
        & (col("known_share") >= min_known_share)
        & col("term").rlike(r"\p{L}")
    )
    shrinkage_factor = col("posting_count") / (col("posting_count") + PRIOR_POSTINGS)
    proposals = (
        with_alias_matches(terms, aliases, key="term", text_col="term")
        .filter(array_size("matches") == 0)
        .select(
            "term",
            (col("known_share") * shrinkage_factor).alias("score"),
            "posting_count",
            "known_share",
            "usually_with",
            skill_category("usually_with").alias("category"),
            col("example.spelling").alias("example_spelling"),
            col("example.job_id").alias("example_job_id"),
        )
    )
    return with_position(proposals, [desc("score"), "term"])
