"""The years of experience that a text asks for, and the ranges they are reported in."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_position,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract_all,
    when,
)

from hirelake.functions.text import evaluate_once

# A full digit sequence. Disallowing mid-sequence starts keeps matching linear on long sequences.
_NUMBER = r"(\d(?<!\d\d)\d*+)"

# Named patterns that capture a number of years. Matching ignores case and word boundaries.
YEARS_PATTERNS = {
    "range_years": rf"{_NUMBER}\s*(?:-|to)\s*\d+\s*(?:\+\s*)?year",
    "plus_years": rf"{_NUMBER}\s*\+\s*year",
    "minimum_years": rf"minimum\s*(?:of\s*)?{_NUMBER}\s*year",
    "at_least_years": rf"at\s*least\s*{_NUMBER}\s*year",
    "experience_years": rf"{_NUMBER}\s*years?\s*(?:of\s*)?(?:relevant\s*)?experience",
    "role_years": rf"{_NUMBER}\s*years?\s*in\s*(?:a\s*)?(?:related\s*|similar\s*)?"
    r"(?:role|field|position)",
}
_NUMBER_FIRST_PATTERNS = [
    pattern for pattern in YEARS_PATTERNS.values() if pattern.startswith(_NUMBER)
]
# Common suffix of the remaining patterns.
_PLAIN_YEARS_PATTERN = rf"{_NUMBER}\s*year"

# Patterns indicating that no experience is required.
ENTRY_LEVEL_PATTERNS = (
    r"no\s*(?:prior\s*)?experience\s*(?:is\s*)?required",
    r"entry[\s-]?level",
    r"new\s*grad",
)
ZERO_YEARS_PATTERN = r"0\s*years?\s*(?:of\s*)?experience"

# Inclusive upper bounds in years. The labels overlap, but 5 maps to "3-5" and 8 to "5-8".
RANGE_UPPER_BOUNDS = {"0-2": 2, "3-5": 5, "5-8": 8, "8+": float("inf")}
NOT_FOUND = "Not Found"
EXPERIENCE_RANGES = (*RANGE_UPPER_BOUNDS, NOT_FOUND)


def _extract_first_number(text: Column, pattern: str) -> Column:
    return get(regexp_extract_all(text, lit(f"(?i){pattern}"), 1), 0).try_cast("double")


def years_candidates(text: Column) -> Column:
    """Return an array with one element per pattern: the number in its first match, or null.

    A single scan extracts short excerpts starting at each number. Most patterns are then matched
    against those excerpts instead of the full text.
    """

    def extract_years(pattern: str, excerpt: Column) -> Column:
        full_text = when(excerpt.rlike(f"(?i){_PLAIN_YEARS_PATTERN}"), text)
        return _extract_first_number(
            excerpt if pattern in _NUMBER_FIRST_PATTERNS else full_text, pattern
        )

    # Use a lookahead to capture overlapping matches: "3-5+ years" matches two patterns.
    scan_pattern = (
        rf"(?i)\D*(?=({'|'.join([*_NUMBER_FIRST_PATTERNS, _PLAIN_YEARS_PATTERN])})|)\d*"
    )
    return evaluate_once(
        array_join(regexp_extract_all(text, lit(scan_pattern), 1), "|"),
        lambda excerpt: array(
            *(extract_years(p, excerpt) for p in YEARS_PATTERNS.values())
        ),
    )


def _matches_any(text: Column, *patterns: str) -> Column:
    # A lookahead on the first character cheaply rejects most start positions.
    first_chars = "".join(pattern[0] for pattern in patterns)
    return text.rlike(f"(?i)(?=[{first_chars}])(?:{'|'.join(patterns)})")


def mentions_entry_level(text: Column) -> Column:
    """Return whether the text contains an entry-level phrase, or null for null text."""
    return _matches_any(text, *ENTRY_LEVEL_PATTERNS)


def is_entry_level(text: Column) -> Column:
    """Like `claims_entry_level`, but "0 years of experience" counts too, even as the end of 10."""
    return _matches_any(text, *ENTRY_LEVEL_PATTERNS, ZERO_YEARS_PATTERN)


def min_years(text: Column, more_phrases: Iterable[str] = ()) -> Column:
    """Return the minimum years found, falling back to 0 for entry-level jobs and null otherwise.

    `more_phrases` holds custom regexes. The first capture group of each is an extra candidate.
    """
    custom_candidates = array(
        *(_extract_first_number(text, pattern) for pattern in more_phrases)
    )
    min_candidate = array_min(concat(years_candidates(text), custom_candidates))
    return coalesce(min_candidate, when(mentions_entry_level(text), 0.0))


def experience_range(years: Column) -> Column:
    """Map years of experience to a range label."""
    cases = (when(years <= limit, label) for label, limit in RANGE_UPPER_BOUNDS.items())
    return coalesce(*cases, lit(NOT_FOUND))


def range_sort_key(label: Column) -> Column:
    """Return a sort key that orders range labels by ascending experience, with 'Not Found' last."""
    return array_position(lit(list(EXPERIENCE_RANGES)), label)
