"""Extract education levels from text."""

from pyspark.sql import Column
from pyspark.sql.functions import get

from hirelake.functions.lexicon import Lexicon, Term, substring_term, word_followed_by


def _build_degree_terms(degree: str) -> list[Term]:
    """Build terms for "<degree>'s degree" and "<degree>'s in", with and without the apostrophe."""
    return [
        substring_term(degree + suffix)
        for suffix in ("'s degree", "s degree", "'s in", "s in")
    ]


# Search terms for each education level, highest level first.
TERMS_BY_LEVEL = {
    "PhD": [
        substring_term("phd"),
        substring_term("ph.d"),
        substring_term("doctorate"),
        substring_term("doctoral degree"),
    ],
    "Master's Degree": [
        *_build_degree_terms("master"),
        "mba",
        *(word_followed_by(abbrev, "degree") for abbrev in ("ms", "m.s")),
    ],
    "Bachelor's Degree": [
        *_build_degree_terms("bachelor"),
        substring_term("year degree", context=r"4[\s-]year degree"),
        *(word_followed_by(abbrev, "degree") for abbrev in ("bs", "b.s", "ba", "b.a")),
    ],
    "Associate's Degree": [
        *_build_degree_terms("associate"),
        substring_term("year degree", context=r"2[\s-]year degree"),
    ],
    "High School Diploma": [
        substring_term("high school diploma"),
        substring_term("high school degree"),
        "ged",
    ],
}

EDUCATION_LEVELS = Lexicon(TERMS_BY_LEVEL.items())


def highest_education(
    text: Column, levels: Lexicon = EDUCATION_LEVELS, prepared: Column | None = None
) -> Column:
    """Return the highest level mentioned, or null if none. It may exceed the minimum required."""
    return get(levels.labels_in(text, prepared), 0)
