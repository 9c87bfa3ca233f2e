"""Tests for the skill, experience and education extraction rules. All texts are synthetic."""

import random
import string

import pytest
from pyspark.sql.functions import array, lit

from hirelake.functions.education import highest_education
from hirelake.functions.experience import (
    experience_range,
    is_entry_level,
    min_years,
    years_candidates,
)
from hirelake.functions.lexicon import Lexicon, Term, substring_term, word_followed_by
from hirelake.functions.skills import SKILLS, SKILLS_BY_CATEGORY
from hirelake.plans.aliases import match_alias_skills
from hirelake.plans.postings import enrich, with_education, with_min_years, with_skills
from hirelake.plans.reuse import enrich_incrementally
from hirelake.schemas import EDUCATION_COLUMN, MIN_YEARS_COLUMN
from tests.support import (
    aliases,
    evaluate_expression,
    create_df,
    postings,
    rows,
    collect_sorted,
)

SKILL_CASES = {
    "Python, SQL and PySpark": ["Python", "SQL", "Apache Spark"],
    "KAFKA, kafka and python": ["Python", "Kafka"],
    "JavaScript and NoSQL, scalable": [],
    "JavaScript and Java8 on the JVM": ["Java", "Java/Scala"],
    "Go developer": ["Go"],
    "go, go, go: engineering": ["Go"],
    "An engineer ready to go": [],
    "go\nengineer": [],
    "go engineer": [],
    "cargo engineer": [],
    "SQL Server": ["SQL", "SQL Server"],
    "SQL  Server, SQL\xa0Server, SQL-Server": ["SQL"],
    "PostgreSQL or MySQL": ["PostgreSQL", "MySQL"],
    "Azure Data Lake": ["Azure", "Azure Data Lake", "Data Lake"],
    "an ADF pipeline": ["Azure Data Factory", "Azure Data Factory (orchestration)"],
    "REST APIs and delta tables": [],
    "You excel at REST API design": ["REST APIs", "Excel"],
    "CI/CD with GitHub Actions on k8s": [
        "Kubernetes",
        "GitHub Actions",
        "CI/CD",
        "GitHub",
    ],
    "CI-CD": [],
    "bronze, silver and gold": ["Medallion Architecture"],
    "bronze and much later silver, gold": [],
    "AWS Glue and S3": ["AWS", "S3", "Glue"],
    "Oracle, Storm, Lambda": [],
    "containerized data warehouses": ["Docker", "Data Warehousing"],
    "<li>Python</li>🚀dbt•Hive": ["Python", "Hive", "dbt"],
    "ésql sql語 𝐀sql sql_ sql٣": [],
    "Kafka HİVE": [],
    "": [],
    None: [],
}

YEARS_CASES = {
    "3-5 years of experience": (3, "3-5"),
    "3–5 years of experience": (5, "3-5"),
    "2 to 4+ years": (2, "0-2"),
    "8+ years": (8, "5-8"),
    "8+\xa0years": (None, "Not Found"),
    "Minimum of 6 years": (6, "5-8"),
    "MINIMUM \r\n\t 9years": (9, "8+"),
    "at least 1 year": (1, "0-2"),
    "10 years of experience": (10, "8+"),
    "4 years in a similar role": (4, "3-5"),
    "5+ years of coding and 2+ years of design": (5, "3-5"),
    "7+ years overall, at least 2 years leading": (2, "0-2"),
    "1.5 years of experience": (5, "3-5"),
    "three years of experience": (None, "Not Found"),
    "٣ years of experience": (None, "Not Found"),
    "100+ years of history": (100, "8+"),
    "Entry-level": (0, "0-2"),
    "Entry level, 3+ years": (3, "3-5"),
    "Entry  level": (None, "Not Found"),
    "No prior experience is required": (0, "0-2"),
    "New grads welcome": (0, "0-2"),
    "5 years of backend experience": (None, "Not Found"),
    "0 years of experience": (0, "0-2"),
    "9 years relevant experience": (9, "8+"),
    None: (None, "Not Found"),
}

EDUCATION_CASES = {
    "Bachelor's degree required, Ph.D. preferred": "PhD",
    "Bachelor's or Master's degree": "Master's Degree",
    "MBA": "Master's Degree",
    "B.S. degree": "Bachelor's Degree",
    "Bachelors in physics": "Bachelor's Degree",
    "a 4-year degree": "Bachelor's Degree",
    "a 2\tyear degree": "Associate's Degree",
    "a 3-year degree": None,
    "Associate's degree": "Associate's Degree",
    "High school diploma or GED": "High School Diploma",
    "Degree required: BS": None,
    "BS\r\ndegree": None,
    "Bachelor degree": None,
    "Bachelor’s degree": None,
    "GraphDB": "PhD",
    "MS Office and a degree": "Master's Degree",
    "managed teams to a degree": None,
    None: None,
}


def evaluate_cases(spark, expression, cases):
    return dict(zip(cases, evaluate_expression(spark, expression, cases)))


def test_extracts_skills(spark):
    assert evaluate_cases(spark, SKILLS.labels_in, SKILL_CASES) == SKILL_CASES


def test_every_standalone_term_maps_to_its_skill(spark):
    assert (len(SKILLS_BY_CATEGORY), len(SKILLS.labels)) == (15, 92)
    skill_by_text = {
        f"({term.text.upper()})": skill
        for skill, terms in SKILLS.entries
        for term in terms
        if not term.context
    }
    actual = evaluate_cases(spark, SKILLS.labels_in, skill_by_text)
    assert [
        text for text, skill in skill_by_text.items() if skill not in actual[text]
    ] == []


def test_extracts_min_years_and_experience_range(spark):
    years = evaluate_expression(spark, min_years, YEARS_CASES)
    ranges = evaluate_expression(spark, experience_range, years, "double")
    assert dict(zip(YEARS_CASES, zip(years, ranges))) == YEARS_CASES


def test_years_candidates_returns_first_match_per_pattern(spark):
    text = (
        "3-5+ years, 1+ year, minimum 7 years of experience, at least 9 years in a role"
    )
    assert evaluate_expression(spark, years_candidates, [text, None]) == [
        [3, 5, 7, 9, 7, 9],
        [None] * 6,
    ]


def test_entry_level_pattern_matches_trailing_zero_in_ten_years(spark):
    texts = ["10 years of experience", "11 years of experience", None]
    assert evaluate_expression(spark, is_entry_level, texts) == [True, False, None]


def test_extracts_highest_education(spark):
    assert evaluate_cases(spark, highest_education, EDUCATION_CASES) == EDUCATION_CASES


def test_supports_custom_columns_and_rules(spark):
    df = create_df(
        spark, "ad string", [("Rust for 2+ years or 1.5 yrs, and a welder's ticket",)]
    )
    df = with_skills(
        df, "ad", "tools", Lexicon([("Rust", [word_followed_by("rust", "year")])])
    )
    df = with_min_years(df, "ad", "years", more_phrases=[r"([\d.]+) yrs"])
    df = with_education(
        df, "ad", "papers", Lexicon([("Trade", [substring_term("weld")])])
    )
    assert rows(df, "tools", "years", "papers") == [(["Rust"], 1.5, "Trade")]


def test_extracts_from_end_of_megabyte_sized_texts(spark):
    fillers = ["go ms ", "7", " ", "1 ", "bronze "]
    suffix = "\nAirflow, at least 4 years, GED"
    records = ({"job_description": filler * 300_000 + suffix} for filler in fillers)
    actual = rows(
        enrich(postings(spark, *records)), "skills", MIN_YEARS_COLUMN, EDUCATION_COLUMN
    )
    assert actual == [(["Airflow"], 4, "High School Diploma")] * len(fillers)


def term_occurs_in_text(term, text):
    def is_word_char(character):
        return character.isalpha() or character.isdecimal() or character == "_"

    lowercase_map = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    needle = term.text.translate(lowercase_map)
    padded = f"\0{text}\0".translate(lowercase_map)
    return any(
        not term.whole_word
        or not (
            is_word_char(padded[pos - 1]) or is_word_char(padded[pos + len(needle)])
        )
        for pos in range(len(padded))
        if padded.startswith(needle, pos)
    )


def test_random_lexicon_matches_naive_search(spark):
    rng = random.Random(1)

    def random_text(max_length):
        return "".join(
            rng.choices("aaAbbk1_   ++.'\\\néÉK𝐀🚀", k=rng.randint(1, max_length))
        )

    term_texts = {
        random_text(max_length) for max_length in (2, 3, 4, 8) for _ in range(120)
    }
    terms = [
        Term(text, rng.random() < 0.6) for text in sorted(term_texts) if text.strip(" ")
    ]
    texts = [
        random_text(9) + rng.choice(terms).text + random_text(9) for _ in range(600)
    ]
    lexicon = Lexicon((str(index), [term]) for index, term in enumerate(terms))
    expected = [
        [str(n) for n, term in enumerate(terms) if term_occurs_in_text(term, text)]
        for text in texts
    ]
    assert evaluate_expression(spark, lexicon.labels_in, texts) == expected


def test_rejects_blank_term():
    with pytest.raises(ValueError):
        Term(" ")


@pytest.mark.parametrize("terms_per_pass", [100, 2])
def test_matches_custom_aliases_in_single_or_multiple_passes(spark, terms_per_pass):
    aliases_df = aliases(
        spark,
        ("C++", " c++ ", None),
        ("C++", "C++", True),
        ("C++", "cpp", False),
        (".NET", ".net", True),
        ("Native", "c++", True),
        (None, "asp", True),
        ("Blank", " ", False),
    )
    texts = ["C++ and libcpp", "ASP.NET, c++17", "(.Net)", None]
    postings_df = postings(spark, *({"job_description": text} for text in texts))
    assert collect_sorted(
        match_alias_skills(postings_df, aliases_df, terms_per_pass)
    ) == [
        ("job-0", "C++", 2),
        ("job-0", "Native", 1),
        ("job-2", ".NET", 1),
    ]


def test_incremental_enrichment_reuses_results_unless_rules_change(spark):
    def make_postings(*texts):
        return postings(spark, *({"job_description": text} for text in texts))

    previous_df = enrich_incrementally(
        make_postings("SQL, 3+ years", "Hive, 9+ years", "dbt"), None
    )
    previous_df = previous_df.withColumn("skills", array(lit("remembered")))
    batch_df = make_postings("SQL, 3+ years", "Zig", None, "Kafka")
    assert collect_sorted(
        enrich_incrementally(batch_df, previous_df),
        "job_id",
        "skills",
        MIN_YEARS_COLUMN,
    ) == [
        ("job-0", ["remembered"], 3),
        ("job-1", [], None),
        ("job-2", [], None),
        ("job-3", ["Kafka"], None),
    ]
    recomputed_df = enrich_incrementally(
        batch_df, previous_df, aliases(spark, ("Zig", "zig", True))
    )
    assert collect_sorted(recomputed_df, *batch_df.columns) == collect_sorted(batch_df)
    actual = [skills for _, skills in collect_sorted(recomputed_df, "job_id", "skills")]
    assert actual == [["SQL"], ["Zig"], [], ["Kafka"]]
