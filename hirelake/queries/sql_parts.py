"""DuckDB SQL fragments for the row-level rules, used to build the reference queries.

They are deliberately naive (e.g. one regex per skill) to cross-check the optimized Spark code.
"""

import re
import string

from hirelake.functions.skills import CATEGORY_BY_SKILL, SKILLS_BY_CATEGORY

_NON_WORD = r"[^\pL\p{Nd}_]"
_NON_NEWLINE = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_NON_WORD_NON_NEWLINE = r"[^\pL\p{Nd}_\n\r\x{85}\x{2028}\x{2029}]"
WHITESPACE = r"[\t\n\x0B\f\r ]"


def lower(text: str) -> str:
    """Return SQL that lowercases ASCII letters only."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def name_key(name: str) -> str:
    """Return SQL that trims and lowercases a name, yielding null if it is blank."""
    return f"nullif({lower(f"trim({name}, ' ')")}, '')"


def utc_date(timestamp: str, unit: str = "day") -> str:
    """Return SQL that truncates a timestamp to the UTC start date of its day, week or month."""
    return f"date_trunc('{unit}', make_timestamp(epoch_us({timestamp})))::DATE"


def pipe_delimited(names: str) -> str:
    """Return SQL that joins a list of names with '|'."""
    return f"coalesce(array_to_string({names}, '|'), '')"


def _whole_word_pattern(pattern: str) -> str:
    return f"(^|{_NON_WORD})({pattern})($|{_NON_WORD})"


def _word_before_pattern(pattern: str, followed_by: str) -> str:
    return f"(^|{_NON_WORD})({pattern}){_NON_WORD_NON_NEWLINE}{_NON_NEWLINE}*({followed_by})"


def _matches_any(*patterns: str) -> str:
    return f"""regexp_matches(folded, '{"|".join(patterns).replace("'", "''")}')"""


def _with_optional_whitespace(phrase: str) -> str:
    return phrase.replace(" ", f"{WHITESPACE}*")


# Context-dependent skills need custom conditions because DuckDB regexes do not support lookarounds.
_CONTEXTUAL_SKILL_CONDITIONS = {
    "Java": "contains(replace(folded, 'javascript', ' '), 'java')",
    "Go": _matches_any(
        _whole_word_pattern("golang"),
        _word_before_pattern("go", "developer|engineer|language|programming"),
    ),
    "Medallion Architecture": _matches_any(
        _whole_word_pattern("medallion architecture"),
        f"bronze{_NON_NEWLINE}{{0,10}}silver{_NON_NEWLINE}{{0,10}}gold",
    ),
}


def _skill_cases() -> str:
    cases = []
    for skills in SKILLS_BY_CATEGORY.values():
        for skill, terms in skills.items():
            patterns = (
                _whole_word_pattern(re.escape(t)) if isinstance(t, str) else t.text
                for t in terms
            )
            condition = _CONTEXTUAL_SKILL_CONDITIONS.get(skill) or _matches_any(
                *patterns
            )
            cases.append(f"CASE WHEN {condition} THEN '{skill}' END")
    return ", ".join(cases)


_YEARS_PHRASES = {
    "range_years": r"(\d+) (-|to) \d+ \+? year",
    "plus_years": r"(\d+) \+ year",
    "minimum_years": r"minimum (?:of )?(\d+) year",
    "at_least_years": r"at least (\d+) year",
    "experience_years": r"(\d+) years? (of )?(relevant )?experience",
    "role_years": r"(\d+) years? in (a )?(related|similar)? (role|field|position)",
}
_YEARS_CANDIDATE_COLUMNS = ", ".join(
    f"nullif(regexp_extract(folded, '{_with_optional_whitespace(phrase)}', 1), '')::DOUBLE AS {name}"
    for name, phrase in _YEARS_PHRASES.items()
)
_ENTRY_LEVEL_CONDITION = _matches_any(
    _with_optional_whitespace("no (prior )?experience (is )?required|new grad"),
    f"entry({WHITESPACE}|-)?level",
)
_EDUCATION_LEVEL_EXPR = f"""CASE
    WHEN {_matches_any(r"ph\.?d|doctorate|doctoral degree")} THEN 'PhD'
    WHEN {_matches_any("master'?s (degree|in)", _whole_word_pattern("mba"), _word_before_pattern(r"m\.?s", "degree"))}
        THEN 'Master''s Degree'
    WHEN {_matches_any("bachelor'?s (degree|in)", f"4({WHITESPACE}|-)year degree")}
        OR {_matches_any(_word_before_pattern(r"b\.?[sa]", "degree"))} THEN 'Bachelor''s Degree'
    WHEN {_matches_any("associate'?s (degree|in)", f"2({WHITESPACE}|-)year degree")}
        THEN 'Associate''s Degree'
    WHEN {_matches_any("high school (diploma|degree)", _whole_word_pattern("ged"))} THEN 'High School Diploma'
END"""


def with_extracted_columns(source: str, text_column: str = "job_description") -> str:
    """Return a subquery that extracts skills, experience and education from a text column."""
    return f"""(
    SELECT * EXCLUDE (folded),
        list_filter([{_skill_cases()}], lambda s: s IS NOT NULL) AS skills,
        {_YEARS_CANDIDATE_COLUMNS},
        {_ENTRY_LEVEL_CONDITION} AS claims_entry_level,
        claims_entry_level OR {_matches_any(_with_optional_whitespace("0 years? (of )?experience"))} AS entry_level,
        coalesce(least({", ".join(_YEARS_PHRASES)}), CASE WHEN entry_level THEN 0 END)
            AS extracted_min_years_experience,
        CASE WHEN extracted_min_years_experience <= 2 THEN '0-2'
             WHEN extracted_min_years_experience <= 5 THEN '3-5'
             WHEN extracted_min_years_experience <= 8 THEN '5-8'
             WHEN extracted_min_years_experience > 8 THEN '8+'
             ELSE 'Not Found' END AS experience_range,
        {_EDUCATION_LEVEL_EXPR} AS extracted_education_level
    FROM (SELECT *, {lower(text_column)} AS folded FROM {source})
)"""


def _trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')"


def _parse_amount(text: str) -> str:
    number = f"TRY_CAST({_trim_whitespace(text)} AS DOUBLE)"
    decimal_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    is_valid = f"regexp_full_match({_trim_whitespace(text)}, '{decimal_pattern}') AND isfinite({number})"
    return f"CASE WHEN {is_valid} THEN {number} END"


_REMOTE_FLAG_EXPR = lower(_trim_whitespace("job_is_remote"))
_POSTED_AT_SECONDS_EXPR = _trim_whitespace("job_posted_at_timestamp")

TYPED_FIELDS = rf"""job_id, job_title, employer_name, employer_logo,
    job_employment_type AS employment_type,
    CASE WHEN {_REMOTE_FLAG_EXPR} IN ('t', 'true', 'y', 'yes', '1') THEN true
         WHEN {_REMOTE_FLAG_EXPR} IN ('f', 'false', 'n', 'no', '0') THEN false END AS is_remote,
    job_city AS city, job_state AS state, job_country AS country,
    {_parse_amount("job_min_salary")} AS min_salary,
    {_parse_amount("job_max_salary")} AS max_salary,
    job_salary_period AS salary_period, job_description,
    CASE WHEN regexp_full_match({_POSTED_AT_SECONDS_EXPR}, '[+-]?\d+')
          AND TRY_CAST({_POSTED_AT_SECONDS_EXPR} AS BIGINT) BETWEEN 0 AND 253402300799
         THEN to_timestamp(TRY_CAST({_POSTED_AT_SECONDS_EXPR} AS BIGINT)) END AS posted_at,
    job_publisher AS publisher, job_apply_link AS apply_link"""


def _annualize_salary(salary: str) -> str:
    amount = f"({salary} * periods_per_year)"
    rounded = (
        f"coalesce(TRY_CAST({amount}::VARCHAR AS DECIMAL(18, 2))::DOUBLE, {amount})"
    )
    return f"CASE WHEN isfinite({amount}) THEN {rounded} END"


def with_annual_pay(source: str) -> str:
    """Return a subquery that adds annualized salary columns to typed postings."""
    return f"""(
    SELECT *,
        CASE {lower("salary_period")} WHEN 'year' THEN 1 WHEN 'month' THEN 12 WHEN 'week' THEN 52
            WHEN 'day' THEN 260 WHEN 'hour' THEN 2080 END AS periods_per_year,
        {_annualize_salary("min_salary")} AS min_salary_annual,
        {_annualize_salary("max_salary")} AS max_salary_annual,
        min_salary_annual / 2 + max_salary_annual / 2 AS mid_salary_annual
    FROM {source}
)"""


def located(source: str) -> str:
    """Return a subquery of typed postings with a state, a city and both annual salary bounds."""
    return f"""(
    SELECT * FROM {with_annual_pay(source)}
    WHERE state IS NOT NULL AND city IS NOT NULL AND mid_salary_annual IS NOT NULL
)"""


def skill_mentions(source: str) -> str:
    """Return a subquery with one row per posting and `skill` mentioned in its description."""
    return f"(SELECT *, unnest(skills) AS skill FROM {with_extracted_columns(source)})"


def skill_demand(source: str) -> str:
    """Return a subquery that builds the gold skill demand table from typed postings."""
    return f"(SELECT skill, count(*) AS posting_count FROM {skill_mentions(source)} GROUP BY skill)"


def experience_requirements(source: str) -> str:
    """Return a subquery that builds the gold experience table from typed postings."""
    return f'(SELECT experience_range, count(*) AS "count" FROM {with_extracted_columns(source)} GROUP BY ALL)'


def _mean_rounded_to_cents(amount: str) -> str:
    total_cents = f"sum(round({amount} * 100)::HUGEINT)"
    return f"(sign({total_cents}) * ((2 * abs({total_cents}) + count(*)) // (2 * count(*))))::DOUBLE / 100"


def location_salary(source: str) -> str:
    """Return a subquery that builds the gold location salary table from typed postings."""
    return f"""(
    SELECT state, city, count(*) AS posting_count,
        {_mean_rounded_to_cents("min_salary_annual")} AS avg_min_salary,
        {_mean_rounded_to_cents("max_salary_annual")} AS avg_max_salary
    FROM {located(source)} GROUP BY state, city
)"""


def gold_rows(source: str) -> str:
    """Return a query that unions the three gold tables built from typed postings."""
    return f"""
SELECT 'skill_demand' AS gold_table, skill AS label, '' AS city, posting_count,
    NULL::DOUBLE AS avg_min_salary, NULL::DOUBLE AS avg_max_salary
FROM {skill_demand(source)}
UNION ALL
SELECT 'experience_requirements', experience_range, '', "count", NULL, NULL
FROM {experience_requirements(source)}
UNION ALL
SELECT 'location_salary_trend', * FROM {location_salary(source)}
"""


SILVER = with_extracted_columns("job_postings")
SKILL_MENTIONS = skill_mentions("job_postings")
CATEGORIES = f"(VALUES {', '.join(map(str, CATEGORY_BY_SKILL.items()))}) AS known(skill, category)"
