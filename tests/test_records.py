"""Test parsing JSON into typed postings and normalizing pay. Malformed values are intentional."""

from datetime import UTC, date, datetime

from hirelake.functions.casts import to_amount, to_flag, to_instant
from hirelake.functions.dates import utc_date, week_start
from hirelake.plans.dashboard import build_snapshot
from hirelake.plans.documents import document_outcomes, schema_drift
from hirelake.plans.gold import location_salary, to_gold
from hirelake.plans.postings import (
    enrich,
    flatten,
    latest_document_postings,
    latest_feed_postings,
    with_ingested_at,
    with_annual_pay,
)
from tests.support import (
    make_timestamp,
    make_response_body,
    evaluate_expression,
    feed,
    postings,
    responses,
    rows,
    collect_sorted,
)

SINGLE_JOB_BODY = make_response_body({"job_id": "a"})

PARSE_OUTCOME_CASES = {
    None: "blank",
    " \r\n\t": "blank",
    "<html>Too many requests</html>": "corrupt",
    SINGLE_JOB_BODY[:-3]: "corrupt",
    f"{SINGLE_JOB_BODY} trailing": "corrupt",
    f"{SINGLE_JOB_BODY},{SINGLE_JOB_BODY}": "corrupt",
    SINGLE_JOB_BODY.replace('"', "'"): "corrupt",
    '{"data": {"jobs": [{"job_min_salary": NaN}]}}': "corrupt",
    "null": "no_jobs",
    '"text"': "no_jobs",
    f"[{SINGLE_JOB_BODY}]": "no_jobs",
    '{"data": [{"jobs": [{}]}]}': "no_jobs",
    '{"data": {"jobs": []}}': "no_jobs",
    '{"data": {"jobs": "[{}]"}}': "no_jobs",
    '{"data": {"jobs": {"job_id": "a"}}}': "no_jobs",
    f"\n {SINGLE_JOB_BODY} \n": "ok",
    make_response_body(None): "ok",
    make_response_body(5, "text", []): "ok",
}


def test_to_flag_parses_booleans(spark):
    raw_values = [
        "true",
        " T\n",
        "Yes",
        "1",
        "FALSE",
        "n",
        "0",
        "hybrid",
        "",
        "\xa0y",
        None,
    ]
    assert (
        evaluate_expression(spark, to_flag, raw_values)
        == [True] * 4 + [False] * 3 + [None] * 4
    )


def test_to_amount_parses_finite_numbers(spark):
    valid = {"85000": 85000, " -1.5\t": -1.5, "+.5": 0.5, "5.": 5, "1.2E5": 120000}
    invalid = [
        "n/a",
        "90k",
        "$95,000",
        "1f",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
        "",
        None,
    ]
    expected = [*valid.values(), *[None] * len(invalid)]
    assert evaluate_expression(spark, to_amount, [*valid, *invalid]) == expected


def test_to_instant_parses_epoch_seconds(spark):
    invalid = [
        "-1",
        "253402300800",
        "1759700000000",
        "1.5",
        "2 days ago",
        "9" * 30,
        "",
        None,
    ]
    assert evaluate_expression(
        spark, to_instant, [" 0 ", "253402300799", *invalid]
    ) == [
        datetime(1970, 1, 1, tzinfo=UTC),
        datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),
        *[None] * len(invalid),
    ]


def test_days_and_weeks_begin_at_midnight_in_utc(spark):
    timestamps = [
        make_timestamp(),
        make_timestamp(microseconds=-1),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    expected_dates = [date(2025, 10, 6), date(2025, 10, 5), date(1969, 12, 31)]
    expected_weeks = [date(2025, 10, 6), date(2025, 9, 29), date(1969, 12, 29)]
    assert (
        evaluate_expression(spark, utc_date, timestamps, "timestamp") == expected_dates
    )
    assert (
        evaluate_expression(spark, week_start, timestamps, "timestamp")
        == expected_weeks
    )


def test_classifies_document_parse_outcomes(spark):
    responses_df = responses(spark, *({"body": body} for body in PARSE_OUTCOME_CASES))
    assert (
        dict(rows(document_outcomes(responses_df), "body", "outcome"))
        == PARSE_OUTCOME_CASES
    )


def test_flatten_nulls_only_malformed_values_and_elements(spark):
    jobs = [
        {
            "job_id": "é",
            "job_min_salary": 5,
            "job_is_remote": True,
            "extra": {"job_id": "x"},
        },
        {"job_id": "b", "job_min_salary": "85000", "job_is_remote": "no"},
        {"job_id": "c", "job_min_salary": {"amount": 1}, "job_is_remote": "hybrid"},
        None,
    ]
    expected = [
        ("é", 5, True),
        ("b", 85000, False),
        ("c", None, None),
        (None, None, None),
    ]
    for malformed in ([], [7, '{"job_id": "quoted"}', [{"job_id": "nested"}]]):
        flattened_df = flatten(
            responses(spark, {"body": make_response_body(*jobs, *malformed, indent=2)})
        )
        actual = rows(
            flattened_df.orderBy("job_pos"), "job_id", "min_salary", "is_remote"
        )
        assert actual == expected + [(None, None, None)] * len(malformed)


def test_job_parsing_is_independent_of_sibling_elements(spark):
    job = '{"job_id": "a\\": \\\\", "job_posted_at_timestamp": 1700000000.0, "job_is_remote": 1.0}'
    sibling_cases = [
        "null",
        "7",
        '""',
        '"{\\"job_id\\": \\"ghost\\"}", {"x": {"k": 1, "k": 2}}',
    ]
    bodies = (
        f'{{"data": {{"jobs": [{siblings}, {job}]}}}}' for siblings in sibling_cases
    )
    flattened_df = flatten(responses(spark, *({"body": body} for body in bodies)))
    actual = rows(
        flattened_df.filter("job_id IS NOT NULL"), "job_id", "posted_at", "is_remote"
    )
    assert actual == [('a": \\', None, None)] * len(sibling_cases)
    assert flattened_df.count() == 9


def test_schema_drift_counts_jobs_with_duplicate_keys_and_ignores_json_in_strings(
    spark,
):
    jobs = '{"job_id": "a", "x": {"k": 1, "k": 2}}, {"job_id": "{", "job_id": ""}, "{\\"y\\": 1}"'
    responses_df = responses(spark, {"body": f'{{"data": {{"jobs": [{jobs}]}}}}'})
    actual = collect_sorted(
        schema_drift(responses_df), "field_name", "json_type", "occurrences"
    )
    assert actual == [("job_id", "string", 2), ("x", "object", 1)]


def test_schema_drift_distinguishes_json_types(spark):
    values = ["5", 5, 1e300, 10**40, True, None, [], {"job_id": 1}]
    responses_df = responses(
        spark, {"body": make_response_body(*({"x": value} for value in values))}
    )
    assert collect_sorted(
        schema_drift(responses_df), "field_name", "json_type", "occurrences"
    ) == [
        ("x", "array", 1),
        ("x", "boolean", 1),
        ("x", "null", 1),
        ("x", "number", 3),
        ("x", "object", 1),
        ("x", "string", 1),
    ]


def test_deduplication_breaks_ties_by_highest_response_id_and_position(spark):
    def make_body(*cities):
        return make_response_body(
            *({"job_id": "a", "job_city": city} for city in cities), {}
        )

    responses_df = responses(
        spark,
        {
            "response_id": "z",
            "fetched_at": make_timestamp(days=-1),
            "body": make_body("older"),
        },
        {
            "response_id": "a",
            "fetched_at": make_timestamp(),
            "body": make_body("first", "last"),
        },
        {
            "response_id": "B",
            "fetched_at": make_timestamp(),
            "body": make_body("capital"),
        },
    )
    assert rows(latest_document_postings(responses_df), "job_id", "city") == [
        ("a", "last")
    ]


def test_deduplication_keeps_latest_record_including_null_fields(spark):
    feed_df = feed(
        spark, {"job_id": "", "job_city": "Old"}, {"job_id": ""}, {"job_id": None}
    )
    assert rows(latest_feed_postings(feed_df), "job_id", "city") == [("", None)]


def test_naive_ingestion_timestamp_is_treated_as_utc(spark):
    result_df = with_ingested_at(postings(spark, {}), datetime(2026, 1, 15))
    assert rows(result_df, "_ingested_at") == [(datetime(2026, 1, 15, tzinfo=UTC),)]


def create_postings_df(spark, *records):
    columns = ("state", "city", "min_salary", "max_salary", "salary_period")
    return postings(spark, *(dict(zip(columns, record)) for record in records))


def test_annual_pay(spark):
    periods = ["YEAR", "Month", "week", "DAY", "hour", "HOUR ", "BIWEEKLY", None]
    postings_df = create_postings_df(
        spark, *((None, None, 1.005, float("nan"), period) for period in periods)
    )
    actual = rows(
        with_annual_pay(postings_df), "min_salary_annual", "max_salary_annual"
    )
    assert actual == [
        (pay, None) for pay in (1.01, 12.06, 52.26, 261.3, 2090.4, None, None, None)
    ]


def test_location_averages_are_exact_to_the_cent(spark):
    postings_df = create_postings_df(
        spark,
        ("TX", "Austin", 100000, 120000, "YEAR"),
        ("TX", "Austin", 50, 60, "hour"),
        ("TX", "Austin", 8000, 10000, "Month"),
        ("TX", "Austin", 90000, None, "YEAR"),
        ("TX", "Austin", 3000, 4000, "BIWEEKLY"),
        ("NY", None, 1, 2, "YEAR"),
        ("NY", "", 0.01, -0.01, "YEAR"),
        ("NY", "", 0.02, -0.02, "YEAR"),
        ("OR", "Austin", 1, 1e300, "YEAR"),
    )
    assert collect_sorted(location_salary(postings_df)) == [
        ("NY", "", 2, 0.02, -0.02),
        ("OR", "Austin", 1, 1, 1e300),
        ("TX", "Austin", 3, 100000, 121600),
    ]


def test_dashboard_filters_affect_only_their_own_panels(spark):
    base_fields = {
        "min_salary": 1,
        "max_salary": 2,
        "salary_period": "YEAR",
        "city": "Portland",
    }
    silver_df = postings(
        spark,
        {**base_fields, "state": "OR", "job_description": "SQL, Python"},
        {**base_fields, "state": "ME", "job_description": "SQL, 9+ years"},
    )
    snapshot_df = build_snapshot(
        to_gold(enrich(silver_df)), top_n=1, picked=["OR", None]
    )
    assert collect_sorted(snapshot_df, "panel", "position", "label", "value") == [
        ("experience", 1, "8+", 1),
        ("experience", 2, "Not Found", 1),
        ("kpi", 1, "distinct_skills", 2),
        ("kpi", 2, "SQL", None),
        ("kpi", 3, "cities_hiring", 2),
        ("locations", 1, "OR", 1),
        ("skills", 1, "SQL", 2),
        ("states", 1, "ME", None),
        ("states", 2, "OR", None),
    ]
