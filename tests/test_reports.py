"""Test report boundary conditions against hand-calculated results. All rows are synthetic."""

from datetime import timedelta

import pytest

from hirelake.queries.catalog import QUERIES
from tests import odd_tables
from tests.support import (
    START,
    make_timestamp,
    make_response_body,
    sort_rows,
    collect_sorted,
)

TICK = timedelta(microseconds=1)


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name, columns, **tables):
        result_df = QUERIES[name].run(spark, odd_tables.write(tmp_path, tables))
        return collect_sorted(result_df, *columns.split())

    return run_query


def make_date(day_offset):
    return make_timestamp(days=day_offset).date()


def stored(*records):
    return [
        {"job_id": f"p{n}", "_ingested_at": START, **record}
        for n, record in enumerate(records)
    ]


def make_feed_records(*records):
    return [
        {
            "record_id": n,
            "job_id": job_id,
            "fetched_at": timestamp,
            "landed_at": timestamp,
            **fields,
        }
        for n, (job_id, timestamp, fields) in enumerate(records)
    ]


def says(text, **fields):
    return {"job_description": text, **fields}


def make_salary_posting(
    min_salary, max_salary=None, period="YEAR", state="TX", city="Austin", **fields
):
    salary = {
        "min_salary": min_salary,
        "max_salary": min_salary if max_salary is None else max_salary,
    }
    return {**salary, "salary_period": period, "state": state, "city": city, **fields}


def test_reverting_to_earlier_values_creates_new_version(answer):
    cities = [(0, "Waco"), (1, "Waco"), (2, None), (2, "Waco")]
    feed = make_feed_records(
        *(("a", make_timestamp(days=days), {"job_city": city}) for days, city in cities)
    )
    columns = "version city valid_from valid_to first_record_id sightings"
    assert answer("posting_history", columns, posting_feed=feed + feed[:1]) == [
        (1, "Waco", make_timestamp(), make_timestamp(days=2), 0, 2),
        (2, None, make_timestamp(days=2), make_timestamp(days=2), 2, 1),
        (3, "Waco", make_timestamp(days=2), None, 3, 1),
    ]


def test_salary_revisions_include_only_annual_pay_changes(answer):
    salaries = [
        "120 240 YEAR",
        "10 20 month",
        "n/a 999 YEAR",
        "120 300 YEAR",
        "130 200 YEAR",
    ]
    field_names = ("job_min_salary", "job_max_salary", "job_salary_period")
    records = [
        dict(zip(field_names, salary.split())) for salary in [*salaries, "120 200 YEAR"]
    ]
    feed = make_feed_records(
        *(("a", make_timestamp(days=n), record) for n, record in enumerate(records))
    )
    columns = "record_id old_max_annual new_max_annual direction"
    assert answer("salary_revisions", columns, posting_feed=feed) == [
        (3, 240, 300, "raised"),
        (4, 300, 200, "mixed"),
        (5, 200, 200, "cut"),
    ]


def test_posting_is_active_from_first_to_last_seen_date_in_latest_state(answer):
    feed = make_feed_records(
        ("a", make_timestamp(days=1) - TICK, {"job_state": "OH"}),
        ("a", make_timestamp(days=2), {"job_state": "TX"}),
        ("b", make_timestamp(days=2), {"job_state": "TX"}),
        ("c", make_timestamp(days=4), {"job_state": "TX"}),
        ("d", make_timestamp(), {}),
    )
    columns = "state active_date active first_seen last_seen"
    assert answer("active_postings_daily", columns, posting_feed=feed) == sort_rows(
        [
            ("TX", make_date(0), 1, 1, 0),
            ("TX", make_date(1), 1, 0, 0),
            ("TX", make_date(2), 2, 1, 2),
            ("TX", make_date(4), 1, 1, 1),
            (None, make_date(0), 1, 1, 1),
        ]
    )


def test_posting_last_seen_exactly_14_days_ago_is_still_open(answer):
    observations = [
        ("a", 0),
        ("a", 2),
        ("b", 0),
        ("b", 5),
        ("c", 0),
        ("c", 6),
        (None, 20),
    ]
    feed = make_feed_records(
        *((job_id, make_timestamp(days=days), {}) for job_id, days in observations)
    )
    columns = "days_listed at_risk closed share_still_listed"
    assert answer("time_on_market", columns, posting_feed=feed) == [
        (2, 3, 1, pytest.approx(2 / 3)),
        (5, 2, 1, pytest.approx(1 / 3)),
    ]


def test_update_at_monday_midnight_appears_in_next_weekly_snapshot(answer):
    versions = ("a", make_timestamp() - TICK, says("SQL")), (
        "a",
        make_timestamp(),
        says("dbt"),
    )
    feed = make_feed_records(*versions, ("b", make_timestamp(days=7), {}))
    assert answer(
        "skill_demand_as_of", "as_of skill posting_count", posting_feed=feed
    ) == sort_rows(
        [(make_date(0), "SQL", 1), (make_date(7), "dbt", 1), (make_date(14), "dbt", 1)]
    )


def test_outage_requires_two_consecutive_failures(answer):
    statuses = [500, 399, 429, None, 400, 600, 599, 429]
    responses = [
        {
            "response_id": f"r{n}",
            "fetched_at": make_timestamp(hours=n // 2),
            "status": status,
        }
        for n, status in enumerate(statuses)
    ]
    columns = "first_response_id last_failed_at recovered_at failures rate_limited"
    assert answer(
        "fetch_outages", columns, api_responses=responses + responses[:1]
    ) == [
        ("r2", make_timestamp(hours=2), make_timestamp(hours=2), 3, 1),
        ("r6", make_timestamp(hours=3), None, 2, 1),
    ]


def test_daily_ingest_health_counts_posting_as_new_only_once(answer):
    job_a, job_b = {"job_id": "a"}, {"job_id": "b"}
    fetches = [
        (make_timestamp(days=1) - TICK, 200, make_response_body(job_a, job_a, None)),
        (make_timestamp(), 500, make_response_body(job_b)),
        (make_timestamp(), 200, "<html>"),
        (make_timestamp(days=1), 200, make_response_body(job_a, job_b)),
        (make_timestamp(days=1), 200, make_response_body()),
    ]
    responses = [(f"r{n}", *fetch) for n, fetch in enumerate(fetches)]
    assert answer("ingest_health_daily", "*", api_responses=responses * 2) == [
        (make_date(0), 3, 1, 1, 0, 3, 1, 1, 1),
        (make_date(1), 2, 0, 0, 1, 2, 0, 2, 1),
    ]


def test_merge_change_log_lists_each_changed_column(answer):
    target = stored({"city": "Waco", "state": "TX"}, {"city": "Waco"}, {"city": "Waco"})
    feed = make_feed_records(
        ("p0", make_timestamp() - TICK, {"job_city": "waco", "job_title": "Analyst"}),
        ("p1", make_timestamp(), {"job_city": "Waco "}),
        ("p2", make_timestamp(), {"job_city": "Waco"}),
        ("new", make_timestamp(days=-9), {}),
    )
    columns = "job_id column_name change_kind stale"
    assert answer(
        "merge_change_log", columns, job_postings=target, posting_feed=feed
    ) == [
        ("new", "job_id", "inserted", False),
        ("p0", "city", "replaced", True),
        ("p0", "job_title", "filled", True),
        ("p0", "state", "cleared", True),
        ("p1", "city", "replaced", False),
    ]


def test_90_day_windows_include_start_and_exclude_end(answer):
    postings = stored(
        says("Hive", posted_at=make_timestamp()),
        says("dbt", posted_at=make_timestamp() - TICK),
        says("dbt, SQL", posted_at=make_timestamp(days=-90)),
        says("SQL", posted_at=make_timestamp(days=-90) - TICK),
        says("SQL", posted_at=make_timestamp(days=-180)),
        says(None, posted_at=make_timestamp(days=-100)),
        says("Hive", posted_at=make_timestamp(days=-180) - TICK),
    )
    assert answer("rising_skills", "*", job_postings=postings) == [
        ("SQL", 1, 2, pytest.approx(2 / 3 / (3 / 4)), 2),
        ("dbt", 2, 0, pytest.approx(4), 1),
    ]


def test_forecast_extrapolates_trend_and_clamps_between_zero_and_one(answer):
    texts_by_week = {
        -2: ["SQL, Hive", "Hive", "Hive", None],
        -1: ["SQL", "SQL, Hive", "Hive", None],
    }
    texts_by_week |= {0: ["dbt"], -53: ["dbt"]}
    postings = stored(
        *(
            says(t, posted_at=make_timestamp(weeks=n))
            for n, texts in texts_by_week.items()
            for t in texts
        )
    )
    shares = {"Hive": [0.25, 0, 0, 0], "SQL": [0.75, 1, 1, 1]}
    actual = answer(
        "skill_demand_forecast",
        "skill week_start forecast_share",
        job_postings=postings,
    )
    assert {row[:2]: row[2] for row in actual} == pytest.approx(
        {
            (skill, make_date(7 * n)): share
            for skill in shares
            for n, share in enumerate(shares[skill])
        }
    )


def test_salary_premium_compares_medians_within_experience_range(answer):
    samples = [("SQL", 100), ("SQL", 200), (None, 10), ("", 50), (None, 70), (None, 0)]
    postings = stored(
        *(
            says(text, **make_salary_posting(pay))
            for text, pay in [*samples, ("dbt, 9+ years", 5)]
        )
    )
    assert answer("skill_salary_premium", "*", job_postings=postings) == [
        ("8+", "dbt", 1, 0, 5, None, None),
        ("Not Found", "SQL", 2, 3, 150, 50, 3),
    ]


def test_salary_of_exactly_four_times_median_is_not_an_outlier(answer):
    amounts = [(400.02,), (400,), (25,), (24.98,), (0, 200), (150, 50), (100,)]
    small_sample = [make_salary_posting(amount, state="OH") for amount in (1, 1, 1, 99)]
    postings = stored(
        *(make_salary_posting(*amount) for amount in amounts), *small_sample
    )
    assert answer(
        "salary_outliers", "job_id reason state_median", job_postings=postings
    ) == [
        ("p0", "too_high", 100),
        ("p3", "too_low", 100),
        ("p4", "not_positive", 100),
        ("p5", "reversed", 100),
    ]


def test_pay_period_is_repaired_only_if_alternative_is_plausible(answer):
    outliers = [
        make_salary_posting(104_000, period="HOUR"),
        make_salary_posting(50),
        make_salary_posting(10**9),
    ]
    postings = stored(*outliers, *[make_salary_posting(100_000)] * 4)
    columns = "job_id likely_period repaired_salary"
    assert answer("pay_period_repairs", columns, job_postings=postings) == [
        ("p0", "YEAR", 104_000),
        ("p1", "HOUR", 104_000),
    ]


def test_top_n_skills_does_not_exceed_limit_on_ties(answer):
    postings = stored(says("SQL, dbt, Hive, AWS, Git, Avro"), says("SQL"))
    choices = [(1, 2, None), (2, None, ["TX"])]
    columns = "choice_id demand_rank skill chart_position"
    actual = answer(
        "top_n_skills", columns, job_postings=postings, dashboard_choices=choices
    )
    assert [row[2:] for row in actual] == [
        *[("SQL", 5), ("AWS", 1), ("Avro", 2), ("Git", 3), ("Hive", 4)],
        *[("SQL", 6), ("AWS", 1), ("Avro", 2), ("Git", 3), ("Hive", 4), ("dbt", 5)],
    ]


def test_state_filter_returns_all_when_unset_and_none_for_unknown_state(answer):
    postings = stored(
        make_salary_posting(1),
        make_salary_posting(2),
        make_salary_posting(3, state="OH"),
    )
    choices = [(1, None, [None]), (2, None, ["OH", "OH", None]), (3, None, ["tx"])]
    columns = "choice_id position state avg_min_salary"
    assert answer(
        "filter_by_state", columns, job_postings=postings, dashboard_choices=choices
    ) == [
        (1, 1, "TX", 1.5),
        (1, 2, "OH", 3),
        (2, 1, "OH", 3),
    ]


def make_job_opening(title, **fields):
    return {
        "employer_name": "Acme",
        "job_title": title,
        "state": "TX",
        "city": "Waco",
        **fields,
    }


def test_publisher_overlap_deduplicates_openings_per_publisher(answer):
    titles = {
        "A": ["Cook", "cook", "Baker", " "],
        "B": [" COOK ", "Clerk", "Nurse", ""],
    }
    postings = stored(
        *(
            make_job_opening(t, publisher=publisher)
            for publisher in titles
            for t in titles[publisher]
        )
    )
    assert answer("publisher_overlap", "*", job_postings=postings) == [
        ("A", "B", 1, 2, 3, 0.25)
    ]


def test_cross_postings_are_grouped_transitively_by_apply_link_or_opening(answer):
    titles_and_links = [
        ("Cook", "x"),
        ("Baker", "x"),
        (" baker", None),
        ("", ""),
        ("", ""),
    ]
    postings = stored(
        *(make_job_opening(title, apply_link=link) for title, link in titles_and_links)
    )
    actual = answer("cross_posting_groups", "*", job_postings=postings)
    assert [row[1:] for row in actual] == [("p0", 3)] * 3 + [("p3", 1), ("p4", 1)]


def test_missed_years_phrases_counts_only_postings_without_extracted_years(answer):
    descriptions = ["3 yrs", "12 YRS", "3 yrs or 5+ years", "No numbers"]
    postings = stored(*map(says, descriptions))
    assert answer("missed_years_phrases", "*", job_postings=postings) == [
        ("N yrs", 2, "p0")
    ]


def test_alias_usage_counts_postings_per_alias(answer):
    postings = stored(says("Zig and zig"), says("Zigzag"), says(None))
    aliases = [
        (1, "Zig", "zig", True),
        (2, "Zig", "zig", False),
        (3, "Ada", "ada", True),
    ]
    aliases += [(4, None, "zig", True), (5, "Blank", " ", False)]
    columns = "alias_id posting_count"
    actual = answer(
        "alias_usage", columns, job_postings=postings, skill_aliases=aliases
    )
    assert actual == [(1, 1), (2, 2), (3, 0), (4, 0), (5, 0)]


def test_location_variant_maps_to_most_frequent_spelling(answer):
    postings = stored(
        make_salary_posting(1),
        make_salary_posting(1),
        make_salary_posting(1, city=" AUSTIN"),
        make_salary_posting(1, state="MN", city="austin"),
    )
    assert answer("location_spellings", "*", job_postings=postings) == [
        ("TX", " AUSTIN", 1, "TX", "Austin")
    ]
