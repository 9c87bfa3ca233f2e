"""Lifecycle reports on when postings are listed, updated and delisted in the feed.

A single sponsored posting can heavily skew the feed, so no window here runs over all of a posting's
raw records. They are first reduced to one row per posting or week, or split into blocks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    product,
    sequence,
    struct,
    transform,
    unix_date,
    when,
)

from hirelake.functions.dates import utc_date, week_start
from hirelake.operators.keyed import fingerprint, latest_per_key, deduplicate_by_key
from hirelake.operators.ordering import with_adjacent_run, with_run_number
from hirelake.plans.postings import (
    FEED_ORDER,
    cast_job_fields,
    with_annual_pay,
    with_experience_range,
    with_min_years,
    with_skills,
)
from hirelake.schemas import CONTENT_COLUMNS


def _drop_null_keys(feed: DataFrame) -> DataFrame:
    return feed.filter(col("job_id").isNotNull())


def _collapse_unchanged_runs(records: DataFrame, *tracked_cols: str) -> DataFrame:
    """Collapse each posting's `run` of consecutive unchanged records into its first record."""
    distinct_records = records.select("job_id", *FEED_ORDER, *tracked_cols).distinct()
    return (
        with_run_number(distinct_records, ["job_id"], FEED_ORDER, tracked_cols)
        .groupBy("job_id", "run", *tracked_cols)
        .agg(
            F.min("fetched_at").alias("fetched_at"),
            min_by("record_id", struct(*FEED_ORDER)).alias("record_id"),
            count("*").alias("sightings"),
        )
    )


def posting_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with every version of each posting and its validity period.

    Records are compared by fingerprint, so text columns are shuffled only to populate the result.
    """
    records = cast_job_fields(_drop_null_keys(feed), *FEED_ORDER)
    fingerprinted = records.withColumn("content", fingerprint(CONTENT_COLUMNS))
    versions = _collapse_unchanged_runs(fingerprinted, "content").drop("content")
    contents = deduplicate_by_key(
        records.select("record_id", *CONTENT_COLUMNS), "record_id"
    )
    return (
        with_adjacent_run(versions, ["job_id"], 1, valid_to="fetched_at")
        .join(contents, "record_id")
        .select(
            "job_id",
            col("run").alias("version"),
            col("fetched_at").alias("valid_from"),
            "valid_to",
            col("record_id").alias("first_record_id"),
            "sightings",
            *CONTENT_COLUMNS,
        )
    )


def salary_revisions(feed: DataFrame) -> DataFrame:
    """Return records whose annual salary range differs from the posting's last non-null range."""
    salaried = (
        with_annual_pay(cast_job_fields(_drop_null_keys(feed), *FEED_ORDER))
        .filter(col("mid_salary_annual").isNotNull())
        .withColumnsRenamed(
            {
                "min_salary_annual": "new_min_annual",
                "max_salary_annual": "new_max_annual",
            }
        )
    )
    salary_versions = _collapse_unchanged_runs(
        salaried, "new_min_annual", "new_max_annual"
    )
    lag_cols = {"old_min_annual": "new_min_annual", "old_max_annual": "new_max_annual"}
    deltas = [col(new) - col(old) for old, new in lag_cols.items()]
    direction = when(least(*deltas) >= 0, "raised").when(greatest(*deltas) <= 0, "cut")
    return (
        with_adjacent_run(salary_versions, ["job_id"], -1, **lag_cols)
        .filter(col("run") > 1)
        .select("record_id", "job_id", "fetched_at", *lag_cols, *lag_cols.values())
        .withColumn("direction", direction.otherwise("mixed"))
    )


def _listing_periods(feed: DataFrame, column: str) -> DataFrame:
    """Return each posting's `first_date`, `last_date` and latest value of `column`."""
    return (
        _drop_null_keys(feed)
        .groupBy("job_id")
        .agg(
            utc_date(F.min("fetched_at")).alias("first_date"),
            utc_date(F.max("fetched_at")).alias("last_date"),
            max_by(column, struct(*FEED_ORDER)).alias(column),
        )
    )


def active_daily(feed: DataFrame) -> DataFrame:
    """Count active, first-seen and last-seen postings per state and day.

    Each posting emits only a start and an end event; a running sum fills in the days in between.
    """
    unpivot_expr = (
        "stack(2, first_date, 1, 0, last_date, 0, 1) AS (event_date, came, went)"
    )
    state_window = Window.partitionBy("state").orderBy("event_date")
    events = (
        _listing_periods(feed, "job_state")
        .selectExpr("job_state AS state", unpivot_expr)
        .groupBy("state", "event_date")
        .agg(F.sum("came").alias("came"), F.sum("went").alias("went"))
        .withColumn("staying", F.sum(col("came") - col("went")).over(state_window))
        .withColumn("next_date", lead("event_date").over(state_window))
    )
    end_date = when(col("staying") > 0, date_sub("next_date", 1)).otherwise(
        col("event_date")
    )
    is_event_date = (col("active_date") == col("event_date")).cast("int")
    return events.withColumn(
        "active_date", explode(_date_range("event_date", end_date, 1))
    ).select(
        "state",
        "active_date",
        (col("staying") + col("went") * is_event_date).alias("active"),
        (col("came") * is_event_date).alias("first_seen"),
        (col("went") * is_event_date).alias("last_seen"),
    )


def _date_range(
    start_date: Column | str, end_date: Column | str, step_days: int
) -> Column:
    # Use epoch days because a sequence of dates would depend on the session time zone.
    epoch_days = sequence(unix_date(start_date), unix_date(end_date), lit(step_days))
    return transform(epoch_days, lambda day: date_from_unix_date(day))


def time_on_market(feed: DataFrame, closed_after_days: int = 14) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of listing duration per experience range.

    A posting is closed if it was last seen more than `closed_after_days` before the feed ends.
    """
    feed_end = feed.select(utc_date(F.max("fetched_at"))).scalar()
    listings = with_experience_range(
        with_min_years(_listing_periods(feed, "job_description"))
    ).select(
        "experience_range",
        datediff("last_date", "first_date").alias("days_listed"),
        (datediff(feed_end, "last_date") > closed_after_days).alias("has_closed"),
    )
    experience_window = Window.partitionBy("experience_range")
    survival = product(1 - col("closed") / col("at_risk"))
    return (
        listings.groupBy("experience_range", "days_listed")
        .agg(count("*").alias("at_risk"), count_if("has_closed").alias("closed"))
        .withColumn(
            "at_risk",
            F.sum("at_risk").over(experience_window.orderBy(desc("days_listed"))),
        )
        .filter(col("closed") > 0)
        .withColumn(
            "share_still_listed",
            survival.over(experience_window.orderBy("days_listed")),
        )
    )


def skill_demand_as_of(feed: DataFrame) -> DataFrame:
    """Return skill demand as of the start of each Monday, through the first after the feed ends.

    Each posting contributes only the skills added or removed in a week. Running sums of those
    deltas produce all snapshots at once, without duplicating a posting for every week.
    """
    next_monday = date_add(week_start("fetched_at"), 7)
    weekly = latest_per_key(
        feed.withColumn("since", next_monday), ["job_id", "since"], FEED_ORDER
    )
    posting_window = Window.partitionBy("job_id").orderBy("since")
    skill_deltas = (
        with_skills(weekly)
        .withColumn("earlier", coalesce(lag("skills").over(posting_window), array()))
        .selectExpr(
            "since",
            "stack(2, array_except(skills, earlier), 1, array_except(earlier, skills), -1)"
            " AS (moved, move)",
        )
        .select("since", "move", explode("moved").alias("skill"))
    )
    skill_window = Window.partitionBy("skill").orderBy("since")
    last_snapshot = feed.select(F.max(next_monday)).scalar()
    return (
        skill_deltas.groupBy("skill", "since")
        .agg(F.sum("move").alias("move"))
        .withColumn("posting_count", F.sum("move").over(skill_window))
        .withColumn("until", date_sub(lead("since").over(skill_window), 7))
        .withColumn("until", coalesce("until", last_snapshot))
        .filter(col("posting_count") > 0)
        .select(
            explode(_date_range("since", "until", 7)).alias("as_of"),
            "skill",
            "posting_count",
        )
    )
