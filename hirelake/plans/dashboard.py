"""Dashboard queries that read only the gold tables. Ties are broken by name.

The skill and experience tables are bounded by their dictionaries, so plain windows rank them.
Locations and states come from the postings, so they use distributed row numbering.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
)

from hirelake.functions.experience import range_sort_key
from hirelake.operators.ordering import with_position
from hirelake.operators.skew import salted_join
from hirelake.plans.gold import GoldTables
from hirelake.sources.scratch import materialize

# Bounds and default for the control that sets how many skills are shown.
MIN_TOP_N, DEFAULT_TOP_N, MAX_TOP_N = 5, 15, 40


def _row_number(*order_by: Column | str, by: Iterable[str] = ()) -> Column:
    return row_number().over(Window.partitionBy(*by).orderBy(*order_by)).cast("bigint")


def _location_sort_order() -> list[Column | str]:
    return [desc("posting_count"), "state", "city"]


def ranked_skills(skill_demand: DataFrame) -> DataFrame:
    """Add `position`, ranking skills by descending posting count."""
    return skill_demand.withColumn(
        "position", _row_number(desc("posting_count"), "skill")
    )


def ordered_experience(experience: DataFrame) -> DataFrame:
    """Add `position`, ordering ranges from least to most experience."""
    return experience.withColumn(
        "position", _row_number(range_sort_key(col("experience_range")))
    )


def ranked_locations(locations: DataFrame) -> DataFrame:
    """Add `position`, ranking cities by descending posting count."""
    return with_position(locations, _location_sort_order())


def state_options(locations: DataFrame) -> DataFrame:
    """Return the selectable states with their `position` in ascending order."""
    return with_position(locations.select("state").distinct(), ["state"])


def distinct_skills(skill_demand: DataFrame) -> DataFrame:
    """Return one row counting the observed skills, which may be fewer than the dictionary lists."""
    return skill_demand.agg(count("*").alias("distinct_skills"))


def top_skill(skill_demand: DataFrame) -> DataFrame:
    """Return one row with the most in-demand skill, or null if there is none."""
    sort_key = struct(-col("posting_count"), "skill")
    return skill_demand.agg(min_by("skill", sort_key).alias("top_skill"))


def cities_hiring(locations: DataFrame) -> DataFrame:
    """Return one row counting the cities that have a posting with salary data."""
    return locations.agg(count("*").alias("cities_hiring"))


def top_skills(skill_demand: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top `n` skills by demand, with `demand_rank` and ascending `chart_position`."""
    top = skill_demand.orderBy(desc("posting_count"), "skill").limit(n)
    return top.withColumns(
        {
            "demand_rank": _row_number(desc("posting_count"), "skill"),
            "chart_position": _row_number("posting_count", "skill"),
        }
    )


def top_skills_per_choice(skill_demand: DataFrame, choices: DataFrame) -> DataFrame:
    """Return `top_skills` for each choice's `top_n`, clamped to the control's bounds."""
    n = expr(
        f"least(greatest(coalesce(top_n, {DEFAULT_TOP_N}), {MIN_TOP_N}), {MAX_TOP_N})"
    )
    requested_ranks = choices.select(
        "choice_id", explode(sequence(lit(1), n)).alias("demand_rank")
    )
    return (
        broadcast(top_skills(skill_demand, MAX_TOP_N))
        .join(requested_ranks, "demand_rank")
        .select("choice_id", "skill", "posting_count", "demand_rank")
        .withColumn(
            "chart_position", _row_number("posting_count", "skill", by=["choice_id"])
        )
    )


def filter_by_states(
    locations: DataFrame, picked: Iterable[str | None] | None
) -> DataFrame:
    """Filter locations to the selected states. An empty selection returns all locations."""
    selected_states = [state for state in picked or () if state is not None]
    return (
        locations.filter(col("state").isin(selected_states))
        if selected_states
        else locations
    )


def locations_per_choice(locations: DataFrame, choices: DataFrame) -> DataFrame:
    """Return `filter_by_states` for each choice's `states`, with a per-choice `position`."""
    # Key each location by both its own state and the empty selection, so an equi-join suffices.
    empty_selection = array().cast("array<string>")
    keyed_locations = materialize(locations).withColumn(
        "selection", explode(array(array("state"), empty_selection))
    )
    selected_state = explode_outer(array_distinct(array_compact("states"))).alias(
        "picked"
    )
    selections = choices.select("choice_id", selected_state).select(
        "choice_id", array_compact(array("picked")).alias("selection")
    )
    matched = salted_join(
        keyed_locations, selections, ["selection"], spread_by=["state", "city"]
    )
    choice_locations = matched.select("choice_id", *locations.columns)
    return with_position(choice_locations, _location_sort_order(), by=["choice_id"])


def build_snapshot(
    gold: GoldTables, top_n: int = DEFAULT_TOP_N, picked: Iterable[str] | None = None
) -> DataFrame:
    """Combine all dashboard panels into one table, keyed by `panel` and `position`."""
    demand, experience, locations = gold
    filtered_locations = filter_by_states(locations, picked)
    panels = [
        distinct_skills(demand).selectExpr(
            "'kpi' panel", "1L rank", "'distinct_skills' label", "distinct_skills value"
        ),
        top_skill(demand).selectExpr("'kpi' panel", "2L rank", "top_skill label"),
        cities_hiring(locations).selectExpr(
            "'kpi' panel", "3L rank", "'cities_hiring' label", "cities_hiring value"
        ),
        top_skills(demand, top_n).selectExpr(
            "'skills' panel", "posting_count rank", "skill label", "posting_count value"
        ),
        experience.withColumn(
            "rank", range_sort_key(col("experience_range"))
        ).selectExpr(
            "'experience' panel", "rank", "experience_range label", "count value"
        ),
        locations.selectExpr("'states' panel", "0L rank", "state label").distinct(),
        filtered_locations.selectExpr(
            "'locations' panel",
            "-posting_count rank",
            "state label",
            "posting_count value",
            "city",
            "avg_min_salary",
            "avg_max_salary",
        ),
    ]
    snapshot = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), panels
    )
    return with_position(snapshot, ["rank", "label", "city"], by=["panel"]).select(
        "panel",
        "position",
        "label",
        "city",
        "value",
        "avg_min_salary",
        "avg_max_salary",
    )
