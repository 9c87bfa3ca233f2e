"""Log-pay regressions that estimate skill and city effects while controlling for other factors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    exp,
    from_json,
    lit,
    ln,
    split,
    struct,
    to_json,
)

from hirelake.functions.experience import EXPERIENCE_RANGES
from hirelake.functions.skills import SKILLS
from hirelake.models.features import array_tokens, column_tokens
from hirelake.operators.ridge import fit_known_levels, fit_open_levels
from hirelake.plans.postings import with_experience_range, filter_positive_pay
from hirelake.sources.scratch import materialize


def _with_log_pay(silver: DataFrame) -> DataFrame:
    postings_with_pay = with_experience_range(filter_positive_pay(silver))
    return postings_with_pay.withColumn("y", ln("mid_salary_annual"))


def skill_pay_factors(
    silver: DataFrame, penalty: float = 10, skills: Sequence[str] = SKILLS.labels
) -> DataFrame:
    """Estimate the pay multiplier for each skill and experience range.

    The 'intercept' row holds the base pay that the multipliers apply to and is not penalized.
    """
    penalized_levels = [f"skill={skill}" for skill in skills]
    penalized_levels += [f"experience={label}" for label in EXPERIENCE_RANGES]
    levels = concat(
        array_tokens("skill", col("skills")),
        column_tokens(experience=col("experience_range"), intercept=lit("intercept")),
    )
    effects = fit_known_levels(
        _with_log_pay(silver).withColumn("levels", levels),
        levels=["intercept=intercept", *penalized_levels],
        penalties=[0, *[penalty] * len(penalized_levels)],
    )
    level_parts = split("level", "=", 2)
    return effects.select(
        level_parts[0].alias("feature_kind"),
        level_parts[1].alias("feature"),
        col("count").alias("posting_count"),
        exp("effect").alias("pay_factor"),
    )


def city_pay_index(silver: DataFrame, penalty: float = 5) -> DataFrame:
    """Estimate a pay index for each city, controlling for employer and experience range.

    The average posting has an index of 1. The penalty shrinks cities with few postings towards it.
    """
    factors = (("state", "city"), ("employer_name",), ("experience_range",))
    levels = array(*(to_json(struct(*columns)) for columns in factors))
    valid_postings = silver.filter(
        "state IS NOT NULL AND city IS NOT NULL AND employer_name IS NOT NULL"
    )
    observations = materialize(
        _with_log_pay(valid_postings).select(levels.alias("levels"), "y")
    )
    mean_log_pay = observations.select(avg("y")).first()[0]
    effects = fit_open_levels(
        observations.withColumn("y", col("y") - mean_log_pay), penalty
    )

    location = from_json("level", "state string, city string")
    city_effects = effects.withColumn("place", location).filter(
        "place.state IS NOT NULL"
    )
    mean_effect = city_effects.selectExpr("sum(count * effect) / sum(count)").scalar()
    return city_effects.select(
        "place.*",
        col("count").alias("posting_count"),
        exp(col("effect") - mean_effect).alias("pay_index"),
    )
