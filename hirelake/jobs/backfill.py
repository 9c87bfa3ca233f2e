"""Backfill skills on existing postings after entries are added to the skill dictionary."""

from pyspark.sql import DataFrame

from hirelake.jobs.gold import publish_gold
from hirelake.jobs.refresh import Warehouse
from hirelake.jobs.silver import merge_into_silver
from hirelake.plans.aliases import postings_with_added_skills
from hirelake.plans.reuse import EXTRACTED_FROM
from hirelake.sources.journal import Journal
from hirelake.sources.scratch import materialize


def backfill_skills(aliases_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add missing alias-matched skills to silver postings and republish `skill_demand`.

    Returns the updated postings with their `added_skills` and full `skills` list.
    Later silver loads must use the same aliases, or the postings they rewrite lose these skills.
    """
    spark = aliases_df.sparkSession
    updated_df = materialize(
        postings_with_added_skills(Journal(spark, warehouse.silver).read(), aliases_df)
    )
    merge_into_silver(updated_df.drop("added_skills", EXTRACTED_FROM), warehouse.silver)
    publish_gold(spark, warehouse.silver, warehouse.gold, ["skill_demand"])
    return updated_df.select("job_id", "added_skills", "skills")
