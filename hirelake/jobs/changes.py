"""Change log of recent silver merges, stored as signed rows for incremental gold updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hirelake.sources.table import StagedWrite, Table

# The log is reset after this many merges. Gold tables that lag further behind are fully rebuilt.
MAX_MERGES = 16

_NEXT_CONTENT_ID = "_leads_to"


class ChangeLog:
    """The `changes` table under a silver path. Each merge is a transition between content ids."""

    def __init__(self, spark: SparkSession, silver_path: str):
        self.table = Table(spark, f"{silver_path}/changes")

    def stage(self, changes_df: DataFrame, content: str) -> StagedWrite:
        """Stage signed change rows, tagged with the content id they would produce."""
        return self.table.stage(changes_df.withColumn(_NEXT_CONTENT_ID, lit(content)))

    def commit(self, staged: StagedWrite, previous_content: str, content: str) -> None:
        """Log a merge before it commits. If it never commits, the log entry is unreachable."""
        lineage = self._steps()
        lineage = lineage if len(lineage) < MAX_MERGES else {}
        self.table.commit(
            staged, replace=not lineage, steps={**lineage, content: previous_content}
        )

    def between(self, previous_content: str | None, content: str) -> DataFrame | None:
        """Return the changes between two content ids, or None if the log does not link them."""
        lineage, content_ids = self._steps(), []
        while content != previous_content and content in lineage:
            content_ids.append(content)
            content = lineage[content]
        if content != previous_content or not lineage:
            return None
        return self.table.read().filter(col(_NEXT_CONTENT_ID).isin(content_ids))

    def _steps(self) -> dict[str, str]:
        version = self.table.latest()
        return version.notes["steps"] if version else {}
