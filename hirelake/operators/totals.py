"""Incrementally update additive aggregates from changed rows, without reading unchanged ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

SIGN = "_sign"


def signed_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two tables, setting `_sign` to 1 for inserted rows and -1 for deleted rows."""
    signed = before.withColumn(SIGN, lit(-1)).unionByName(
        after.withColumn(SIGN, lit(1))
    )
    return (
        signed.groupBy(before.columns)
        .agg(F.sum(SIGN).alias(SIGN))
        .filter(col(SIGN) != 0)
    )


def apply_deltas(
    totals: DataFrame, deltas: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Add signed deltas to stored totals, and drop groups whose `count_col` falls to zero.

    `deltas` has the columns of `totals` plus `_sign`. All non-key columns must be additive.
    """
    measures = [field for field in totals.schema if field.name not in keys]
    signed = deltas.select(*keys, *(col(field.name) * col(SIGN) for field in measures))
    return (
        totals.select(*keys, *(field.name for field in measures))
        .union(signed)
        .groupBy(*keys)
        .agg(
            *(
                F.sum(field.name).cast(field.dataType).alias(field.name)
                for field in measures
            )
        )
        .filter(col(count_col) > 0)
    )
