"""Exact quantiles for groups of any size. Spark's `percentile` buffers each group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from hirelake.operators.ordering import with_running_total


def cumulative_histogram(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return `frequency`, `running_total` and `group_total` per group and non-null value."""
    frequencies = df.groupBy(*by, value_col).agg(count(value_col).alias("frequency"))
    return with_running_total(
        frequencies.filter("frequency > 0"), by, [value_col], col("frequency")
    )


def contains_index(index: Column) -> Column:
    """Check whether a histogram row covers the 0-based `index` in its group's sorted values."""
    end = col("running_total")
    return (index >= end - col("frequency")) & (index < end)


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's value `count` and named quantiles, using linear interpolation."""
    histogram = cumulative_histogram(df, by, value_col).withColumnRenamed(
        "group_total", "count"
    )

    def interpolate_quantile(probability: float) -> Column:
        index = (col("count") - 1) * probability
        low = F.max(when(contains_index(floor(index)), col(value_col)))
        high = F.max(when(contains_index(ceil(index)), col(value_col)))
        weight = index - floor(index)
        return when(low == high, low).otherwise(low * (1 - weight) + high * weight)

    return histogram.groupBy(*by, "count").agg(
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        )
    )
