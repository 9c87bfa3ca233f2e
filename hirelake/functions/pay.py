"""Salary annualization and order-independent monetary aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_element_at, when

from hirelake.functions.casts import finite_or_null
from hirelake.functions.text import ascii_lower, collection_literal

# Pay periods per year, assuming 52 weeks of five eight-hour days.
PERIODS_PER_YEAR = {"year": 1, "month": 12, "week": 52, "day": 260, "hour": 2080}


def periods_per_year(period: Column | str) -> Column:
    """Return the number of pay periods per year, or null for unknown or untrimmed values."""
    return try_element_at(
        collection_literal(PERIODS_PER_YEAR, "map<string,int>"), ascii_lower(period)
    )


def annualize_salary(salary: Column, periods: Column) -> Column:
    """Convert per-period pay to annual pay, rounded to cents. Non-finite results become null."""
    return F.round(finite_or_null(salary * periods), 2)


def money_aggregates(amount: str) -> list[Column]:
    """Build the partial aggregates that `money_sum` and `money_mean` need for a column.

    Cents are summed as integers, so totals can be merged and subtracted without drift. Doubles of
    10^16 or more have no cent precision and are summed separately (`*_junk`) to avoid overflow.
    """
    cents = (col(amount).try_cast("decimal(18,2)") * 100).cast("decimal(18,0)")
    out_of_range = when(cents.isNull(), col(amount))
    return [
        coalesce(F.sum(cents), lit(0)).cast("decimal(38,0)").alias(f"{amount}_cents"),
        coalesce(F.sum(out_of_range), lit(0.0)).alias(f"{amount}_junk"),
        F.count(out_of_range).alias(f"{amount}_junk_count"),
    ]


def _out_of_range_sum(amount: str) -> Column:
    # Subtracting doubles can leave floating-point error, so return 0 once no values remain.
    return expr(f"if({amount}_junk_count > 0, {amount}_junk, 0D)")


def money_sum(*amounts: str) -> Column:
    """Return the combined total of columns aggregated by `money_aggregates`, as a double."""
    cents = sum(col(f"{amount}_cents") for amount in amounts)
    return cents.cast("double") / 100 + sum(map(_out_of_range_sum, amounts))


def money_mean(amount: str, count: str) -> Column:
    """Return a column's exact mean from `money_aggregates`, rounded half away from zero to cents."""
    cents = f"{amount}_cents"
    # Use integer division, because a decimal quotient would be rounded twice.
    mean_cents = expr(
        f"(2 * {cents} + if({cents} < 0, -{count}, {count})) div (2 * {count})"
    )
    return F.round(mean_cents / 100 + _out_of_range_sum(amount) / col(count), 2)
