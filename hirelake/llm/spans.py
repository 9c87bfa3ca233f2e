"""Column expressions for text spans."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, greatest, lit, sort_array, struct


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval `[start, end)`."""
    return struct(start.alias("start"), end.alias("end"))


def covered_length(spans: Column) -> Column:
    """Return the number of positions covered by at least one span."""

    def make_state(total: Column, end: Column) -> Column:
        return struct(total.cast("long").alias("total"), end.cast("long").alias("end"))

    def merge_span(acc: Column, next_span: Column) -> Column:
        end = greatest(acc["end"], next_span["end"])
        return make_state(
            acc["total"] + end - greatest(acc["end"], next_span["start"]), end
        )

    return aggregate(sort_array(spans), make_state(lit(0), lit(0)), merge_span)["total"]
