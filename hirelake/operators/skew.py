"""Skew-resistant joins and group totals for data with hot keys.

Adaptive query execution cannot split a skewed join whose other side was just aggregated on the join
key, nor one with a small input and a huge output. These operators salt the key explicitly.
Salts are hash-based rather than random, so task retries produce the same rows. Any input that is
read twice must be deterministic.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from hirelake.sources.scratch import materialize

BROADCAST_BYTES = 32 * 1024 * 1024

_SALT = "_salt"
_OTHER_SALT = "_other_salt"


def salt(rows: DataFrame, spread_by: Sequence[str]) -> Column:
    """Hash the `spread_by` columns to a salt in [0, number of shuffle partitions)."""
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64(*spread_by), lit(num_salts))


def _with_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    return rows.withColumn(_SALT, salt(rows, spread_by))


def fits_broadcast(stored: DataFrame) -> bool:
    """Measure whether a materialized table can be broadcast, as Spark's estimate is unreliable."""
    size_bytes = stored.select(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join that spreads a key across tasks, even if it is hot on both sides.

    `skewed` is salted by the hash of `spread_by`. Rows of `other` are replicated only to the salts
    that occur for their key, in a step that is itself salted. Both sides are read twice.
    """
    salted = _with_salt(skewed, spread_by)
    salted_other = other.withColumn(_OTHER_SALT, salt(other, other.columns))
    salts_per_key = salted.groupBy(*keys).agg(collect_set(_SALT).alias(_SALT))
    target_salts = (
        salted_other.select(*keys, _OTHER_SALT)
        .distinct()
        .join(salts_per_key, list(keys))
    )
    replicated = salted_other.join(target_salts, [*keys, _OTHER_SALT]).withColumn(
        _SALT, explode(_SALT)
    )
    return salted.join(replicated.drop(_OTHER_SALT), [*keys, _SALT], how).drop(_SALT)


def salted_lookup(
    skewed: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a cheaper `salted_join` for lookups with few rows per key. Reads only `skewed` twice."""
    salted = _with_salt(skewed, spread_by)
    replicated = salted.select(*keys, _SALT).distinct().join(lookup, list(keys))
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)


def lookup_join(
    skewed: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a computed lookup table by broadcast if its measured size allows, else by salting."""
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return skewed.join(broadcast(lookup), list(keys), how)
    return salted_lookup(skewed, lookup, keys, spread_by, how)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    aggregations: Mapping[str, tuple[Callable[[Column | str], Column], Column | str]],
) -> DataFrame:
    """Add group aggregates to each row, like a window but without shuffling a group to one task.

    `aggregations` maps each new column to (function, input). The function is reapplied to its
    partial results, which works for `sum`, `min` and `max`. Rows with a null key are dropped, and
    `rows` is evaluated twice.
    """
    salted = _with_salt(rows, spread_by)
    group_window = Window.partitionBy(*keys)
    partial_totals = salted.groupBy(*keys, _SALT).agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregations.items())
    )
    group_totals = partial_totals.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted.join(group_totals, [*keys, _SALT]).drop(_SALT)
