"""Row numbers, running totals and run numbers over ordered groups of any size.

A window sorts each group in a single task, and an unpartitioned window does so for the whole table.
These operators range-partition rows into evenly sized blocks, so a large group spans many blocks.
Each block is windowed separately, then offset using a summary of at most two rows per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    spark_partition_id,
    struct,
)

from hirelake.sources.scratch import materialize

_BLOCK = "_block"
_ROWS_PER_SEGMENT = 256
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def _partition_into_blocks(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    tasks: int | None = None,
) -> tuple[DataFrame, int]:
    """Return the range-partitioned rows with their `_block` ID, and the number of blocks."""
    # Range bounds are sampled, so materialize the blocks to keep them consistent across reads.
    partitioned = df.repartitionByRange(*([tasks] if tasks else []), *by, *order_by)
    blocks = materialize(partitioned.withColumn(_BLOCK, spark_partition_id()))
    return blocks, max(blocks.rdd.getNumPartitions(), 1)


def _add_block_offsets(
    df: DataFrame, by: Sequence[str], offsets: DataFrame, *columns: str
) -> DataFrame:
    """Add the offset for each row's block and group to each of `columns`."""
    join_key = struct(_BLOCK, *by)
    offset_lookup = offsets.select(
        join_key.alias("_part"), struct(*columns).alias("_carried")
    )
    # Only a block's first and last groups can span other blocks, which bounds the broadcast size.
    joined = df.withColumn("_part", join_key).join(
        broadcast(offset_lookup), "_part", "left"
    )
    return joined.withColumns(
        {name: col(name) + coalesce(col("_carried")[name], lit(0)) for name in columns}
    ).drop("_part", "_carried")


def with_running_total(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
    tasks: int | None = None,
) -> DataFrame:
    """Add `running_total`, the sum of `amount` up to and including the row, and `group_total`."""
    blocks, num_blocks = _partition_into_blocks(df, by, order_by, tasks)
    block_window = Window.partitionBy(_BLOCK, *by)
    local_totals = blocks.repartitionById(num_blocks, _BLOCK).withColumns(
        {
            "running_total": F.sum(amount).over(
                block_window.orderBy(*order_by).rowsBetween(*_CUMULATIVE_FRAME)
            ),
            "group_total": F.sum(amount).over(block_window),
        }
    )
    if num_blocks == 1:
        return local_totals.drop(_BLOCK)

    block_total = col("_own")
    group_window = Window.partitionBy(*by)
    offsets = (
        blocks.groupBy(_BLOCK, *by)
        .agg(F.sum(amount).alias("_own"))
        .withColumns(
            {
                "running_total": F.sum(block_total).over(group_window.orderBy(_BLOCK))
                - block_total,
                "group_total": F.sum(block_total).over(group_window) - block_total,
                "_blocks": count("*").over(group_window),
            }
        )
        .filter(col("_blocks") > 1)
    )
    return _add_block_offsets(
        local_totals, by, offsets, "running_total", "group_total"
    ).drop(_BLOCK)


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Add `position`, the 1-based row number within each group in the given order."""
    numbered = with_running_total(df, by, order_by, lit(1), tasks)
    return numbered.select(*df.columns, col("running_total").alias("position"))


def with_lead_values(
    df: DataFrame,
    order_by: Sequence[str],
    column: str,
    n: int,
    tasks: int | None = None,
) -> DataFrame:
    """Add `following`, the values of `column` in the next `n` rows, null-padded past the last row.

    `tasks` sets the number of sort tasks. If omitted, Spark chooses it.
    """
    segment_size = max(_ROWS_PER_SEGMENT, n)
    # Rows near the start of a segment are also copied to the previous one, so `lead` can see them.
    segment_ids = sequence(
        expr(f"(position - {n}) DIV {segment_size}"),
        expr(f"position DIV {segment_size}"),
    )
    segment_window = Window.partitionBy("_stretch").orderBy("position")
    segmented = with_position(df, order_by, tasks=tasks).withColumn(
        "_stretch", explode(segment_ids)
    )
    return (
        (segmented.repartition(tasks, "_stretch") if tasks else segmented)
        .withColumn(
            "following",
            array(*(lead(column, k + 1).over(segment_window) for k in range(n))),
        )
        .filter(f"_stretch = position DIV {segment_size}")
        .select(*df.columns, "following")
    )


def with_run_number(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Add `run`, which starts at 1 in each group and increments when any of `compare_cols` changes.

    Comparisons are null-safe. The ordering must have no ties within a group.
    """
    blocks, num_blocks = _partition_into_blocks(df, by, order_by)
    value = struct(*compare_cols)
    block_window = Window.partitionBy(_BLOCK, *by).orderBy(*order_by)
    is_run_start = ~value.eqNullSafe(lag(value).over(block_window))
    local_runs = (
        blocks.repartitionById(num_blocks, _BLOCK)
        .withColumn("run", is_run_start.cast("int"))
        .withColumn(
            "run", F.sum("run").over(block_window.rowsBetween(*_CUMULATIVE_FRAME))
        )
    )
    if num_blocks == 1:
        return local_runs.drop(_BLOCK)

    group_window = Window.partitionBy(*by).orderBy(_BLOCK)
    continues_run = col("_first").eqNullSafe(lag("_last").over(group_window))
    offsets = (
        local_runs.groupBy(_BLOCK, *by)
        .agg(
            min_by(value, "run").alias("_first"),
            max_by(value, "run").alias("_last"),
            F.max("run").alias("_runs"),
        )
        .withColumn("_opened", col("_runs") - continues_run.cast("int"))
        .withColumn("run", F.sum("_opened").over(group_window) - col("_runs"))
        .filter(col("run") != 0)
    )
    return _add_block_offsets(local_runs, by, offsets, "run").drop(_BLOCK)


def with_adjacent_run(
    runs: DataFrame, by: Sequence[str], offset: int, **columns: str
) -> DataFrame:
    """Given one row per run, copy `columns` (new name = source) from run number `run + offset`."""
    runs = materialize(runs)
    adjacent = runs.select(
        *by,
        (col("run") - offset).alias("run"),
        *(col(source).alias(name) for name, source in columns.items()),
    )
    return runs.join(adjacent, [*by, "run"], "left")
