"""Ridge regression on any number of binary features.

Each observation has `levels`, the names of the features equal to 1, and the target `y`.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    when,
)

from hirelake.operators.itemsets import cooccurrence_matrix
from hirelake.operators.skew import salt, with_group_totals
from hirelake.sources.scratch import materialize, create_small_df

# Convergence tolerance, relative to the initial residual norm.
TOLERANCE = 1e-10
CELLS_PER_SALT = 200

EFFECTS = "level string, count bigint, effect double"


def fit_known_levels(
    observations: DataFrame, levels: Sequence[str], penalties: Sequence[float]
) -> DataFrame:
    """Return the exact `effect` and the `count` of each observed level in a short, known list.

    Spark aggregates the normal equations, whose size depends only on the number of levels.
    """
    observations = materialize(observations.select("levels", "y"))
    gram = cooccurrence_matrix(observations, "levels", levels)
    target_sums = dict(
        _explode_levels(observations).groupBy("level").sum("y").collect()
    )
    observed_idx = np.flatnonzero(gram.diagonal())
    regularized_gram = (gram + np.diag(penalties))[np.ix_(observed_idx, observed_idx)]
    names = [levels[index] for index in observed_idx]
    effects = np.linalg.solve(regularized_gram, [target_sums[name] for name in names])
    return create_small_df(
        observations.sparkSession,
        EFFECTS,
        [names, gram[observed_idx, observed_idx], effects],
    )


def fit_open_levels(observations: DataFrame, penalty: float) -> DataFrame:
    """Return the `effect` and `count` of each level found in the data. No intercept is fitted.

    Conjugate gradients solve (X'X + penalty I) effect = X'y to higher precision than MLlib's line
    search. The matrix and vectors are all DataFrames. The matrix is partitioned once, with the
    cells of frequent levels salted, so each iteration shuffles only the vector.
    """
    gram = materialize(
        _explode_levels(observations)
        .withColumn("other", explode("levels"))
        .groupBy("level", "other")
        .agg(count("*").alias("together"), F.sum("y").alias("total"))
    )
    with_cell_counts = with_group_totals(
        gram, ["other"], ["level"], {"cells": (F.sum, lit(1))}
    )
    cell_salt = salt(gram, ["level"]) % ceil(col("cells") / CELLS_PER_SALT)
    gram = materialize(with_cell_counts.withColumn("salt", cell_salt).drop("cells"))
    on_diagonal = col("level") == col("other")
    levels = gram.groupBy(col("other").alias("level")).agg(
        F.sum(when(on_diagonal, col("together"))).alias("count"),
        F.sum(when(on_diagonal, col("total"))).alias("residual"),
        collect_set("salt").alias("salts"),
    )
    tasks = max(gram.rdd.getNumPartitions(), 1)
    matrix = gram.drop("total").repartition(tasks, "other", "salt").persist()
    try:
        return _conjugate_gradients(matrix, levels, penalty, tasks)
    finally:
        matrix.unpersist()


def _explode_levels(observations: DataFrame) -> DataFrame:
    return observations.withColumn("level", explode("levels"))


def _conjugate_gradients(
    matrix: DataFrame, levels: DataFrame, penalty: float, tasks: int
) -> DataFrame:
    """Solve with the Chronopoulos-Gear (1989) variant: one pass and two sums per iteration."""
    scaled_residual = f"residual / (count + {penalty}D)"
    state = levels.selectExpr(
        "*", "0D AS effect", "0D AS direction", "0D AS direction_image"
    )
    initial_norm = None
    norm = math.inf
    step_size = 1.0
    while True:
        vector = state.selectExpr(
            "level AS other", "explode(salts) AS salt", f"{scaled_residual} AS value"
        )
        vector = vector.repartition(tasks, "other", "salt").hint("shuffle_hash")
        products = (
            matrix.join(vector, ["other", "salt"])
            .groupBy("level")
            .agg(expr("sum(together * value) AS image"))
        )
        state = state.join(products.hint("shuffle_hash"), "level")
        state = materialize(
            state.withColumn("image", expr(f"image + {penalty}D * {scaled_residual}"))
        )
        dot_products = state.selectExpr(
            f"sum(residual * {scaled_residual})", f"sum(image * {scaled_residual})"
        )
        new_norm, curvature = dot_products.first()
        initial_norm = initial_norm or new_norm
        if not new_norm or new_norm <= initial_norm * TOLERANCE**2:
            return state.select("level", "count", "effect")

        beta, norm = new_norm / norm, new_norm
        step_size = norm / (curvature - beta * norm / step_size)
        direction = expr(scaled_residual) + col("direction") * beta
        direction_image = col("image") + col("direction_image") * beta
        state = state.withColumns(
            {
                "effect": col("effect") + direction * step_size,
                "residual": col("residual") - direction_image * step_size,
                "direction": direction,
                "direction_image": direction_image,
            }
        ).drop("image")
