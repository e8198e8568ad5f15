"""Sparse ridge regression for models whose number of coefficients grows with the data."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.tiles import (
    ENTRIES_PER_TILE,
    TiledMatrix,
    compute_block_count,
    get_block_index_columns,
    tiled,
    add_block_indices,
)
from tallyhouse.session import IterationState, materialize

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 2000
_TOLERANCE = 0.005
_SUMS = {
    "norm": "coalesce(sqrt(sum(residual * residual)), 0)",
    "intercept": "sum(IF(term.term IS NULL, coefficient, 0))",
    "energy": "sum(residual * residual / diagonal)",
    "curvature": "sum(image * residual / diagonal)",
}


def fit_sparse_ridge(
    entries: DataFrame, penalty: float, entries_per_task: int = ENTRIES_PER_TILE
) -> DataFrame:
    """Fit a ridge regression with one coefficient per distinct ``term``, for any number of terms.

    ``entries`` has one row per ``example`` and ``term``, with the term's ``value`` and the example's
    ``label``. The fit minimizes the squared errors plus ``penalty`` times the squared coefficients.
    Returns each ``term`` with its ``coefficient`` and the shared ``intercept``, which is not penalized.

    The normal equations are solved by conjugate gradient until their residual is small, which bounds
    the error of every coefficient. Each iteration shuffles only packed vectors, never the matrix.
    """
    entries = entries.filter("example IS NOT NULL")
    # Add the intercept as a constant term of every example. Its key is struct(null), which unlike null matches in joins.
    intercept_entries = (
        entries.select("example", "label").distinct().withColumn("value", lit(1.0))
    )
    design_matrix = materialize(
        entries.unionByName(intercept_entries, allowMissingColumns=True).withColumn(
            "term", struct("term")
        )
    )
    blocks = compute_block_count(design_matrix, entries_per_task)
    examples = materialize(
        add_block_indices(design_matrix.select("example").distinct(), "example", blocks)
    )
    terms = design_matrix.groupBy("term").agg(
        expr(f"IF(term.term IS NULL, 0, double({penalty})) AS penalty"),
        expr("sum(value * value) AS squares"),
        expr("sum(value * label) AS residual"),
    )
    terms = terms.withColumn("diagonal", col("squares") + col("penalty")).drop(
        "squares"
    )
    terms = materialize(add_block_indices(terms, "term", blocks))
    indexed = lookup_join(
        lookup_join(
            design_matrix,
            terms.select("term", *get_block_index_columns("term")),
            "term",
        ),
        examples,
        "example",
    )
    indexed = materialize(
        indexed.select(
            *get_block_index_columns("term"),
            *get_block_index_columns("example"),
            "value",
        )
    )
    with tiled(indexed, "term", "example", blocks) as matrix:
        solution, intercept = _solve_conjugate_gradient(
            matrix, terms, _TOLERANCE * min(penalty, examples.count())
        )
    coefficients = solution.filter("term.term IS NOT NULL").select(
        "term.term", "coefficient"
    )
    return coefficients.withColumn("intercept", lit(intercept).cast("double"))


def _with_image(matrix: TiledMatrix, state: DataFrame) -> DataFrame:
    """Set ``image`` to ``(X^T X + diag(penalty)) z``, where ``z`` is the preconditioned residual."""
    product = matrix.times(
        state.selectExpr(
            *get_block_index_columns("term"), "residual / diagonal AS value"
        ),
        "term",
    )
    with_gram_product = state.join(
        matrix.times(product, "example").withColumnRenamed("value", "pull"),
        get_block_index_columns("term"),
    )
    return with_gram_product.withColumn(
        "image", expr("pull + penalty * residual / diagonal")
    ).drop("pull")


def _solve_conjugate_gradient(
    matrix: TiledMatrix, terms: DataFrame, max_residual: float
) -> tuple[DataFrame, float | None]:
    """Run conjugate gradient with each vector as a column of one DataFrame. Return the solution and the intercept.

    Uses the Chronopoulos and Gear (1989) variant, which needs one pass and one aggregation per
    iteration. Jacobi (diagonal) preconditioning keeps very frequent terms from slowing convergence.
    """
    state = terms.withColumns(
        dict.fromkeys(["coefficient", "direction", "direction_image"], lit(0.0))
    )
    iteration_state = IterationState(terms.sparkSession)
    step = previous_energy = 0.0
    for iteration in range(_MAX_ITERATIONS):
        state = iteration_state.advance(_with_image(matrix, state))
        residual_norm, intercept, energy, curvature = state.selectExpr(
            *_SUMS.values()
        ).first()
        log.info("ridge: residual %.3g after %d iterations", residual_norm, iteration)
        if residual_norm <= max_residual:
            return state, intercept
        momentum = energy / previous_energy if iteration else 0.0
        step = energy / (curvature - (momentum * energy / step if iteration else 0.0))
        previous_energy = energy
        state = _apply_step(state, momentum, step)
    raise ArithmeticError(
        f"the ridge regression did not converge in {_MAX_ITERATIONS} iterations"
    )


def _apply_step(state: DataFrame, momentum: float, step: float) -> DataFrame:
    direction = col("residual") / col("diagonal") + momentum * col("direction")
    direction_image = col("image") + momentum * col("direction_image")
    return state.withColumns(
        {
            "coefficient": col("coefficient") + step * direction,
            "residual": col("residual") - step * direction_image,
            "direction": direction,
            "direction_image": direction_image,
        }
    )
