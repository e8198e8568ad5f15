"""Graph algorithms over *memberships*: distinct, non-null (``member``, ``group``) rows forming a bipartite graph.

Members are adjacent if they share a group. Member pairs are never enumerated, because their number is
quadratic in the group size. Instead, values propagate from members to groups and back through skew-tolerant
aggregations and joins. The distance and score algorithms build a sparse matrix of the memberships once, then
shuffle only one value per member or group. Every iteration is materialized to the shared staging directory.
"""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, monotonically_increasing_id

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sparse import (
    ENTRIES_PER_TASK,
    SparseMatrix,
    laid_out,
    build_strip_count_agg,
)
from tallyhouse.session import IterationState, materialize, new_staging_path

log = logging.getLogger(__name__)

_NODE = ["node", "node_strips"]
_HUB = ["hub", "hub_strips"]
_MAX_POLYNOMIAL_DEGREE = 12
_STEPS_PER_STAGE = 3
# Walks that carry less than this fraction of a score are negligible, even for a member of a trillion groups.
_EPSILON = 1e-14


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each connected ``member`` with its ``component``, identified by the component's minimum member.

    The minimum member itself is omitted from the output. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so a chain of n members
    converges in about log n iterations rather than n.
    """
    min_members = memberships.groupBy("group").agg(F.min("member").alias("low"))
    edges = (
        lookup_join(memberships, min_members, "group")
        .selectExpr("member AS high", "low")
        .filter("high != low")
    )
    state = IterationState(memberships.sparkSession)
    edges = state.advance(edges.distinct())
    while not _is_forest_of_stars(edges):
        edges = state.advance(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS member", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return (
        lookup_join(edges, min_neighbours, "low", "left")
        .selectExpr("high", "coalesce(least, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (
        lookup_join(edges, min_neighbours, "high")
        .selectExpr("IF(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "inline(array(struct(high AS node, 1 AS parents), struct(low AS node, 0 AS parents)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("sum(parents) > 0 AND count(*) > 1 AS inner"))
        .filter("inner")
        .count()
        == 0
    )


def hop_distances(
    memberships: DataFrame, sources: DataFrame, entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """Compute each reachable ``member``'s ``distance`` from ``sources`` using breadth-first search.

    An edge can only lead to the previous, current or next level, so the search never has to scan
    the full visited set. A source that belongs to no group reaches only itself.
    """
    sources = sources.select(
        col("member").cast(memberships.schema["member"].dataType)
    ).distinct()
    with _build_graph(memberships, entries_per_task) as (members, matrix):
        levels = _levels(
            matrix, members.join(sources, "member", "left_semi").select(_NODE)
        )
    reached = members.join(levels.filter("distance > 0"), "node").select(
        "member", "distance"
    )
    return reached.union(sources.withColumn("distance", lit(0)))


def _levels(matrix: SparseMatrix, sources: DataFrame) -> DataFrame:
    """Return each reachable node with its ``distance``.

    Each BFS level is written as a partition of the same directory, so one scan reads them all.
    """
    spark = sources.sparkSession
    staging_path = new_staging_path(sources.sparkSession)

    def materialize_level(level: DataFrame, distance: int) -> DataFrame:
        level.write.parquet(f"{staging_path}/distance={distance}")
        return spark.read.schema(sources.schema).parquet(
            f"{staging_path}/distance={distance}"
        )

    distance = 0
    previous = frontier = materialize_level(sources, distance)
    while not frontier.isEmpty():
        distance += 1
        reached = (
            matrix.meet(matrix.meet(frontier, "node").select(_HUB).distinct(), "hub")
            .select(_NODE)
            .distinct()
        )
        previous, frontier = frontier, materialize_level(
            reached.join(previous.union(frontier), _NODE, "left_anti"), distance
        )
    return spark.read.schema(sources.schema).parquet(staging_path)


def influence_scores(
    memberships: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    entries_per_task: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """Compute each ``member``'s number of ``groups`` and its PageRank ``score``, within a relative tolerance.

    Each member distributes its score evenly among its groups, and each group distributes its total evenly
    among its members. With P as this transition matrix, the scores solve x = (1 - damping) + damping * P x.

    The eigenvalues of P lie in [0, 1], so a polynomial in P that approximates 1 / (1 - damping * t) on that
    interval solves the system in about a quarter of the steps of power iteration. It is applied to the
    residual until that is small for every member, which bounds every member's relative error.
    """
    with _build_graph(memberships, entries_per_task) as (members, matrix):
        base_scores = members.select(*_NODE, lit(1 - damping).alias("value"))
        return members.join(
            _solve_with_refinement(matrix, base_scores, damping, tolerance), _NODE
        ).drop(*_NODE)


def _solve_with_refinement(
    matrix: SparseMatrix, base_scores: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve for each node's ``score`` by iterative refinement and return the materialized result."""
    # Split the tolerance evenly between a constant residual and one proportional to the score.
    max_walk_length = math.log(_EPSILON, damping)
    residual_limit = tolerance / 2 * (1 - damping + F.abs("score") / max_walk_length)
    reduction_per_step = (1 + math.sqrt(1 - damping)) / (1 - math.sqrt(1 - damping))

    solution = materialize(
        _approximate_solution(matrix, base_scores, damping, _MAX_POLYNOMIAL_DEGREE)
    )
    while True:
        scores = solution.withColumnRenamed("value", "score")
        residual = _sum_vectors(
            base_scores,
            _scale_vector(_propagate(matrix, solution), damping),
            _scale_vector(solution, -1.0),
        )
        residual_ratio = (
            residual.join(scores, _NODE)
            .agg(F.max(F.abs("value") / residual_limit))
            .first()[0]
            or 0.0
        )
        log.info(
            "influence: the worst residual is %.2g times what is allowed",
            residual_ratio,
        )
        if residual_ratio <= 1:
            return scores
        degree = min(
            _MAX_POLYNOMIAL_DEGREE,
            math.ceil(math.log(residual_ratio, reduction_per_step)) + 2,
        )
        solution = materialize(
            _sum_vectors(
                solution,
                _approximate_solution(matrix, materialize(residual), damping, degree),
            )
        )


@contextmanager
def _build_graph(
    memberships: DataFrame, entries_per_task: int
) -> Iterator[tuple[DataFrame, SparseMatrix]]:
    """Yield the members with their ``node`` IDs, and a sparse matrix linking them to the groups' ``hub`` IDs.

    The IDs are numeric because numeric keys join faster than strings.
    """

    def count_and_assign_ids(key: str, count_col: str, id_col: str) -> DataFrame:
        counts = memberships.groupBy(key).agg(
            count("*").alias(count_col), build_strip_count_agg(id_col, entries_per_task)
        )
        return materialize(counts.withColumn(id_col, monotonically_increasing_id()))

    members = count_and_assign_ids("member", "groups", "node")
    groups = count_and_assign_ids("group", "members", "hub")
    edges = lookup_join(lookup_join(memberships, members, "member"), groups, "group")
    edges = materialize(edges.select(*_NODE, *_HUB, "groups", "members"))
    with laid_out(edges, "node", "hub", entries_per_task) as matrix:
        yield members, matrix


def _approximate_solution(
    matrix: SparseMatrix, rhs: DataFrame, damping: float, degree: int
) -> DataFrame:
    """Approximately solve x = rhs + damping * P x, using Horner's rule on a Chebyshev interpolant."""
    points = (np.polynomial.chebyshev.chebpts2(degree + 1) + 1) / 2
    interpolant = np.polynomial.Chebyshev.fit(
        points, 1 / (1 - damping * points), degree
    )
    leading, *coefficients = (
        interpolant.convert(kind=np.polynomial.Polynomial).coef[::-1].tolist()
    )
    solution = _scale_vector(rhs, leading)
    for step, coefficient in enumerate(coefficients):
        if step and step % _STEPS_PER_STAGE == 0:
            solution = materialize(solution)
        solution = _sum_vectors(
            _propagate(matrix, solution), _scale_vector(rhs, coefficient)
        )
    return solution


def _propagate(matrix: SparseMatrix, vector: DataFrame) -> DataFrame:
    """Return the terms of P * vector, without summing them per node."""
    hub_contributions = (
        matrix.meet(vector, "node")
        .groupBy(_HUB)
        .agg(expr("sum(value / groups / members) AS value"))
    )
    return matrix.meet(hub_contributions, "hub").select(*_NODE, "value")


def _scale_vector(vector: DataFrame, factor: float) -> DataFrame:
    return vector.select(*_NODE, (col("value") * factor).alias("value"))


def _sum_vectors(*vectors: DataFrame) -> DataFrame:
    return (
        reduce(DataFrame.union, vectors)
        .groupBy(_NODE)
        .agg(F.sum("value").alias("value"))
    )
