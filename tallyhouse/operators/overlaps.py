"""Exact co-occurrence and set similarity joins over distinct (``member``, ``group``) rows.

A naive self-join would enumerate all pairs in every group, so one large group would dominate the job.
Both joins use per-member and per-group counts to prune only the pairs that cannot qualify.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, struct, when

from tallyhouse.operators.joins import lookup_join, salted_join
from tallyhouse.session import materialize


def find_cooccurring_pairs(memberships: DataFrame) -> DataFrame:
    """Find all pairs ``member_a`` < ``member_b`` that share two or more groups.

    ``memberships`` must also have a ``period``. The result has ``shared_groups``, and ``first_period`` and
    ``last_period`` over both members' rows for those groups.

    Uses prefix filtering: the smaller of two shared groups cannot be either member's largest. Each member's
    largest group is therefore excluded from candidate generation, so a single huge group adds no pairs. The
    remaining groups yield each pair once per group. This can miss only the smaller of the two members'
    largest groups, which is checked with a separate lookup.
    """
    rows = materialize(_with_sizes(memberships).filter("groups > 1 AND members > 1"))
    largest_groups = rows.groupBy("member").agg(
        expr("max(struct(members, group, period)) AS largest")
    )
    prefixes = materialize(
        lookup_join(rows, largest_groups, "member").filter("group != largest.group")
    )
    prefix_rows = prefixes.select("group", "member", "period")
    pairs = (
        salted_join(
            prefix_rows,
            prefix_rows.toDF("group", "other", "other_period"),
            ["group"],
            "member",
        )
        .filter("member < other")
        .groupBy("member", "other")
        .agg(
            count("*").alias("shared"),
            F.min(least("period", "other_period")).alias("first"),
            F.max(greatest("period", "other_period")).alias("last"),
        )
    )
    pairs = lookup_join(
        lookup_join(pairs, largest_groups, "member"),
        largest_groups.toDF("other", "other_largest"),
        "other",
    )
    pairs_to_check = pairs.selectExpr(
        "member AS member_a",
        "other AS member_b",
        "shared",
        "first",
        "last",
        "IF(largest < other_largest, other, member) AS member",
        "least(largest, other_largest).group AS group",
        "least(largest, other_largest).period AS own_period",
    )
    checked_pairs = pairs_to_check.join(
        rows.selectExpr("member", "group", "period", "true AS met"),
        ["member", "group"],
        "left",
    )
    return checked_pairs.selectExpr(
        "member_a",
        "member_b",
        "IF(met, shared + 1, shared) AS shared_groups",
        "IF(met, least(first, period, own_period), first) AS first_period",
        "IF(met, greatest(last, period, own_period), last) AS last_period",
    ).filter("shared_groups > 1")


def find_similar_groups(
    memberships: DataFrame, threshold: Fraction, min_members: int
) -> DataFrame:
    """Find all pairs ``group_a`` < ``group_b`` with a Jaccard similarity of at least ``threshold``.

    The result has the exact ``shared_members`` and ``jaccard``. Uses prefix filtering, as in Xiao
    et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008): with each group's members
    sorted by ascending frequency, similar groups must have overlapping prefixes. A member of nearly
    every group therefore generates no candidates, but still counts towards each candidate's overlap.
    """
    rows = materialize(_with_sizes(memberships).filter(col("members") >= min_members))
    # Minimum fraction of its members that a group must share as the larger or the smaller side of a pair.
    large_overlap = threshold
    small_overlap = 2 * threshold / (1 + threshold)
    with_bounds = lookup_join(
        rows.filter("groups > 1"),
        _compute_prefix_bounds(rows, {"large": large_overlap, "small": small_overlap}),
        "group",
    )

    def select_prefixes(side: str) -> DataFrame:
        return with_bounds.filter(f"groups <= {side}.rarity").selectExpr(
            "member", f"group AS {side}_group", f"members AS {side}_size", side
        )

    def meets_threshold(intersection_size: Column) -> Column:
        union_size = col("small_size") + col("large_size") - intersection_size
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    pair_cols = ["small_group", "large_group", "small_size", "large_size"]
    # The count is exact up to the lower of the two prefix bounds; that group's suffix size bounds any further overlap.
    suffix_size = expr("IF(small.rarity <= large.rarity, small.rest, large.rest)")
    candidates = (
        salted_join(
            select_prefixes("small"),
            select_prefixes("large"),
            ["member"],
            "small_group",
        )
        .filter(
            "small_size < large_size OR (small_size = large_size AND small_group < large_group)"
        )
        .filter(meets_threshold(col("small_size")))
        .groupBy(*pair_cols)
        .agg((count("*") + F.max(suffix_size)).alias("at_most"))
        .filter(meets_threshold(col("at_most")))
    )
    return (
        lookup_join(
            rows.selectExpr("group AS small_group", "member"), candidates, "small_group"
        )
        .join(
            rows.selectExpr("group AS large_group", "member"),
            ["large_group", "member"],
            "left_semi",
        )
        .groupBy(*pair_cols)
        .agg(count("*").alias("shared_members"))
        .filter(meets_threshold(col("shared_members")))
        .selectExpr(
            "least(small_group, large_group) AS group_a",
            "greatest(small_group, large_group) AS group_b",
            "shared_members",
            "shared_members / (small_size + large_size - shared_members) AS jaccard",
        )
    )


def _compute_prefix_bounds(
    rows: DataFrame, min_overlaps: dict[str, Fraction]
) -> DataFrame:
    """Compute the prefix's frequency cutoff (``rarity``) and the suffix size (``rest``) per group and side.

    The suffix must be smaller than the required overlap. It is shortened by a further tenth of the group,
    so that most false positives are pruned by their count alone. Members are ranked using a frequency
    histogram to avoid sorting large groups.
    """
    histogram = rows.groupBy("group", "members", col("groups").alias("rarity")).count()
    running_count = F.sum("count").over(Window.partitionBy("group").orderBy("rarity"))
    ranked = histogram.withColumn("rest", col("members") - running_count)
    padded_suffix_size = expr("rest + members div 10")
    bounds = [
        F.min(
            when(
                (col("rest") == 0)
                | (
                    padded_suffix_size * ratio.denominator
                    < col("members") * ratio.numerator
                ),
                struct("rarity", "rest"),
            )
        ).alias(side)
        for side, ratio in min_overlaps.items()
    ]
    return ranked.groupBy("group").agg(*bounds)


def _with_sizes(memberships: DataFrame) -> DataFrame:
    """Add the member's number of ``groups`` and the group's number of ``members``."""
    groups_per_member = memberships.groupBy("member").agg(count("*").alias("groups"))
    members_per_group = memberships.groupBy("group").agg(count("*").alias("members"))
    return lookup_join(
        lookup_join(memberships, groups_per_member, "member"),
        members_per_group,
        "group",
    )
