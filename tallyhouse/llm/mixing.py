"""Mixing sources to target weights, with built-in functions only.

Every document gets a random key from a hash. Each source is range-sorted by that key, its word counts
are summed along the order, and the order is cut where the source's budget is used up. A budget above the
source's size takes whole epochs first. Only keys and counts are sorted; the texts stay where they are.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.addresses import with_row_addresses
from tallyhouse.llm.prefix_sums import with_prefix_sums
from tallyhouse.llm.words import NOT_SPACE, SPACE
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Each ``source`` with a ``weight``: those of ``cycle`` in turn, by code point and with null last."""
    sources = documents.select("source").distinct()
    ranked = with_prefix_sums(sources, [], [asc_nulls_last("source")], {"rank": lit(1)})
    turn = (col("rank") % len(cycle)).cast("int")
    return ranked.select(
        "source", get(lit([float(weight) for weight in cycle]), turn).alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """How much the mix takes of each row: ``doc_id, source, size, source_size, target, taken``, all in words.

    The sources divide ``share`` times the corpus by their ``weights`` (``source, weight``). None gets more
    than ``max_epochs`` times its size; the excess goes to the others, again by weight. A source's taken
    words add up to exactly its target, rounded, so at most one of its documents is taken in part.

    Null is a source like any other, and a null text has size 0. A source without a positive weight gets
    nothing, and one listed twice gets the larger weight. Repeated rows and rows without an id are
    documents of their own. No rows give no rows. The result does not depend on the order of the input.
    Texts of any length are counted whole, and other columns are ignored.
    """
    plan = _build_plan(with_row_addresses(documents), weights, share, max_epochs, seed)
    return plan.select(
        "ticket.doc_id", "origin.source", "size", "source_size", "target", "taken"
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """The mix that ``plan_mix`` describes: each document once for every ``epoch`` that takes it, from 0.

    In a source's last epoch, the text at the cut ends after the last word of the budget. Documents
    without words are never taken. Other columns are passed on, but for one named ``epoch``.
    """
    addressed = with_row_addresses(documents)
    at_cut = expr("before <= rest AND rest < before + size")
    cuts = _build_plan(addressed, weights, share, max_epochs, seed).filter(at_cut)
    cuts = materialize(
        cuts.selectExpr(
            "origin", "epochs", "ticket AS cut", "rest - before AS last_words"
        )
    )

    rows = addressed.filter(col("row.text").rlike(NOT_SPACE)).select(
        "row", _source_key(), _random_sort_key(seed)
    )
    copies = expr("epochs + int(ticket < cut OR (ticket = cut AND last_words > 0))")
    taken = (
        lookup_join(rows, cuts, "origin")
        .withColumn("copies", copies)
        .filter("copies > 0")
    )
    repeated = taken.withColumn("epoch", expr("explode(sequence(0, int(copies) - 1))"))

    whole = col("row.text")
    text = when(
        expr("ticket = cut AND epoch = epochs"),
        _truncate_to_words(whole, col("last_words")),
    ).otherwise(whole)
    row = col("row").withField("text", text).withField("epoch", col("epoch"))
    return repeated.select(row.alias("row")).select("row.*")


def _source_key() -> Column:
    """The source inside a struct, where null equals null."""
    return struct("row.source").alias("origin")


def _random_sort_key(seed: int) -> Column:
    """A row's place in the random order. The address only separates rows with the same id and text."""
    key = xxhash64(lit(seed), "row.doc_id", "row.text")
    return struct(key.alias("key"), "row.doc_id", "position", "block").alias("ticket")


def _build_plan(
    addressed: DataFrame, weights: DataFrame, share: float, max_epochs: float, seed: int
) -> DataFrame:
    """Each row with the words ``before`` it, and its source's whole ``epochs`` and ``rest`` of the budget."""
    words = coalesce(regexp_count("row.text", lit(f"{NOT_SPACE}+")), lit(0)).cast(
        "bigint"
    )
    sizes = materialize(
        addressed.select(_source_key(), _random_sort_key(seed), words.alias("size"))
    )
    budget = least(F.round("target").cast("bigint"), floor("limit"))
    budgets = _compute_targets(sizes, weights, share, max_epochs).withColumn(
        "budget", budget
    )
    budgets = budgets.selectExpr(
        "origin",
        "source_size",
        "target",
        "budget DIV greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS rest",
    )
    ordered = with_prefix_sums(sizes, ["origin"], ["ticket"], {"before": col("size")})
    taken = expr("epochs * size + greatest(least(rest - before, size), 0)")
    return lookup_join(ordered, materialize(budgets), "origin").withColumn(
        "taken", taken
    )


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Each source with its ``source_size``, its ``limit`` and its ``target``.

    Sources reach their limits in the order of limit per weight. Suppose that all before one are full, and
    divide what is left by the remaining weight. This level rises as long as the supposition is true and
    falls afterwards, so its maximum is where repeated resharing would end.
    """
    weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.max("weight").alias("weight")
    )
    sources = (
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "origin", "left")
    )
    limit = when(col("weight") > 0, col("source_size") * float(max_epochs)).otherwise(
        0.0
    )
    sources = materialize(
        sources.withColumns({"limit": limit, "weight": greatest("weight", lit(0.0))})
    )
    corpus_size, all_weight = (
        total or 0
        for total in sources.agg(F.sum("source_size"), F.sum("weight")).first()
    )

    sums = {"filled": col("limit"), "spent": col("weight")}
    filling = with_prefix_sums(
        sources.filter("weight > 0"), [], [col("limit") / col("weight"), "origin"], sums
    )
    levels = try_divide(
        float(share) * corpus_size - col("filled"), all_weight - col("spent")
    )
    level = filling.agg(F.max(levels)).first()[0] or 0.0
    return sources.withColumn("target", least("limit", level * col("weight")))


def _truncate_to_words(text: Column, count: Column) -> Column:
    return array_join(
        F.slice(split(text, f"(?<={NOT_SPACE})(?={SPACE})"), 1, count.cast("int")), ""
    )
