"""Exact Jaccard similarity join on word shingles, using prefix filtering with multiple global orderings.

Under any ordering of the shingles, the prefixes of two similar sets overlap. A pair is verified only if
its prefixes overlap under each of several orderings, as in Rong et al., "Efficient and
Scalable Processing of String Similarity Join" (2013).

Candidate pairs are never materialized. Identical sets are deduplicated into one *node*. Among the nodes that
share a prefix shingle under the first ordering, the most typical is the *hub*, and nodes with the same hub
form a candidate *bucket*, so every edge lies within a bucket. Buckets are split into *strips* (chunks of
bounded size), and each task filters and verifies one *tile* (a pair of strips).

When computing groups, each node is first compared only with its hub. Nodes that match the hub are already
connected and need no pairwise comparison, so the cost of a large near-duplicate cluster is roughly linear.
Only the unmatched nodes are compared with the rest of the bucket.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.addresses import (
    ADDRESS_COLUMNS,
    join_by_address,
    with_row_addresses,
    drop_rows_by_address,
)
from tallyhouse.llm.shingles import SimilarityConfig, build_ordered_sets
from tallyhouse.llm.words import lengths_to_offsets, sums_by_list
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize

SHINGLES_PER_STRIP = 1 << 17
# Every set counts as at least this many shingles, which bounds the number of pairs per task.
_MIN_NODE_WEIGHT = 256
_EDGE_SCHEMA = pa.schema(
    {
        "hub": pa.int64(),
        "left": pa.int64(),
        "right": pa.int64(),
        "jaccard": pa.float64(),
    }
)


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    strip_shingles: int = SHINGLES_PER_STRIP,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (true for one row per group).

    ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.
    ``strip_shingles`` bounds per-task memory and does not affect the result.

    Texts are never truncated, and a text shorter than the shingle length becomes a single shingle. Null
    texts and texts without words match nothing. The similarity threshold is inclusive. Duplicate rows and
    rows with a null id count as separate documents. Other columns are ignored, and empty input returns
    no rows.
    """
    groups = _assign_groups(with_row_addresses(documents), similarity, strip_shingles)
    return groups.select(
        "doc_id", col("size").alias("n_shingles"), "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    strip_shingles: int = SHINGLES_PER_STRIP,
) -> DataFrame:
    """Keep one row with the smallest id per group from ``find_near_duplicate_groups``, preserving all columns."""
    addressed = with_row_addresses(documents)
    return drop_rows_by_address(
        addressed,
        _assign_groups(addressed, similarity, strip_shingles).where("NOT kept"),
    )


def find_similar_pairs(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    strip_shingles: int = SHINGLES_PER_STRIP,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    Documents with identical sets form an equivalence class, identified by its smallest id. The first DataFrame has
    ``left_id``, ``right_id`` and ``jaccard`` for each pair of similar classes, the second ``doc_id`` and ``class_id``.
    A cluster of n near-duplicates has up to n^2/2 pairs, so prefer ``find_near_duplicate_groups`` where possible.
    """
    sets = build_ordered_sets(with_row_addresses(documents), similarity)
    nodes = _build_nodes(sets)
    candidates = _build_candidate_buckets(sets, nodes).withColumns(
        {"probe": lit(True), "known": col("node")}
    )
    edges = _compare_candidates(
        candidates, sets, nodes, similarity, strip_shingles, spanning=False
    )
    edges = edges.selectExpr(
        "least(left, right) AS left", "greatest(left, right) AS right", "jaccard"
    ).distinct()
    for side in ("left", "right"):
        edges = lookup_join(
            edges,
            nodes.selectExpr(f"node AS {side}", f"first.doc_id AS {side}_id"),
            side,
        )
    pairs = edges.selectExpr(
        "least(left_id, right_id) AS left_id",
        "greatest(left_id, right_id) AS right_id",
        "jaccard",
    )
    return pairs, _with_representative(sets, nodes).selectExpr(
        "doc_id", "first.doc_id AS class_id"
    )


def _assign_groups(
    addressed: DataFrame, similarity: SimilarityConfig, strip_shingles: int
) -> DataFrame:
    sets = build_ordered_sets(addressed, similarity)
    nodes = _build_nodes(sets)
    candidates = _build_candidate_buckets(sets, nodes)

    def find_spanning_edges(members: DataFrame) -> DataFrame:
        return materialize(
            _compare_candidates(
                members, sets, nodes, similarity, strip_shingles, spanning=True
            )
        )

    hub_edges = find_spanning_edges(
        candidates.selectExpr("*", "node = hub AS probe", "node AS known")
    )
    hub_matches = hub_edges.selectExpr("hub", "right AS node", "true AS inner")
    non_hubs = candidates.where("node != hub").join(
        hub_matches, ["hub", "node"], "left"
    )
    non_hubs = non_hubs.selectExpr(
        "hub",
        "node",
        "weight",
        "inner IS NULL AS probe",
        "IF(inner, hub, node) AS known",
    )
    edges = hub_edges.union(find_spanning_edges(materialize(non_hubs)))

    components = connected_components(
        edges.selectExpr("explode(array(left, right)) AS member", "left AS group")
    )
    labelled = nodes.join(components, col("node") == col("member"), "left")
    labelled = labelled.selectExpr(
        "digest", "first", "coalesce(component, node) AS component"
    )
    representatives = labelled.groupBy("component").agg(F.min("first").alias("first"))
    grouped = _with_representative(
        sets, lookup_join(labelled.drop("first"), representatives, "component")
    )
    return grouped.withColumns(
        {"component_id": col("first.doc_id"), "kept": col("first") == col("own")}
    )


def _with_sort_key(sets: DataFrame) -> DataFrame:
    """Add ``own``, a unique sort key that orders rows by id with nulls last."""
    return sets.withColumn(
        "own",
        struct(
            isnull("doc_id").alias("nameless"), "doc_id", "digest", *ADDRESS_COLUMNS
        ),
    )


def _build_nodes(sets: DataFrame) -> DataFrame:
    """Deduplicate candidate sets, giving each a ``node`` id, a representative (``first``) and its address in ``sets``."""
    addressed = with_row_addresses(sets).select(
        "row.*", struct(*ADDRESS_COLUMNS).alias("stored_at")
    )
    by_digest = _with_sort_key(addressed.where("digest IS NOT NULL")).groupBy("digest")
    nodes = by_digest.agg(
        F.min("own").alias("first"),
        expr("min(stored_at) FILTER (WHERE prefix > 0) AS stored_at"),
    )
    return materialize(
        nodes.select(
            "digest",
            "first",
            "stored_at.*",
            monotonically_increasing_id().alias("node"),
        )
    )


def _with_representative(sets: DataFrame, representatives: DataFrame) -> DataFrame:
    """Join each row to its representative (``first``) by digest. Rows with a null digest represent themselves."""
    rows = _with_sort_key(sets).select(
        *ADDRESS_COLUMNS, "doc_id", "size", "digest", "own"
    )
    joined = lookup_join(
        rows.where("digest IS NOT NULL"),
        representatives.select("digest", "first"),
        "digest",
    )
    return joined.unionByName(
        rows.where("digest IS NULL").withColumn("first", col("own"))
    )


def _build_candidate_buckets(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each ``node``, with its ``weight``, to the ``hub`` of every prefix shingle it shares with another node."""
    weight = f"greatest(row.size, {_MIN_NODE_WEIGHT}) AS weight"
    prefix = "slice(row.shingles, 1, row.prefix) AS prefix"
    prefixes = (
        with_row_addresses(sets)
        .where("row.prefix > 0")
        .selectExpr(*ADDRESS_COLUMNS, "row.typicality", weight, prefix)
    )
    postings = join_by_address(
        prefixes, nodes.select(*ADDRESS_COLUMNS, "node")
    ).withColumn("shingle", explode("prefix"))
    hubs = postings.groupBy("shingle").agg(
        max_by("node", "typicality").alias("hub"), count("*").alias("nodes")
    )
    shared_postings = lookup_join(postings, hubs.where("nodes > 1"), "shingle")
    return materialize(shared_postings.select("hub", "node", "weight").distinct())


def _compare_candidates(
    candidates: DataFrame,
    sets: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    strip_shingles: int,
    spanning: bool,
) -> DataFrame:
    """Return the similarity edges between each ``probe`` candidate and the other candidates in its bucket.

    Candidates with the same ``known`` label are already connected and are not compared. Probes fill the first
    strips, and non-probes start in the last probe strip, so that a small bucket needs only one strip.
    """
    # Cap the weight at one strip, otherwise an oversized set would be replicated to many empty strips.
    candidates = candidates.withColumn("weight", least("weight", lit(strip_shingles)))
    strip_counts = candidates.groupBy("hub").agg(
        expr(f"ceil(sum(IF(probe, weight, 0)) / {strip_shingles}) AS probing"),
        expr(
            f"greatest(ceil(sum(IF(probe, 0, weight)) / {strip_shingles}), 1) AS resting"
        ),
    )
    strip = expr(
        "IF(probe, pmod(xxhash64(node), probing), probing - 1 + pmod(xxhash64(node), resting))"
    )
    last_partner = expr("probing - 1 + IF(probe, resting - 1, 0) AS last_partner")
    assignment = struct("hub", "probe", "known", strip.alias("strip"), last_partner)
    active_candidates = lookup_join(
        candidates, strip_counts.where("probing > 0"), "hub"
    )
    # The collected list is bounded: a node has at most one assignment per prefix shingle.
    assignments = active_candidates.groupBy("node").agg(
        collect_list(assignment).alias("roles")
    )
    shingle_data = (
        with_row_addresses(sets)
        .where("row.prefix > 0")
        .select(*ADDRESS_COLUMNS, "row.size", "row.shingles", "row.marks")
    )
    tiles = (
        join_by_address(
            shingle_data,
            assignments.join(nodes.select("node", *ADDRESS_COLUMNS), "node"),
        )
        .selectExpr("node", "size", "shingles", "marks", "inline(roles)")
        .withColumn("partner", expr("explode(sequence(0, last_partner))"))
        .withColumns(
            {"low": least("strip", "partner"), "high": greatest("strip", "partner")}
        )
        .groupBy("hub", "low", "high")
    )
    find_edges = partial(
        _find_edges_in_tile,
        ratio=similarity.ratio,
        orders=similarity.orders,
        spanning=spanning,
    )
    return tiles.applyInArrow(
        lambda tile: find_edges(tile), from_arrow_schema(_EDGE_SCHEMA)
    )


def _find_edges_in_tile(
    tile: pa.Table, ratio: Fraction, orders: int, spanning: bool
) -> pa.Table:
    """Find edges from probes in strip ``low`` to strip ``high``. If ``spanning``, skip already connected pairs."""
    hub, low, high = (tile[name][0].as_py() for name in ("hub", "low", "high"))
    node, size, strip, is_probe = (
        tile[name].to_numpy() for name in ("node", "size", "strip", "probe")
    )
    component = tile["known"].to_numpy().copy()
    sets = tile["shingles"].combine_chunks()
    max_overlap = sets.value_lengths().to_numpy()
    prefix_bitmasks = np.frombuffer(b"".join(tile["marks"].to_pylist()), np.uint8)
    prefixes = [
        _filter_list_values(sets, prefix_bitmasks & (1 << order) > 0)
        for order in range(orders)
    ]

    edges, pending = [], strip == high
    for row in np.flatnonzero(is_probe & (strip == low)):
        pending[row] = False
        min_overlap = -(
            -(size[row] + size)
            * ratio.numerator
            // (ratio.numerator + ratio.denominator)
        )
        candidates = np.flatnonzero(
            pending
            & (component != component[row])
            & (np.minimum(max_overlap, max_overlap[row]) >= min_overlap)
        )
        for prefix in prefixes:
            candidates = candidates[_intersection_sizes(prefix, row, candidates) > 0]
        overlaps = _intersection_sizes(sets, row, candidates)
        is_similar = overlaps >= min_overlap[candidates]
        for other, overlap in zip(candidates[is_similar], overlaps[is_similar]):
            if component[other] != component[row]:
                jaccard = overlap / (size[row] + size[other] - overlap)
                edges.append(
                    {
                        "hub": hub,
                        "left": node[row],
                        "right": node[other],
                        "jaccard": jaccard,
                    }
                )
                if spanning:
                    component[component == component[other]] = component[row]
    return pa.Table.from_pylist(edges, _EDGE_SCHEMA)


def _filter_list_values(lists: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    offsets = lengths_to_offsets(mask)[
        lengths_to_offsets(lists.value_lengths().to_numpy())
    ]
    return pa.ListArray.from_arrays(offsets, lists.flatten().filter(mask))


def _intersection_sizes(
    lists: pa.ListArray, row: int, candidates: np.ndarray
) -> np.ndarray:
    """Return the intersection size of the list at index ``row`` with each list indexed by ``candidates``."""
    if not len(candidates):
        return candidates
    candidate_lists = lists.take(candidates)
    is_shared = pc.is_in(candidate_lists.flatten(), lists[row].values).to_numpy(
        zero_copy_only=False
    )
    return sums_by_list(is_shared, candidate_lists.offsets.to_numpy())
