"""Test graph jobs and pair searches against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallyhouse import plans
from tallyhouse.operators.graphs import (
    connected_components,
    hop_distances,
    influence_scores,
)
from tallyhouse.operators.overlaps import find_cooccurring_pairs, find_similar_groups
from tests.support import assert_same_rows, create_df, read_rows, to_sorted_rows

MEMBERSHIP_SCHEMA = "member bigint, group bigint"


def index(pairs):
    values_by_key = defaultdict(set)
    for key, value in pairs:
        values_by_key[key].add(value)
    return values_by_key


def search(groups_by_member, members_by_group, source):
    distances, queue = {source: 0}, [source]
    for member in queue:
        for neighbor in {
            neighbor
            for group in groups_by_member[member]
            for neighbor in members_by_group[group]
        } - distances.keys():
            distances[neighbor] = distances[member] + 1
            queue.append(neighbor)
    return distances


def read_actor_film_pairs(source_dir):
    return [
        (row["actorid"], row["filmid"]) for row in read_rows(source_dir, "actor_films")
    ]


def compute_exact_pagerank(pairs):
    members, member_indices = np.unique(
        [member for member, _ in pairs], return_inverse=True
    )
    _, group_indices = np.unique([group for _, group in pairs], return_inverse=True)
    incidence = np.zeros((len(members), group_indices.max() + 1))
    incidence[member_indices, group_indices] = 1
    transition = (incidence / incidence.sum(0)) @ (incidence.T / incidence.sum(1))
    return dict(
        zip(
            members.tolist(),
            np.linalg.solve(
                np.eye(len(members)) - 0.85 * transition, np.full(len(members), 0.15)
            ),
        )
    )


def test_identity_clusters(spark, source_dir):
    events = [
        row for row in read_rows(source_dir, "web_events") if row["user_id"] is not None
    ]
    user_device_pairs = [
        (row["user_id"], row["device_id"])
        for row in events
        if row["device_id"] is not None
    ]
    devices_by_user = index(user_device_pairs)
    users_by_device = index(pair[::-1] for pair in user_device_pairs)
    expected = []
    for user in {row["user_id"] for row in events}:
        cluster = search(devices_by_user, users_by_device, user)
        expected.append(
            (
                user,
                min(cluster),
                len(cluster),
                len(set().union(*[devices_by_user[member] for member in cluster])),
            )
        )
    assert_same_rows(plans.user_identity_clusters(spark, source_dir), expected)


def test_long_chain_forms_single_connected_component(spark):
    members = random.Random(2).sample(range(200), 200)
    chain_df = create_df(
        spark,
        MEMBERSHIP_SCHEMA,
        [
            (member, position + offset)
            for position, member in enumerate(members)
            for offset in (0, 1)
        ],
    )
    assert to_sorted_rows(connected_components(chain_df)) == [
        (member, 0) for member in range(1, 200)
    ]


def test_costar_distance(spark, source_dir):
    pairs = read_actor_film_pairs(source_dir)
    films_by_actor = index(pairs)
    actors_by_film = index(pair[::-1] for pair in pairs)
    source = min(films_by_actor, key=lambda actor: (-len(films_by_actor[actor]), actor))
    distances = search(films_by_actor, actors_by_film, source)
    assert_same_rows(
        plans.costar_distance(spark, source_dir),
        [(actor, source, distances.get(actor)) for actor in films_by_actor],
    )


def test_hop_distances_traverse_cycle_in_both_directions(spark):
    cycle_df = create_df(
        spark,
        MEMBERSHIP_SCHEMA,
        [(member, (member + offset) % 15) for member in range(15) for offset in (0, 1)],
    )
    distances_df = hop_distances(cycle_df, create_df(spark, "member bigint", [(0,)]))
    assert to_sorted_rows(distances_df) == [
        (member, min(member, 15 - member)) for member in range(15)
    ]


def test_influence_rank(spark, source_dir):
    pairs = read_actor_film_pairs(source_dir)
    ranked_rows = to_sorted_rows(plans.costar_influence_rank(spark, source_dir))
    assert {actor: film_count for actor, film_count, _ in ranked_rows} == Counter(
        actor for actor, _ in pairs
    )
    assert {actor: score for actor, _, score in ranked_rows} == pytest.approx(
        compute_exact_pagerank(pairs), rel=1e-3
    )


def test_influence_scores_converge_for_hub_and_isolated_node(spark):
    pairs = [(member, group) for group in range(1, 500) for member in (0, group)] + [
        (1000, 1000)
    ]
    scores = dict(
        to_sorted_rows(
            influence_scores(
                create_df(spark, MEMBERSHIP_SCHEMA, pairs), tolerance=1e-5
            ).select("member", "score")
        )
    )
    assert scores == pytest.approx(compute_exact_pagerank(pairs), rel=1e-5)


def test_distances_and_influence_match_reference_when_hot_keys_are_split(spark):
    pairs = [(0, group) for group in range(90)] + [
        (member, 0) for member in range(1, 90)
    ]
    pairs += [
        (100 + position + offset, 89 + position)
        for position in range(4)
        for offset in (0, 1)
    ] + [(500, 500)]
    memberships_df = create_df(spark, MEMBERSHIP_SCHEMA, pairs)
    distances_df = hop_distances(
        memberships_df,
        create_df(spark, "member int", [(5,), (5,), (999,)]),
        entries_per_task=40,
    )
    assert_same_rows(
        distances_df,
        [
            *search(index(pairs), index(pair[::-1] for pair in pairs), 5).items(),
            (999, 0),
        ],
    )
    scores = dict(
        to_sorted_rows(
            influence_scores(memberships_df, entries_per_task=40).select(
                "member", "score"
            )
        )
    )
    assert scores == pytest.approx(compute_exact_pagerank(pairs), rel=1e-3)


def generate_skewed_memberships(seed):
    """Generate random, skewed (member, group) pairs.

    Includes two very large groups, a member that belongs to every group, six members that
    share the same six groups, and near-duplicates of some groups.
    """
    rng = random.Random(seed)
    pairs = {(rng.randrange(300), rng.randrange(100)) for _ in range(900)}
    pairs |= {
        (member, group + 100)
        for member, group in sorted(pairs)
        if group < 40 and rng.random() < 0.6
    }
    pairs |= {(member, 200) for member in range(1200)} | {
        (member, 201) for member in range(1150, 2300)
    }
    pairs |= {
        (member, group) for member in range(3000, 3006) for group in range(202, 208)
    }
    return sorted(pairs | {(0, group) for _, group in pairs})


@pytest.mark.parametrize("seed", [1, 2])
def test_cooccurring_pairs_match_brute_force(spark, seed):
    pairs = generate_skewed_memberships(seed)
    groups_by_pair = defaultdict(list)
    for group, members in index(pair[::-1] for pair in pairs).items():
        for member_pair in combinations(sorted(members), 2):
            groups_by_pair[member_pair].append(group)
    expected = [
        (a, b, len(groups), a + min(groups), b + max(groups))
        for (a, b), groups in groups_by_pair.items()
        if len(groups) > 1
    ]
    memberships_df = create_df(
        spark,
        f"{MEMBERSHIP_SCHEMA}, period int",
        [(member, group, member + group) for member, group in pairs],
    )
    assert_same_rows(find_cooccurring_pairs(memberships_df), expected)


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 50), Fraction(1, 2), Fraction(4, 5), Fraction(1)]
)
def test_similar_groups_match_brute_force_jaccard(spark, threshold):
    pairs = generate_skewed_memberships(3)
    groups = sorted(
        (group, members)
        for group, members in index(pair[::-1] for pair in pairs).items()
        if len(members) >= 3
    )
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(groups, 2)
        if len(x & y) >= threshold * len(x | y)
    ]
    assert expected
    assert_same_rows(
        find_similar_groups(create_df(spark, MEMBERSHIP_SCHEMA, pairs), threshold, 3),
        expected,
    )
