"""Tests that compare exact and near-duplicate detection with brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tallyhouse.llm import census, exact_dedup
from tallyhouse.llm.exact_dedup import mark_exact_duplicates
from tallyhouse.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tallyhouse.llm.shingles import SimilarityConfig
from tests.llm.support import (
    assert_columns_preserved,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, to_sorted_rows

LONG_TEXT = generate_text(120_000, 1)


@pytest.mark.parametrize(
    "options",
    [{}, {"false_suspects": 20, "rows_per_owner": 50}],
    ids=["usual", "colliding"],
)
def test_exact_duplicates_match_group_by_text(spark, options):
    texts = [
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        "é",
        "é",
        LONG_TEXT,
        LONG_TEXT,
        LONG_TEXT + ".",
        *["hot"] * 100,
    ]
    rows = list(enumerate(texts + [str(n % 150) for n in range(200)], -5))
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in ids_by_text.values()
        for doc_id in ids
    ]
    assert_same_rows(
        mark_exact_duplicates(create_corpus_df(spark, rows), **options).drop("text"),
        expected,
    )


def test_keeps_one_row_per_text_with_duplicate_or_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (1, "b"), (None, "c"), (None, "c")]
    marked_df = mark_exact_duplicates(
        with_conflicting_columns(create_corpus_df(spark, rows))
    )
    assert to_sorted_rows(
        marked_df.select("text", "doc_id", "keep_id", "group_size", "kept")
    ) == [
        ("a", None, 1, 3, False),
        ("a", 1, 1, 3, False),
        ("a", 1, 1, 3, True),
        ("b", 1, 1, 1, True),
        ("c", None, None, 2, False),
        ("c", None, None, 2, True),
    ]
    assert_columns_preserved(marked_df, "keep_id", "kept")


@pytest.mark.alone
def test_exact_dedup_shuffles_few_unique_texts(spark, monkeypatch):
    verify = exact_dedup._verified
    candidate_counts = []
    monkeypatch.setattr(
        exact_dedup,
        "_verified",
        lambda rows: candidate_counts.append(rows.count()) or verify(rows),
    )
    mark_exact_duplicates(
        create_corpus_df(spark, [(n, str(max(n, 9))) for n in range(3000)]),
        rows_per_owner=1000,
    )
    assert 10 <= candidate_counts[0] <= 25


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, 1))
        if tokens
    )


def brute_force_similar_pairs(shingle_sets, threshold):
    similarities = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
    }
    return {
        pair: jaccard for pair, jaccard in similarities.items() if jaccard >= threshold
    }


def brute_force_duplicate_clusters(rows, similarity):
    shingle_sets = {doc_id: shingles(text, similarity.width) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for pair in brute_force_similar_pairs(shingle_sets, similarity.threshold):
        min_id, max_id = sorted(components[node] for node in pair)
        components = {
            doc_id: min_id if component_id == max_id else component_id
            for doc_id, component_id in components.items()
        }
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in components.items()
    ]


def generate_near_duplicate_documents():
    """Generate exact copies, variants with and without their original, chained edits, shared prefixes and edge cases."""
    rng = random.Random(4)

    def replace_random_words(original, num_edits):
        edited = list(original)
        for i in rng.sample(range(len(edited)), num_edits):
            edited[i] = rng.choice(["x", "y", str(rng.random())])
        return edited

    base_tokens = words(80, 1)
    edit_chain = [words(70, 3)]
    shared_prefix = words(40, 4)
    for _ in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], 1))
    token_lists = (
        [base_tokens] * 12
        + [replace_random_words(base_tokens, rng.randint(1, 3)) for _ in range(40)]
        + edit_chain
    )
    token_lists += [
        replace_random_words(words(60, 2), rng.randint(1, 2)) for _ in range(40)
    ]
    token_lists += [
        shared_prefix + words(rng.randint(1, 14), 100 + n) for n in range(30)
    ]
    token_lists += [rng.choices("ab", k=rng.randint(1, 30)) for _ in range(40)]
    texts = [" ".join(tokens) for tokens in token_lists] + [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "É",
        "é",
    ]
    texts += ["p q r s t u v", "p q r s t u v w", "k l m n o p", "k l m n o p j"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("similarity", "strip_shingles"),
    [
        (SimilarityConfig(), 1 << 17),
        (SimilarityConfig(), 2000),
        (SimilarityConfig(0.5, 2, 1), 4000),
        (SimilarityConfig(1, 3, 8), 2000),
    ],
    ids=str,
)
def test_groups_match_brute_force_connected_components(
    spark, similarity, strip_shingles
):
    expected = brute_force_duplicate_clusters(
        generate_near_duplicate_documents(), similarity
    )
    assert_same_rows(
        find_near_duplicate_groups(
            create_corpus_df(spark, generate_near_duplicate_documents()),
            similarity,
            strip_shingles,
        ),
        expected,
    )


@pytest.mark.alone
def test_groups_are_unchanged_with_multi_level_shingle_count_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr(census, "MAX_FAN_OUT", 2)
    assert_same_rows(
        find_near_duplicate_groups(
            create_corpus_df(spark, generate_near_duplicate_documents())
        ),
        brute_force_duplicate_clusters(
            generate_near_duplicate_documents(), SimilarityConfig()
        ),
    )


def test_similarity_join_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    shingle_sets = {
        doc_id: shingles(text, 5)
        for doc_id, text in generate_near_duplicate_documents()
    }
    canonical_ids = {
        doc_id: (
            min(
                other_id
                for other_id in shingle_sets
                if shingle_sets[other_id] == shingle_set
            )
            if shingle_set
            else doc_id
        )
        for doc_id, shingle_set in shingle_sets.items()
    }
    expected_pairs = brute_force_similar_pairs(
        {
            doc_id: shingle_sets[doc_id]
            for doc_id in sorted(set(canonical_ids.values()))
        },
        0.75,
    )
    pairs_df, members_df = find_similar_pairs(
        create_corpus_df(spark, generate_near_duplicate_documents()),
        strip_shingles=3000,
    )
    assert 0.75 in expected_pairs.values()
    assert_same_rows(
        pairs_df, [(*pair, jaccard) for pair, jaccard in expected_pairs.items()]
    )
    assert_same_rows(members_df, canonical_ids.items())


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(60, seed) for seed in range(2, 5))
    shared_prefix_text = LONG_TEXT[: len(LONG_TEXT) // 2] + generate_text(60_000, 9)
    rows = [
        (2, text_a),
        (2, text_a),
        (None, text_a),
        (3, text_a + " more"),
        (2, text_b),
        (None, text_c),
        (None, text_c),
    ]
    rows += [
        (4, None),
        (5, None),
        (6, LONG_TEXT),
        (7, "Another start. " + LONG_TEXT),
        (8, shared_prefix_text),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_corpus_df(spark, rows))
    )
    expected = [
        (2, text_a),
        (2, text_b),
        (None, text_c),
        (4, None),
        (5, None),
        (6, LONG_TEXT),
        (8, shared_prefix_text),
    ]
    assert Counter(to_sorted_rows(deduplicated_df.select("doc_id", "text"))) == Counter(
        expected
    )
    assert_columns_preserved(deduplicated_df)


@pytest.mark.parametrize(
    "options",
    [{"threshold": 0}, {"threshold": 1.1}, {"width": 0}, {"orders": 9}],
    ids=str,
)
def test_rejects_invalid_similarity_config(options):
    with pytest.raises(ValueError):
        SimilarityConfig(**options)
