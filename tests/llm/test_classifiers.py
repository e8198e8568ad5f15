"""Tests for the quality and toxicity classifiers. The low-quality and toxic texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.addresses import with_row_addresses
from tallyhouse.llm.positive_unlabelled import (
    estimate_prior,
    minimise_non_negative_risk,
)
from tallyhouse.llm.quality import fit_quality, filter_by_quality_score, score_quality
from tallyhouse.llm.sampling import select_ids, sample_documents
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity, split_spans
from tests.llm.support import (
    assert_columns_preserved,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import create_df, to_sorted_rows

INSULTS = ("blockhead", "nitwit", "scoundrel")


def generate_low_quality_text(seed):
    tokens = words(60, seed)
    return [
        " >> ".join(tokens),
        "!!! ".join(tokens).upper(),
        " ".join(sorted(tokens[:6] * 10)),
    ][seed % 3]


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_recovers_prior_and_decision_boundary_without_negative_labels(prior):
    rng = np.random.default_rng(0)

    def sample_features(is_positive):
        return np.column_stack(
            [
                rng.normal(size=(len(is_positive), 3)) + 3 * ~is_positive[:, None],
                [1] * 4000,
            ]
        )

    true_labels = rng.random(4000) < prior
    positive = sample_features(np.ones(4000, bool))
    unlabelled = sample_features(true_labels)
    estimate = estimate_prior(positive, unlabelled)
    assert estimate == pytest.approx(prior, abs=0.03)
    assert (
        np.mean(
            (
                unlabelled @ minimise_non_negative_risk(positive, unlabelled, estimate)
                > 0
            )
            == true_labels
        )
        > 0.97
    )


def test_quality_model_learns_from_positive_labels_only(spark):
    rows = [
        (
            n,
            (
                generate_low_quality_text(n)
                if n % 5 == 0
                else generate_text(30 + n % 90, n)
            ),
        )
        for n in range(1000)
    ] + [(None, None), (1, "")]
    trusted_df = create_df(
        spark,
        "doc_id bigint",
        [(n,) for n in [*range(1, 1000, 5), *range(2, 1000, 5), 1, None, 5000]],
    )
    model = fit_quality(
        with_conflicting_columns(create_corpus_df(spark, rows)),
        with_conflicting_columns(trusted_df),
        max_examples=800,
    )
    assert model.prior == pytest.approx(0.8, abs=0.05)

    high_quality_rows = [(None, generate_text(40 + n, 2000 + n)) for n in range(30)] + [
        (1, generate_text(50, 1))
    ] * 2
    low_quality_rows = [(2, generate_low_quality_text(2000 + n)) for n in range(30)] + [
        (3, None),
        (3, ""),
        (3, " \n"),
        (3, "!!! BUY " * 100_000),
    ]
    test_df = with_conflicting_columns(
        create_corpus_df(spark, high_quality_rows + low_quality_rows)
    )
    scored_df = score_quality(test_df, model)
    scores = dict(to_sorted_rows(scored_df.select("text", "score")))
    assert all(0.7 <= scores[text] <= 1 for _, text in high_quality_rows) and all(
        0 <= scores[text] < 0.3 for _, text in low_quality_rows
    )
    assert scores[None] == scores[""] == scores[" \n"] == 0
    assert_columns_preserved(scored_df, "score")
    filtered_df = filter_by_quality_score(test_df, model, 0.7)
    assert filtered_df.count() == len(high_quality_rows)
    assert_columns_preserved(filtered_df)


def test_unsampled_low_quality_documents_affect_prior_and_decision_boundary(spark):
    empty_text_df = with_row_addresses(
        create_corpus_df(spark, [(n, "") for n in range(1500)])
    )
    sample_df = sample_documents(
        empty_text_df, [select_ids(empty_text_df)] * 2, 400, seed=0
    ).filter("stratum = 1")
    low_quality_ids = set(range(0, 1500, 2)) - {
        doc_id for (doc_id,) in to_sorted_rows(sample_df.select("doc_id"))
    }
    documents_df = create_corpus_df(
        spark,
        [
            (
                n,
                (
                    generate_low_quality_text(n)
                    if n in low_quality_ids
                    else generate_text(30 + n % 89, n)
                ),
            )
            for n in range(1500)
        ],
    )
    model = fit_quality(
        documents_df,
        create_df(spark, "doc_id bigint", [(n,) for n in range(1, 1500, 2)]),
        max_examples=400,
    )
    assert model.prior == pytest.approx(1 - len(low_quality_ids) / 1500, abs=0.05)
    assert (
        model(pa.array([generate_low_quality_text(2000 + n) for n in range(30)]))
        .to_numpy()
        .max()
        < 0.3
    )
    assert (
        model(pa.array([generate_text(40 + n, 2000 + n) for n in range(30)]))
        .to_numpy()
        .min()
        >= 0.7
    )


def test_accepts_all_non_empty_texts_without_trusted_documents(spark):
    documents_df = create_corpus_df(
        spark, [(1, generate_low_quality_text(1)), (2, generate_text(9, 2)), (3, "")]
    )
    model = fit_quality(documents_df, create_df(spark, "doc_id bigint", []))
    assert to_sorted_rows(score_quality(documents_df, model).drop("text")) == [
        (1, 1.0),
        (2, 1.0),
        (3, 0.0),
    ]


def test_split_spans_normalises_obfuscated_text_and_covers_long_words():
    spans, offsets = split_spans(
        pa.array(["N.i-t w i t, a", "B 42 Été", "", "abcdefghijklmnopqrstuvwxyzäöü"])
    )
    assert spans.to_pylist() == [
        "nit",
        "wita",
        "b",
        "été",
        "abcdefghijklmnopqr",
        "jklmnopqrstuvwxyzä",
        "stuvwxyzäöü",
    ]
    assert offsets.tolist() == [0, 2, 4, 4, 7]


@pytest.mark.parametrize("length", [8, 120], ids=["sentences", "documents"])
def test_detects_obfuscated_insults(spark, length):
    def generate_example(n):
        tokens = generate_text(length, n).split()
        if n % 4 == 0:
            tokens.insert(n % 7, INSULTS[n % 3])
        return " ".join(tokens)

    rows = [(n, generate_example(n)) for n in range(400)] + [
        (400, None),
        (None, "nitwit"),
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(401)] + [(0, 0), (1, None), (None, 0)]
    model = fit_toxicity(
        with_conflicting_columns(create_corpus_df(spark, rows)),
        create_df(spark, "doc_id bigint, toxic int", labels),
    )

    obfuscated_insults = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "n i t w i t",
        "blockxhead",
        "blockheaad",
        "scoundrl",
        "sc0undrel",
    ]
    toxic_texts = [
        f"{generate_text(20, 500)} {insult} {generate_text(5, 501)}"
        for insult in obfuscated_insults
    ] + [f"{generate_example(1) * 999} nitwit"]
    clean_texts = [generate_text(30, 600 + n) for n in range(40)] + ["12 + 3", "", None]
    scored_df = score_toxicity(
        with_conflicting_columns(
            create_corpus_df(
                spark, [(None, text) for text in toxic_texts * 2 + clean_texts]
            )
        ),
        model,
    )
    scores = to_sorted_rows(scored_df.select("text", "score"))
    assert sorted(text for text, score in scores if score >= 0.5) == sorted(
        toxic_texts * 2
    )
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[None] == dict(scores)["12 + 3"] == 0
    )
    assert_columns_preserved(scored_df, "score")


def test_mean_toxicity_score_matches_base_rate_after_class_sampling(spark):
    # 10% of the texts are toxic and half of those contain no insult, so their scores depend on the class priors.
    rows = [
        (n, f"{generate_text(8, n)[:-1]} {INSULTS[n % 3] if n % 20 == 0 else ''}")
        for n in range(2000)
    ]
    labels_df = create_df(
        spark, "doc_id bigint, toxic int", [(n, int(n % 10 == 0)) for n in range(2000)]
    )
    documents_df = create_corpus_df(spark, rows)
    scored_df = score_toxicity(
        documents_df, fit_toxicity(documents_df, labels_df, max_examples=200)
    )
    assert np.mean(to_sorted_rows(scored_df.select("score"))) == pytest.approx(
        0.1, abs=0.04
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_flags_nothing_as_toxic(spark, label):
    documents_df = create_corpus_df(spark, [(1, "you nitwit"), (2, "what nitwit")])
    model = fit_toxicity(
        documents_df,
        create_df(spark, "doc_id bigint, toxic int", [(1, label), (2, label)]),
    )
    assert score_toxicity(documents_df, model).filter("score >= 0.5").isEmpty()
