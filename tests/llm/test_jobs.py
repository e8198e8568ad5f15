"""Tests for the corpus jobs and pipeline on the sample corpus, edge-case rows and empty input."""

import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import jobs, sql
from tallyhouse.session import materialize
from tests.llm.support import (
    assert_columns_preserved,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, read_rows, to_sorted_rows

JOBS = [
    jobs.license_scan,
    jobs.exact_duplicates,
    jobs.stored_token_ids,
    jobs.near_duplicates,
    jobs.source_mix,
    jobs.quality_scores,
    jobs.shuffled_shards,
    jobs.toxicity_scores,
    jobs.benchmark_leaks,
    jobs.token_counts,
]
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_ROWS = [
    *[(1, generate_text(40, 1), None, None, None)] * 2,
    (None, generate_text(50, 2), "en", "", 0),
    (2, None, "en", "a", 5),
    (3, "", None, "a", None),
    (4, generate_text(60_000, 3), "en", "a", -1),
    (5, f"{generate_text(9, 4)} {generate_text(20, 5)}", "en", "b", 1),
]


def write_corpus(spark, directory, documents=(), labels=(), benchmark=()):
    tables = {
        "documents": create_df(spark, DOCUMENT_SCHEMA, documents),
        "labels": create_df(spark, "doc_id bigint, quality int, toxic int", labels),
        "benchmark": create_df(spark, "item_id bigint, text string", benchmark),
    }
    for name, df in tables.items():
        pq.write_table(
            with_conflicting_columns(df).toArrow(), Path(directory, f"{name}.parquet")
        )
    return str(directory)


def read_document_texts(source_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(source_dir, "documents")}


def query_documents(documents, query):
    return (
        duckdb.connect(config={"threads": 1})
        .register("documents", documents)
        .sql(query)
        .to_arrow_table()
    )


@pytest.mark.parametrize(
    "job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(spark, tmp_path)).toArrow().num_rows == 0


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_returns_one_result_per_edge_case_row(spark, tmp_path, job):
    source_dir = write_corpus(
        spark,
        tmp_path,
        EDGE_CASE_ROWS,
        [(1, 1, 1), (2, None, None), (None, 1, 0)],
        [(None, None)],
    )
    expected = [row[0] for row in EDGE_CASE_ROWS]
    assert Counter(job(spark, source_dir).toArrow()["doc_id"].to_pylist()) == Counter(
        expected
    )


@pytest.mark.parametrize(
    "job", [jobs.exact_duplicates, jobs.near_duplicates], ids=lambda job: job.__name__
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    expected = query_documents(
        pq.read_table(f"{sample_dir}/documents.parquet"),
        getattr(sql, job.__name__.upper()),
    )
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(job(spark, sample_dir), expected)


def test_license_scan_detects_notices(spark, sample_dir):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "under the MIT License.",
    }
    expected = [
        (doc_id, [name for name in notices if notices[name] in text])
        for doc_id, text in read_document_texts(sample_dir).items()
    ]
    assert_same_rows(
        jobs.license_scan(spark, sample_dir).select("doc_id", "licenses"), expected
    )


def test_stored_token_ids_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = []
    offset = 0
    for doc_id, text in sorted(read_document_texts(sample_dir).items()):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert to_sorted_rows(jobs.stored_token_ids(spark, sample_dir)) == expected


def test_token_offsets_are_contiguous_with_duplicate_and_null_doc_ids(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    rows = [(5, "a"), (5, "a"), (5, "b"), (6, "c"), (None, "d"), (None, "e")]
    source_dir = write_corpus(
        spark, tmp_path, [(*row, "en", "a", 1) for row in reversed(rows)]
    )
    expected = [
        (
            doc_id,
            2 * n,
            2,
            zlib.crc32(np.array([tokenizer.token_to_id(f"{text}</w>"), 1], "<u4")),
        )
        for n, (doc_id, text) in enumerate(rows)
    ]
    assert_same_rows(jobs.stored_token_ids(spark, source_dir), expected)


def test_token_counts_match_sentencepiece(spark, sample_dir):
    tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    counts = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in read_document_texts(sample_dir).items()
    ]
    assert_same_rows(
        jobs.token_counts(spark, sample_dir), [(*row, row[2] > 4096) for row in counts]
    )


def test_source_mix_targets_150_percent_of_corpus_size(spark, sample_dir):
    plan = jobs.source_mix(spark, sample_dir).toArrow().to_pandas()
    source_totals = plan.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "first")
    )
    assert source_totals.target.sum() == pytest.approx(1.5 * plan["size"].sum())
    assert (source_totals.taken - source_totals.target).abs().max() <= 0.5 and (
        plan.taken <= 2 * plan["size"]
    ).all()


def test_shuffled_shards_preserve_all_texts(spark, sample_dir):
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in read_document_texts(sample_dir).items()
    ]
    assert_same_rows(
        jobs.shuffled_shards(spark, sample_dir).select("doc_id", "size", "text_crc32"),
        expected,
    )


def test_documents_containing_benchmark_items_are_flagged_as_contaminated(
    spark, sample_dir
):
    benchmark_items = [row["text"] for row in read_rows(sample_dir, "benchmark")]
    expected = {
        doc_id: any(item in text for item in benchmark_items)
        for doc_id, text in read_document_texts(sample_dir).items()
    }
    assert any(expected.values())
    assert_same_rows(
        jobs.benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated"),
        expected.items(),
    )


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold", "least_f1"),
    [
        (jobs.quality_scores, "quality", 4, 2, 0.99),
        (jobs.toxicity_scores, "toxic", 5, 0, 0.88),
    ],
    ids=["quality", "toxicity"],
)
def test_classifier_meets_f1_threshold_on_held_out_labels(
    spark, sample_dir, tmp_path, job, label, folds, fold, least_f1
):
    large_sample_dir = Path(sample_dir).with_name("sf0.1")
    labels = pq.read_table(large_sample_dir / "labels.parquet").to_pandas()
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold
    )
    # Invert the held-out labels so that any leakage into training would lower the F1 score.
    labels.assign(**{label: labels[label] ^ held_out}).astype(
        {label: "int32"}
    ).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(large_sample_dir / "documents.parquet")

    scored = labels.merge(job(spark, str(tmp_path)).toArrow().to_pandas())
    assert scored.held_out.equals(held_out) and scored.score.between(0, 1).all()
    actual = scored[label][held_out]
    predicted = scored.predicted[held_out]
    assert 2 * (actual & predicted).sum() / (actual.sum() + predicted.sum()) >= least_f1


def test_each_pipeline_stage_transforms_previous_stage_output(spark, sample_dir):
    documents_df = jobs.load_corpus_table(spark, sample_dir, "documents")
    tables = [documents_df.toArrow()]
    for _, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, sample_dir))
        tables.append(documents_df.toArrow())
    assert all(table.schema == tables[0].schema for table in tables[:-1])
    _, filtered, deduplicated, decontaminated, mixed, sharded = (
        table.to_pandas() for table in tables
    )

    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    assert (labels.doc_id.isin(filtered.doc_id) == labels.quality).mean() >= 0.99
    expected_deduplicated = query_documents(
        tables[1], f"SELECT doc_id FROM ({sql.NEAR_DUPLICATES}) WHERE kept"
    )
    assert sorted(deduplicated.doc_id) == sorted(
        expected_deduplicated["doc_id"].to_pylist()
    )
    benchmark_items = [row["text"] for row in read_rows(sample_dir, "benchmark")]
    is_contaminated = deduplicated.text.map(
        lambda text: any(item in text for item in benchmark_items)
    )
    assert is_contaminated.any() and sorted(decontaminated.doc_id) == sorted(
        deduplicated.doc_id[~is_contaminated]
    )
    decontaminated_word_count, mixed_word_count = (
        df.text.str.split().str.len().sum() for df in (decontaminated, mixed)
    )
    assert (
        abs(mixed_word_count - 1.5 * decontaminated_word_count)
        <= decontaminated.source.nunique() / 2
    )
    assert mixed.doc_id.isin(decontaminated.doc_id).all() and mixed.n_chars.equals(
        mixed.text.str.len()
    )
    assert (
        sorted(sharded.text) == sorted(mixed.text)
        and np.ptp(np.bincount(sharded.shard, minlength=24)) <= 1
    )


def test_pipeline_handles_edge_case_rows_and_preserves_extra_columns(spark, tmp_path):
    source_dir = write_corpus(
        spark,
        tmp_path,
        EDGE_CASE_ROWS,
        [(None, None, None)],
        [(1, generate_text(20, 5))],
    )
    sharded_df = corpus_pipeline.run(spark, source_dir)
    assert to_sorted_rows(sharded_df.groupBy("doc_id").count()) == [
        (None, 2),
        (1, 2),
        (4, 2),
    ]
    assert_columns_preserved(sharded_df, "shard", "slot")
