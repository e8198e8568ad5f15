"""Tests for the encodings, hash functions and helpers used by the operators."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.llm import golomb, string_kernel
from tallyhouse.llm.addresses import with_row_addresses, drop_rows_by_address
from tallyhouse.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from tallyhouse.llm.prefix_sums import with_prefix_sums
from tallyhouse.llm.sampling import select_ids, sample_documents
from tallyhouse.llm.words import WordCache, split_words
from tallyhouse.llm.workers import SLICE_BYTES, slice_by_bytes, whole_file
from tallyhouse.session import materialize
from tests.llm.support import create_corpus_df, words
from tests.support import get_physical_plan, to_sorted_rows


@pytest.mark.alone
@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 20)))
def test_golomb_codes_round_trip(values):
    assert golomb.decode(
        golomb.encode(np.array(sorted(values), np.int64))
    ).tolist() == sorted(values)


def test_golomb_encoded_size_is_close_to_entropy():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 * 1024, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 10 + 1.6


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 7, 100, 50_000])
def test_perfect_hash_fills_every_slot_once(size):
    keys = np.arange(size, dtype=np.uint64) << np.uint64(32)
    assert sorted(
        compute_slots(keys, find_pilots(keys)[compute_buckets(keys, size)], size)
    ) == list(range(size))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.array([1, 2, 1], np.uint64))


def test_split_words_splits_on_ascii_whitespace_only():
    tokens, offsets = split_words(
        pa.array(["skipped", " a b \x0b\x1cc\r\n", "", " \t", "d"])[1:]
    )
    assert (tokens.to_pylist(), offsets.tolist()) == (
        ["a b", "\x1cc", "d"],
        [0, 2, 2, 2, 3],
    )


@pytest.mark.parametrize(("max_bytes", "forgets"), [(1 << 20, False), (100, True)])
def test_word_cache_computes_each_word_once_until_full(max_bytes, forgets):
    cache_misses = []
    cache = WordCache(
        lambda uncached: cache_misses.extend(uncached.to_pylist())
        or pc.utf8_reverse(uncached),
        max_bytes,
    )
    for seed in (1, 2, 1):
        assert cache(pa.array(words(200, seed))).to_pylist() == [
            word[::-1] for word in words(200, seed)
        ]
    assert (len(cache_misses) > len(set(cache_misses))) == forgets


def test_slices_are_bounded_and_do_not_split_texts():
    texts = pa.array(
        ["a" * size for size in (0, SLICE_BYTES // 2, 3 * SLICE_BYTES, 1, SLICE_BYTES)]
    )
    assert slice_by_bytes(texts) == [slice(0, 2), slice(2, 4), slice(4, 5)]


def test_file_write_is_atomic_and_idempotent(tmp_path):
    output_path = tmp_path / "100% it's" / "file"
    with pytest.raises(OSError, match="planted"), whole_file(
        f"file:{output_path}"
    ) as stream:
        stream.write(b"half")
        raise OSError("planted")
    assert not output_path.exists()
    for _ in range(2):
        with whole_file(f"file:{output_path}") as stream:
            stream.write(b"whole")
    assert output_path.read_bytes() == b"whole"


def test_string_kernel_matches_brute_force():
    def embed(text):
        weights = Counter()
        for indices in combinations(range(len(text) + 2), 3):
            weights[
                "".join(f" {text} "[i] for i in indices)
            ] += string_kernel.DECAY ** (indices[2] - indices[0] - 2)
        return {
            key: weight / np.linalg.norm(list(weights.values()))
            for key, weight in weights.items()
        }

    strings = np.array(
        ["a", "banana", "bandana", "cañón", "canon", "abcdefghijklmnopqr", "aaaaaaa"]
    )
    expected = [
        [
            sum(w * embed(y).get(key, 0) for key, w in embed(x).items())
            for y in strings[:4]
        ]
        for x in strings
    ]
    coefficients = np.array([1.0, -2.0, 0.5, 3.0])
    assert string_kernel.kernel_matrix(strings, strings[:4]) == pytest.approx(
        np.array(expected), abs=1e-5
    )
    feature_weights = string_kernel.fold(strings[:4], coefficients)
    assert string_kernel.evaluate(strings, feature_weights) == pytest.approx(
        expected @ coefficients, abs=1e-5
    )


def test_prefix_sums_carry_across_ranges_of_large_group(spark):
    df = spark.range(600).selectExpr("IF(id % 3 = 0, id % 7, -1) AS part", "id")
    expected, totals = [], Counter()
    for part, value in to_sorted_rows(df):
        expected.append((part, value, totals[part]))
        totals[part] += value
    assert (
        to_sorted_rows(with_prefix_sums(df, ["part"], ["id"], {"before": col("id")}))
        == expected
    )


def test_drops_rows_by_address_without_shuffle_when_input_splits_change(
    spark, tmp_path
):
    session = spark.newSession()
    path = str(tmp_path / "table")
    session.range(0, 20_000, 1, 2).write.option("parquet.block.size", 8192).parquet(
        path
    )
    addressed_df = with_row_addresses(session.read.parquet(path))
    filtered_df = drop_rows_by_address(
        addressed_df, addressed_df.filter("row.id % 3 = 0 AND row.id > 5000")
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    assert to_sorted_rows(filtered_df) == [
        (n,) for n in range(20_000) if n % 3 or n <= 5000
    ]
    assert "Exchange" not in get_physical_plan(filtered_df) and all(
        path in name for name in filtered_df.inputFiles()
    )


def test_exploded_rows_get_unique_addresses(spark):
    exploded_df = materialize(spark.range(5)).selectExpr("id", "explode(array(1, 2))")
    assert (
        with_row_addresses(exploded_df).select("block", "position").distinct().count()
        == 10
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    def sample_ids(partitions):
        addressed_df = with_row_addresses(
            create_corpus_df(spark, [(n, "text") for n in range(2000)], partitions)
        )
        return to_sorted_rows(
            sample_documents(addressed_df, [select_ids(addressed_df)], 50, 0).select(
                "doc_id"
            )
        )

    assert sample_ids(1) == sample_ids(5) and len(sample_ids(2)) == 50
