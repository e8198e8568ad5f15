"""Tests for token counts and the token store against the reference tokenizer libraries."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.token_counts import MergeCounter, count_merges, count_tokens
from tallyhouse.llm.token_ids import Encoder
from tallyhouse.llm.token_store import TokenStore, write_token_store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_corpus_df,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, to_sorted_rows


def generate_random_strings(count):
    rng = random.Random(0)
    alphabet = "".join(EDGE_CASE_TEXTS[1:-1])
    return ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(count)]


@pytest.mark.parametrize(
    ("text", "ranks", "merges"),
    [
        ("", {}, 0),
        ("abcd", {"bc": 0, "ab": 1, "cd": 2}, 1),
        ("abcd", {"bc": 2, "ab": 0, "cd": 1, "abcd": 3}, 3),
        ("abcd", {"ab": 0, "bc": 0, "cd": 1}, 2),
        ("aaaaa", {"aa": 0, "aaaa": 1}, 3),
    ],
)
def test_merges_lowest_rank_first_with_leftmost_tiebreak(text, ranks, merges):
    assert count_merges(text, ranks) == merges


def test_token_counts_match_sentencepiece_on_random_texts():
    model_path = get_tokenizer_path("piece_bpe_32k.model")
    texts = generate_random_strings(3000)
    expected = [
        len(token_ids)
        for token_ids in SentencePieceProcessor(model_file=model_path).encode(
            texts, num_threads=1
        )
    ]
    assert (
        MergeCounter(Path(model_path).read_bytes())(pa.array(texts)).to_pylist()
        == expected
    )


def test_counts_tokens_for_every_row_without_shuffle(spark):
    model_path = get_tokenizer_path("piece_bpe_32k.model")
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(150_000, 1)]),
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(create_df(spark, "doc_id bigint, text string", rows)),
        model_path,
    )
    tokenizer = SentencePieceProcessor(model_file=model_path)
    expected = [(doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in rows]
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), expected)
    assert_columns_preserved(counts_df, "n_tokens")
    assert "Exchange" not in get_physical_plan(counts_df)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    df = spark.range(2).selectExpr("IF(id = 0, string(X'61FF62'), 'a�b') AS text")
    (first_count,), (second_count,) = to_sorted_rows(
        count_tokens(df, get_tokenizer_path("piece_bpe_32k.model")).select("n_tokens")
    )
    assert first_count == second_count


def test_rejects_non_bpe_model():
    # Appending these bytes to a serialized model sets the model type in its trainer spec to unigram.
    unigram_model = (
        Path(get_tokenizer_path("piece_bpe_32k.model")).read_bytes()
        + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="byte-pair"):
        MergeCounter(unigram_model).check_model()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer_on_random_texts(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    texts = generate_random_strings(3000)
    token_ids, offsets = Encoder(tokenizer.to_str())(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize(
    ("name", "end_id", "id_type"),
    [("word_bpe_49k.json", 1, "<u2"), ("byte_bpe_50k.json", 70_000, "<u4")],
)
def test_store_writes_tokens_in_order_and_supports_lookup_by_doc_id(
    spark, target, name, end_id, id_type
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(40_000, 0),
        *[generate_text(n, n) for n in range(60)],
    ]
    rows = [((-1) ** n * 2 ** (n % 63) + n, text) for n, text in enumerate(texts)]
    tokens_by_doc = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for doc_id, text in sorted(rows)
    }
    write_token_store(
        with_conflicting_columns(create_corpus_df(spark, rows)),
        target,
        get_tokenizer_path(name),
        end_id,
        keys_per_part=2,
    )

    payload = b"".join(
        path.read_bytes() for path in sorted(Path(target, "payload").iterdir())
    )
    assert np.frombuffer(payload, id_type).tolist() == [
        token for doc_tokens in tokens_by_doc.values() for token in doc_tokens
    ]

    store = TokenStore.open(spark, target)
    assert all(
        store.get(doc_id).tolist() == doc_tokens
        for doc_id, doc_tokens in tokens_by_doc.items()
    )
    assert all(store.get(doc_id) is None for doc_id in range(10_000, 10_200))
    offsets = np.cumsum([0, *map(len, tokens_by_doc.values())])
    expected = [
        (doc_id, offset, len(doc_tokens), np.array(doc_tokens, "<u4").tobytes())
        for (doc_id, doc_tokens), offset in zip(tokens_by_doc.items(), offsets)
    ]
    assert (
        to_sorted_rows(
            store.fetch(
                create_corpus_df(spark, [*rows, *rows[:3], (None, ""), (12_345, "")])
            )
        )
        == expected
    )


def test_store_retains_duplicate_and_null_doc_ids_and_rejects_overwrite(spark, target):
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    a, b, c = (
        Tokenizer.from_file(tokenizer_path).token_to_id(f"{letter}</w>")
        for letter in "abc"
    )
    documents_df = create_corpus_df(spark, [(None, "c"), (5, "b"), (5, "a"), (5, "a")])
    assert write_token_store(documents_df, target, tokenizer_path, 1).get(
        5
    ).tolist() == [a, 1]
    payload = b"".join(
        file.read_bytes() for file in sorted(Path(target, "payload").iterdir())
    )
    assert np.frombuffer(payload, "<u2").tolist() == [a, 1, a, 1, b, 1, c, 1]
    with pytest.raises(FileExistsError):
        write_token_store(documents_df, target, tokenizer_path, 1)
