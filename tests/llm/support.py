"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an el ir on us".split()
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """row file position block box fingerprint content keeper copies kept keep_id size digest node hub
    first origin ticket cut epochs epoch weight number rank start shard slot draw score notices n_tokens key at
    _range _metadata a.b""".split()


def words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    tokens = words(num_words, seed)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows).repartition(partitions)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def assert_columns_preserved(rows: DataFrame, *overwritten_cols: str) -> None:
    """Assert each ``with_conflicting_columns`` column appears once and exactly ``overwritten_cols`` changed."""
    actual = rows.toArrow()
    assert actual.num_rows and all(
        actual.column_names.count(name) == 1 for name in CONFLICTING_COLUMN_NAMES
    )
    assert {
        name
        for name in CONFLICTING_COLUMN_NAMES
        if actual[name].to_pylist() != [name] * len(actual)
    } == set(overwritten_cols)


def get_tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(os.environ["TOKENIZER_DIR"], name))


# Texts on which tokenizers tend to disagree.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " " * 37 + "indented\tand  spaced \r\n\x0b\x0c",
    "<s>special</s> <unk> <0x41> <|endoftext|>strings<|startoftext|>",
    "It's 12,345.6 o'clock; they'd 've",
    "ΟΔΟΣ İstanbul straße é ́ ﬁ no break wide\x1c\x85",
    "星帆 \U0001f600\U0001f9ea\U0010fffd ▁marker▁▁ \x00",
    "a" * 3000,
]
