"""Fuzz the strict parsers against Python's standard parsers with thousands of small mutations of valid input.

The malformed inputs are synthetic.
"""

import math
import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions.parsing import parse_strictly
from tallyhouse.sources.json_maps import parse_activity_json
from tests.support import assert_same_rows, create_df, to_sorted_rows, parse_map_strict

DATE_PATTERN = r"\d{4}-\d\d-\d\d"


def generate_mutations(originals, alphabet, count=3000):
    rng, texts = random.Random(7), set(originals)
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randint(0, 1) :]
            )
        texts.add(text)
    return sorted(texts)


def parse_in_python(text, pattern, convert, in_range):
    try:
        value = convert(text) if re.fullmatch(pattern, text, re.ASCII) else None
    except ValueError:
        return None
    return value if value is not None and in_range(value) else None


@pytest.mark.parametrize(
    ("data_type", "originals", "spelling", "convert", "in_range"),
    [
        (
            "int",
            ["2147483647", "-2147483648", "0"],
            r"-?\d+",
            int,
            lambda value: -(2**31) <= value < 2**31,
        ),
        (
            "bigint",
            [str(2**63 - 1), str(-(2**63)), "0" * 30],
            r"-?\d+",
            int,
            lambda value: -(2**63) <= value < 2**63,
        ),
        ("double", ["7.1", "-0.25", "9" * 308], r"-?\d+(\.\d+)?", float, math.isfinite),
        (
            "date",
            ["2024-02-29", "0001-12-31", "1582-10-10"],
            DATE_PATTERN,
            date.fromisoformat,
            bool,
        ),
        (
            "timestamp_ntz",
            ["2023-09-24 02:30:00", "1999-12-31 23:59:59.999999"],
            DATE_PATTERN + r" (?!24)\d\d:\d\d:\d\d(\.\d{1,6})?",
            datetime.fromisoformat,
            bool,
        ),
    ],
    ids=["int", "bigint", "double", "date", "timestamp"],
)
def test_scalar_parsing_matches_python(
    spark, data_type, originals, spelling, convert, in_range
):
    texts = generate_mutations(originals, "0123456789-+.: \neTZd١")
    parsed_df = create_df(spark, "text string", zip(texts)).withColumn(
        "value", parse_strictly(col("text"), data_type)
    )
    assert_same_rows(
        parsed_df,
        [(text, parse_in_python(text, spelling, convert, in_range)) for text in texts],
    )


def test_json_map_parsing_matches_python(spark):
    originals = [
        r'{"a": ["2022-12-01", "2022-02-28"], "\u00e9\"": []}',
        '{"":["2022-11-30"],"":[]}',
        " { } ",
    ]
    texts = generate_mutations(
        originals, ["null", *"{}[],:\"'\\/ \t\n\x0c\x00\x7f\ufeff19ué"]
    )
    parsed_df = create_df(spark, "text string", zip(texts)).withColumn(
        "entries", parse_activity_json(col("text"))
    )
    for text, entries in to_sorted_rows(parsed_df):
        actual = entries and [
            (entry["key"], day) for entry in entries for day in entry["dates"]
        ]
        assert actual == parse_map_strict(text), text
