"""Tests for license notice detection on synthetic text."""

import random

import pyarrow as pa
import pytest

from tallyhouse.llm.license_templates import LICENSE_KEYWORD_PATTERN, TEMPLATES
from tallyhouse.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.support import (
    assert_columns_preserved,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows


def scan_license_notices(*texts):
    return LicenseScanner(TEMPLATES, LICENSE_KEYWORD_PATTERN, 0.8)(
        pa.array(texts)
    ).to_pylist()


@pytest.mark.parametrize("words_before", [0, 60, 120, 125, 245, 251])
def test_identifies_every_template_at_any_offset(words_before):
    cases = [
        (name, template)
        for name, templates in TEMPLATES.items()
        for template in templates
    ]
    texts = [
        f"{generate_text(words_before, n)}\n{template}\n{generate_text(300, n)}"
        for n, (_, template) in enumerate(cases)
    ]
    actual = [
        [
            (
                notice["license"],
                notice["verdict"],
                text[notice["start"] : notice["end"]],
            )
            for notice in notices
        ]
        for text, notices in zip(texts, scan_license_notices(*texts))
    ]
    assert actual == [
        [(name, "exact", template.rstrip("."))] for name, template in cases
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "# UNDER THE APACHE\n# LICENCE (version 2.0)",
            ("Apache-2.0", "exact", [], []),
        ),
        ("Released under CC BY-NC 4.0", ("CC-BY-NC-4.0", "variant", ["licensed"], [])),
        (
            "Licensed under the Apache License, Version 1.1",
            ("Apache-2.0", "altered", ["2.0"], []),
        ),
        (
            TEMPLATES["ISC"][0].replace("is hereby", "is not"),
            ("ISC", "altered", ["hereby"], ["not"]),
        ),
        (
            TEMPLATES["MIT"][0].replace("any person", "anyone"),
            ("MIT", "variant", ["any", "person"], ["anyone"]),
        ),
    ],
)
def test_reports_and_classifies_differences_from_template(text, expected):
    [[notice]] = scan_license_notices(text)
    assert (
        notice["license"],
        notice["verdict"],
        notice["missing"],
        notice["added"],
    ) == expected


@pytest.mark.parametrize(("count", "size"), [(10, 32), (60, 32), (100, 6), (2, 5000)])
def test_detects_every_template_in_high_entropy_text(count, size):
    rng = random.Random(0)

    def generate_checksums():
        # Synthetic checksums made of random hex digits.
        return " ".join(rng.randbytes(size).hex() for _ in range(count))

    cases = [
        (name, template)
        for name, templates in TEMPLATES.items()
        for template in templates
    ]
    texts = [
        f"{generate_checksums()}\n{template}\n{generate_checksums()}"
        for _, template in cases
    ]
    actual = [
        [(notice["license"], notice["verdict"]) for notice in notices]
        for notices in scan_license_notices(*texts)
    ]
    assert actual == [[(name, "exact")] for name, _ in cases]


def test_keyword_alone_is_not_a_notice():
    texts = [
        "A lost driving licence under the bridge.",
        "Ask for permission; copyright is hard.",
        "license " * 999,
    ]
    assert scan_license_notices(*texts) == [[], [], []]


def test_returns_notices_in_text_order_for_each_row(spark):
    multi_notice_text = "All rights reserved. Released under the MIT License. Señor X: all rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (None, multi_notice_text),
        (None, multi_notice_text),
        (3, generate_text(100_000, 1) + " Under the ISC licence"),
    ]
    scanned_df = scan_licenses(with_conflicting_columns(create_corpus_df(spark, rows)))
    expected_licenses = [
        "LicenseRef-All-Rights-Reserved",
        "MIT",
        "LicenseRef-All-Rights-Reserved",
    ]
    assert to_sorted_rows(scanned_df.select("doc_id", "notices.license")) == [
        *[(None, expected_licenses)] * 2,
        (1, []),
        (2, []),
        (3, ["ISC"]),
    ]
    assert_columns_preserved(scanned_df, "notices")


def test_custom_templates_require_keyword_and_ties_resolve_to_first_template(spark):
    documents_df = create_corpus_df(
        spark, [(1, "This page is for members of the guild and nobody else.")]
    )
    templates = dict.fromkeys(
        ["Guild", "Twin"], ["for members of the guild and nobody else"]
    )
    with pytest.raises(ValueError, match="Guild, Twin"):
        scan_licenses(documents_df, templates)
    assert to_sorted_rows(
        scan_licenses(documents_df, templates, "guild").select("notices.license")
    ) == [(["Guild"],)]
