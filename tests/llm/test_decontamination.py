"""Tests for decontamination, using synthetic benchmark items embedded in documents."""

from tallyhouse.llm.decontamination import decontaminate, find_leaks, flag_leaks
from tests.llm.support import (
    assert_columns_preserved,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, to_sorted_rows

WORD_PROBLEM_TEMPLATE = (
    "{0} walks {2} {4} to the lake and {1} walks {3} {5} to the same lake. If {6} rests on {8} way after {7} {9}, "
    "how much farther does {10} have to walk than {11}?"
)
ORIGINAL_PROBLEM = WORD_PROBLEM_TEMPLATE.format(
    "Ann", "Bo", 5, 8, "miles", "miles", "Ann", 5, "her", "miles", "Bo", "Ann"
)
SHORT_QUESTION = "Which river flows past Old Mill?"
NUMERIC_TEXT = "2 3 5 7 11 13 17 19 23 29 31 37 41 43"
PASSAGE = generate_text(50, 77)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_PROBLEM),
    (1, ORIGINAL_PROBLEM),
    (2, SHORT_QUESTION),
    (3, NUMERIC_TEXT),
    (None, PASSAGE),
    (5, None),
    (6, ""),
    (7, "Yes or no"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, "item_id bigint, text string", items)


def test_matches_items_only_with_consistent_parameter_substitutions(spark):
    leak_cases = [
        (ORIGINAL_PROBLEM, 1, 0),
        (ORIGINAL_PROBLEM.upper().replace(" ", "\n").replace(",", " ;"), 1, 0),
        (
            WORD_PROBLEM_TEMPLATE.format(
                "Raj",
                "Ann",
                "2.5",
                "nine",
                "km",
                "km",
                "Raj",
                "2.5",
                "his",
                "km",
                "Ann",
                "Raj",
            ),
            1,
            5,
        ),
        (
            WORD_PROBLEM_TEMPLATE.format(
                "Ann", "Bo", 1, 8, "foot", "feet", "Ann", 1, "her", "foot", "Bo", "Ann"
            ),
            1,
            2,
        ),
        ("Which river flows past New Town?", 2, 2),
        (NUMERIC_TEXT, 3, 0),
        (" ".join(PASSAGE.split()[10:23]), None, 0),
    ]
    clean_texts = [
        WORD_PROBLEM_TEMPLATE.format(
            "Raj", "Eve", 2, 9, "km", "cups", "Tom", 7, "his", "days", "Joe", "Kim"
        ),
        WORD_PROBLEM_TEMPLATE.format(
            "Raj", "Raj", 2, 9, "km", "km", "Raj", 7, "his", "km", "Raj", "Raj"
        ),
        "1 4 9 16 25 36 49 64 81 100 121 144 169 196",
        " ".join(PASSAGE.split()[10:22]),
        "Which road leads past Old Mill?",
        "Yes or no",
    ]
    texts = [
        f"{generate_text(18, n)} {text} {generate_text(20, -n - 99)}"
        for n, text in enumerate([row[0] for row in leak_cases] + clean_texts)
    ]
    leaks_df = find_leaks(create_corpus_df(spark, enumerate(texts)), benchmark(spark))
    assert to_sorted_rows(
        leaks_df.select("doc_id", "item_id", "changed_slots", "first_token")
    ) == [
        (n, item_id, changed_slots, 18)
        for n, (_, item_id, changed_slots) in enumerate(leak_cases)
    ]


def test_matches_parameter_heavy_questions_but_not_placeholders_alone(spark):
    race_template = (
        "{} runs {} km in {} minutes and {} runs {} km in {} minutes. Who is faster?"
    )
    mean_template = "What is the mean of {}?"
    other_numbers = " ".join(map(str, range(50, 64)))
    items = [
        (1, race_template.format("Ann", 5, 30, "Bo", 8, 50)),
        (2, mean_template.format(NUMERIC_TEXT)),
    ]
    texts = [
        race_template.format("Raj", 7, 40, "Eve", 9, 55),
        race_template.format("Raj", 7, 40, "meanwhile Eve", 9, 55),
        mean_template.format(other_numbers),
        NUMERIC_TEXT.replace("43", "44"),
        other_numbers,
        f"a list of {other_numbers}",
        f"What is the mean of 70 80 90? {generate_text(30, 1)} {other_numbers}",
    ]
    leaks_df = find_leaks(
        create_corpus_df(spark, enumerate(texts)), benchmark(spark, items)
    )
    assert to_sorted_rows(leaks_df.select("doc_id", "item_id", "matched_tokens")) == [
        (0, 1, 18),
        (1, 1, 18),
        (2, 2, 19),
        (3, 2, 13),
    ]


def test_matches_across_inserted_text_but_not_across_documents(spark):
    prefix = " ".join(PASSAGE.split()[:9])
    suffix = " ".join(PASSAGE.split()[9:18])
    documents_df = create_corpus_df(
        spark,
        [(1, f"{prefix} (as they say) {suffix}"), (2, prefix), (3, suffix)],
        partitions=1,
    )
    assert to_sorted_rows(
        find_leaks(documents_df, benchmark(spark)).select("doc_id", "matched_tokens")
    ) == [(1, 18)]


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark):
    clean_rows = [(None, None), (1, ""), (2, "Nothing here."), (2, "Nothing here.")]
    contaminated_rows = [
        (None, SHORT_QUESTION),
        (2, f"{SHORT_QUESTION} {ORIGINAL_PROBLEM} {SHORT_QUESTION}"),
        (3, f"{generate_text(100_000, 5)} {PASSAGE}"),
    ]
    documents_df = with_conflicting_columns(
        create_corpus_df(spark, clean_rows + contaminated_rows)
    )
    flagged_df = flag_leaks(
        documents_df, with_conflicting_columns(benchmark(spark))
    ).select("doc_id", "contaminated", "n_items")
    assert to_sorted_rows(flagged_df) == [
        (None, False, 0),
        (None, True, 1),
        (1, False, 0),
        *[(2, False, 0)] * 2,
        (2, True, 2),
        (3, True, 1),
    ]
    decontaminated_df = decontaminate(documents_df, benchmark(spark))
    assert to_sorted_rows(decontaminated_df.select("doc_id", "text")) == clean_rows
    assert_columns_preserved(decontaminated_df)


def test_empty_benchmark_keeps_all_documents(spark):
    assert (
        decontaminate(
            create_corpus_df(spark, [(1, ORIGINAL_PROBLEM)]), benchmark(spark, [])
        ).count()
        == 1
    )
