"""Tests for cumulative date lists, activity bitmaps, activity maps and reduced fact arrays."""

from datetime import date

import pytest

from tallyhouse.operators.activity_maps import (
    explode_activity_map,
    activity_vector,
    build_activity_map,
    merge_activity_map,
)
from tallyhouse.operators.bitmaps import activity_bitmap, activity_flags
from tallyhouse.operators.date_lists import (
    HOST_DATES,
    USER_DATES,
    backfill_dates,
    cumulate_host_dates,
    cumulate_user_dates,
    date_spine,
    snapshot_lookup,
)
from tallyhouse.operators.reduced import reduce_month_step, sum_positions
from tallyhouse.plans.daily import load_daily_date_lists, seed_dates
from tallyhouse.plans.model import HOST_MONTHS, HOSTS, USER_DEVICES, USERS
from tallyhouse.sources.raw import load_events
from tallyhouse.sources.schemas import to_ddl
from tests.support import assert_same_rows, create_df, jan, to_sorted_rows

DAILY_ACTIVITY_SCHEMA = (
    "host_name string, visit_date date, hits bigint, unique_visitors bigint"
)


def maps(spark, activity_by_user):
    rows = [
        (
            user_id,
            [
                (browser, [jan(day) for day in days])
                for browser, days in days_by_browser.items()
            ],
        )
        for user_id, days_by_browser in activity_by_user.items()
    ]
    return create_df(spark, to_ddl(USER_DEVICES.columns), rows)


def test_anonymous_hit_counts_for_host_only(spark):
    events = create_df(
        spark, "user_id bigint, host string, event_date date", [(None, "h", jan(1))]
    )
    assert (
        to_sorted_rows(
            cumulate_user_dates(
                create_df(spark, to_ddl(USERS.columns), []), events, jan(1)
            )
        )
        == []
    )
    assert to_sorted_rows(
        cumulate_host_dates(create_df(spark, to_ddl(HOSTS.columns), []), events, jan(1))
    ) == [("h", [jan(1)], jan(1))]


@pytest.mark.parametrize(("spec", "layout"), [(USERS, USER_DATES), (HOSTS, HOST_DATES)])
def test_daily_loads_match_backfill(spark, odd_dir, stored, spec, layout):
    events = load_events(spark, odd_dir)
    table = stored(spec)
    seed_dates(table, events, layout, jan(1))
    for day in (2, 3, 4, 4):
        load_daily_date_lists(table, events, layout, jan(day))
    assert_same_rows(table.read(), backfill_dates(events, layout, jan(1), jan(4)))


def test_bitmaps_and_flags(spark):
    cases = [
        ([jan(19), jan(30), jan(31)], 3221749760, True, True, True),
        ([jan(25)], 33554432, True, True, False),
        ([jan(24)], 16777216, True, False, False),
        ([jan(1), jan(1)], 2, True, False, False),
        (
            [date(2022, 11, 28), date(2022, 12, 31), date(2023, 2, 1)],
            0,
            False,
            False,
            False,
        ),
    ]
    snapshot = create_df(spark, "dates array<date>", [case[:1] for case in cases])
    assert_same_rows(
        activity_flags(activity_bitmap(snapshot, "dates", jan(1), jan(31))), cases
    )


def test_bitmap_window_must_be_1_to_32_days(spark):
    snapshot = create_df(spark, "dates array<date>", [([date(2022, 12, 31)],)])
    assert (
        activity_bitmap(snapshot, "dates", date(2022, 12, 31), jan(31))
        .first()
        .activity_bits
        == 1
    )
    for start in (date(2022, 12, 30), date(2023, 2, 1)):
        with pytest.raises(ValueError, match="1 to 32 days"):
            activity_bitmap(snapshot, "dates", start, jan(31))


def test_date_spine_is_inclusive_and_empty_for_reversed_range(spark):
    assert to_sorted_rows(date_spine(spark.range(1), jan(1), jan(2))) == [
        (0, jan(1)),
        (0, jan(2)),
    ]
    assert to_sorted_rows(date_spine(spark.range(1), jan(2), jan(1))) == []


def test_snapshot_lookup_filters_by_optional_date_and_keys(spark):
    max_bigint = 2**63 - 1
    table = create_df(
        spark,
        "id bigint, day date",
        [(key, jan(day)) for key in (max_bigint - 1, max_bigint) for day in (1, 2)],
    )
    keys = create_df(spark, "id bigint", [(max_bigint,), (max_bigint,), (None,)])
    assert snapshot_lookup(table, "id", "day").count() == 4
    assert to_sorted_rows(snapshot_lookup(table, "id", "day", at=jan(2))) == [
        (max_bigint - 1, jan(2)),
        (max_bigint, jan(2)),
    ]
    assert to_sorted_rows(snapshot_lookup(table, "id", "day", keys=[max_bigint])) == [
        (max_bigint, jan(1)),
        (max_bigint, jan(2)),
    ]
    assert to_sorted_rows(snapshot_lookup(table, "id", "day", jan(1), keys)) == [
        (max_bigint, jan(1))
    ]


def test_activity_map_excludes_null_users_unknown_devices_and_null_browsers(spark):
    events = create_df(
        spark,
        "user_id int, device_id int, event_date date",
        [(None, 1, jan(1)), (1, 9, jan(2)), (1, 2, jan(3)), (1, 1, jan(4))],
    )
    devices = create_df(
        spark,
        "device_id int, browser_type string",
        [(1, "a"), (1, "a"), (1, "b"), (2, None)],
    )
    assert to_sorted_rows(
        explode_activity_map(build_activity_map(events, devices))
    ) == [(1, "a", [jan(4)]), (1, "b", [jan(4)])]


def test_merge_unions_dates_and_preserves_unchanged_browsers_and_users(spark):
    state = maps(spark, {1: {"a": [1, 2], "b": [3]}, 2: {"a": [9]}})
    delta = maps(spark, {1: {"a": [2, 4], "c": [5]}, 3: {"": [7]}})
    expected = maps(
        spark, {1: {"a": [1, 2, 4], "b": [3], "c": [5]}, 2: {"a": [9]}, 3: {"": [7]}}
    )
    assert_same_rows(merge_activity_map(state, delta), expected)


def test_merge_is_idempotent_commutative_and_associative(spark):
    x = maps(spark, {1: {"a": [5]}})
    y = maps(spark, {1: {"a": [1], "A": [2]}, 2: {"b": [1]}})
    z = maps(spark, {2: {"b": [1, 3]}})
    merge = merge_activity_map
    assert_same_rows(merge(y, y), y)
    assert_same_rows(merge(x, y), merge(y, x))
    assert_same_rows(merge(merge(x, y), z), merge(x, merge(y, z)))


def test_activity_vector_has_one_entry_per_day_across_browsers(spark):
    vector = activity_vector(
        maps(spark, {123: {"a": [19, 30], "b": [30, 31]}}), jan(1), jan(31)
    )
    assert to_sorted_rows(vector) == [
        (123, [int(day in (19, 30, 31)) for day in range(1, 32)])
    ]


@pytest.mark.parametrize(
    ("before", "day", "metrics", "after"),
    [
        pytest.param(
            None, 3, (5, 2), ([0, 0, 5], [0, 0, 2]), id="a new host gets leading zeros"
        ),
        pytest.param(
            ([0, 0, 5], [0, 0, 2]),
            4,
            None,
            ([0, 0, 5, 0], [0, 0, 2, 0]),
            id="an idle day is zero",
        ),
        pytest.param(
            ([0, 0, 5, 0], [0, 0, 2, 0]),
            3,
            (6, 3),
            ([0, 0, 6, 0], [0, 0, 3, 0]),
            id="a reload replaces",
        ),
        pytest.param(
            ([1, 5], [1, 2]),
            2,
            None,
            ([1, 0], [1, 0]),
            id="a reload clears withdrawn hits",
        ),
        pytest.param(
            ([0, 5], [0, 2]), 2, None, None, id="a host left without hits is dropped"
        ),
    ],
)
def test_reduce_month_step(spark, before, day, metrics, after):
    state = create_df(
        spark, to_ddl(HOST_MONTHS.columns), [("h", jan(1), *before)] if before else []
    )
    daily = create_df(
        spark, DAILY_ACTIVITY_SCHEMA, [("h", jan(day), *metrics)] if metrics else []
    )
    assert to_sorted_rows(reduce_month_step(state, daily, "host_name", jan(day))) == (
        [("h", jan(1), *after)] if after else []
    )


def test_sum_positions_returns_null_for_index_missing_from_all_rows(spark):
    df = create_df(spark, "id int, slots array<int>", [(1, [1, 2]), (1, [3])])
    assert to_sorted_rows(sum_positions(df, ["id"], "slots", 3)) == [(1, [4, 2, None])]
