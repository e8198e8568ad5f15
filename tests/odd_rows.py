"""Generators for small raw tables with nulls, duplicates, ties, skewed keys and boundary values.

All data here, including the malformed text, is synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta

from tallyhouse.sources.schemas import BOX_SCORE_STAT_COLUMNS, SOURCE_TABLES

USERS = [2**63 - 1, 2**63 - 2, -(2**63), 0, *range(1, 37)]
DEVICES = list(range(100, 160))
HOSTS = [
    "",
    " ",
    "a.test",
    "A.TEST",
    " a.test ",
    "www.a.test.",
    "www.a.test:80",
    "b.c.Ü.test",
    "x..",
    "lone",
    "a.test:",
]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
BROWSERS = [
    "Quill",
    "quill",
    "Quill ",
    "",
    'Say "hi"',
    "back\\slash",
    "星帆",
    "line\nbreak",
    "～",
    "\U0001f600",
]
TIERS = ["star", "good", "average", "bad", "Star", ""]
RATINGS = [
    5.9,
    6.0,
    6.1,
    6.9,
    7.0,
    7.1,
    7.9,
    8.0,
    8.1,
    7.000000000000001,
    10.0,
    float("nan"),
    float("inf"),
]
MINUTES = [
    "12:30",
    "7",
    "0:05",
    "100:99",
    "12:",
    ":30",
    "",
    "１２:３０",
    "12:30\n",
    " 5",
    "1:2:3",
    "-4",
]
COMMENTS = [None, None, "", "DNP - rest", "dnp", "DND NWT", "xNWTx"]
INVALID_FIELDS = [
    "",
    " 1",
    "1 ",
    "+1",
    "1.",
    ".5",
    "1e3",
    "١",
    "NaN",
    "1\n",
    "\\n",
    "2147483648",
    "9223372036854775808",
    "-0",
    "007",
    "2023-02-29",
    "0000-01-01",
    "2023-1-5",
    "2023-01-05",
    "2023-01-05 24:00:00",
    "2023-01-05 10:00:60",
    "2023-01-05T10:00:00",
    "2023-01-05 10:00:00.1234567",
    "2023-09-24 02:30:00.5",
    "100%0A\r\n",
    "a\tb",
]
INVALID_MAPS = [
    "",
    " ",
    "null",
    "[]",
    "[{}]",
    "7",
    '{"Quill": null}',
    '{"Quill": "2022-12-01"}',
    '{"Quill": [null]}',
    '{"Quill": [20221201]}',
    '{"Quill": [["2022-12-01"]]}',
    '{"Quill": ["2022-11-31"]}',
    '{"Quill": ["2022-12-1"]}',
    '{"Quill": ["2022-12-01 "]}',
    '{"Quill": ["2022-12-01"]',
    '{"Quill": ["2022-12-01"]} x',
    "{'Quill': ['2022-12-01']}",
    '{"Quill": ["2022-12-01",]}',
    '{"Quill": ["2022-12-01"]}{}',
    '{"Quill": 1, "Quill": ["2022-12-01"]}',
]
EDGE_CASE_MAPS = [
    "{}",
    ' {\n"Empty" : [ ]\t} ',
    '{"Twice": ["2022-12-02"], "Tw\\u0069ce": ["2022-12-01", "2022-12-02"]}',
    '{"Escaped": ["2022\\u002d12-03"]}',
    json.dumps({"Long": ["2022-12-01"] * 20_000}),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every raw table, keyed by table name."""
    rng = random.Random(seed)
    actor_films_by_key = {
        (row["actorid"], row["filmid"]): row
        for row in (_generate_actor_film(rng) for _ in range(420))
    }
    return {
        "web_events": _make_dirty_rows(
            rng,
            [_generate_event(rng) for _ in range(1500)]
            + [_generate_burst_event(rng) for _ in range(60)],
        ),
        "devices": _make_dirty_rows(rng, [_generate_device(rng) for _ in range(80)]),
        "device_activity_import": _make_dirty_rows(rng, _generate_imported_maps(rng)),
        "actor_films": [
            _inject_nulls(rng, row, keep=("actorid", "filmid"))
            for row in actor_films_by_key.values()
        ],
        "actor_history_import": _make_dirty_rows(
            rng, [_generate_actor_history_row(rng) for _ in range(400)]
        ),
        "teams": _make_dirty_rows(rng, [_generate_team(rng) for _ in range(8)]),
        "games": _make_dirty_rows(rng, [_generate_game(rng) for _ in range(70)]),
        "game_details": _make_dirty_rows(
            rng, [_generate_game_detail(rng) for _ in range(900)]
        ),
        "dump_lines": [_generate_dump_line(rng, 3 * index) for index in range(900)],
    }


def _inject_nulls(dice, row, keep=()):
    return {
        column: value if column in keep or dice.random() > 0.07 else None
        for column, value in row.items()
    }


def _make_dirty_rows(dice, rows):
    rows = [
        _inject_nulls(dice, row) for row in rows + dice.choices(rows, k=len(rows) // 8)
    ]
    rows += dice.choices(rows, k=len(rows) // 8)
    dice.shuffle(rows)
    return rows


def _choose_with_skew(dice, values):
    return values[0] if dice.random() < 1 / 3 else dice.choice(values)


def _generate_event(dice):
    user_id = _choose_with_skew(dice, USERS)
    user_index = USERS.index(user_id)
    day = datetime(2022, 12, 10) + timedelta(
        days=dice.randrange(2 * user_index, 2 * user_index + 80 // (1 + user_index % 5))
    )
    event_time = day + timedelta(
        minutes=dice.choice([0, 30, 60, 61, 1410, 1440]),
        microseconds=dice.choice([0, 0, 1, -1]),
    )
    return {
        "user_id": user_id,
        "device_id": DEVICES[user_index + dice.randrange(1 + user_index % 3)],
        "host": _choose_with_skew(dice, HOSTS[user_index % 4 :]),
        "event_time": event_time,
        "url": dice.choice(["", "/", "/a", "/A?q=1"]),
        "received_at": event_time
        + timedelta(days=dice.choice([0, 0, 0, 1, 2, -1, 14, 60])),
    }


def _generate_burst_event(dice):
    return _generate_event(dice) | {
        "host": "burst.test",
        "event_time": datetime(2023, dice.choice([1, 2]), 1, 12),
    }


def _generate_device(dice):
    return {
        "device_id": dice.choice(DEVICES),
        "browser_type": _choose_with_skew(dice, BROWSERS),
        "os_type": dice.choice(["", "os"]),
    }


def _generate_imported_maps(dice):
    def generate_valid_map():
        days = [f"2022-12-{day:02d}" for day in range(1, 26)]
        dates_by_browser = {
            browser: dice.choices(days, k=dice.randrange(4))
            for browser in dice.sample(BROWSERS, 2)
        }
        return json.dumps(dates_by_browser, ensure_ascii=dice.random() < 0.5)

    payloads = 2 * (INVALID_MAPS + EDGE_CASE_MAPS) + [
        generate_valid_map() for _ in range(40)
    ]
    return [
        {
            "user_id": dice.choice([*USERS[::2], 900, 901]),
            "device_activity_datelist": payload,
        }
        for payload in payloads
    ]


def _generate_actor_film(dice):
    film_index = _choose_with_skew(dice, range(110))
    return {
        "actor": dice.choice(["Ann", "ann", "Bo", "", *BROWSERS[-2:]]),
        "actorid": _choose_with_skew(
            dice, ["a", "A", "", *[f"a{index}" for index in range(70)]]
        ),
        "film": dice.choice(["", "Title"]),
        "film_year": 1968 + (film_index + 7) % 24 + (dice.random() < 0.1),
        "votes": dice.choice([0, -5, 10, 10, 2**31 - 1, -(2**31)]),
        "rating": dice.choice(RATINGS),
        "filmid": f"f{film_index}",
    }


def _generate_actor_history_row(dice):
    start_year = dice.randrange(1968, 1991)
    return {
        "actorid": _choose_with_skew(
            dice, ["a", "", "stranger", *[f"a{index}" for index in range(50, 80)]]
        ),
        "actor_name": "Ann",
        "quality_class": dice.choice(TIERS),
        "is_active": dice.random() < 0.5,
        "start_date": start_year,
        "end_date": dice.choice(
            [None, 1988, start_year - 1, start_year, start_year + 2, 2**31 - 1]
        ),
        "current_year": dice.choice([1980, 1988, 1988, 1989, 2**31 - 1]),
    }


def _generate_team(dice):
    return {
        "team_id": dice.randrange(1, 5),
        **{
            column: dice.choice(["", "x", "X"])
            for column in ("city", "nickname", "arena")
        },
    }


def _generate_game(dice):
    game_id = dice.randrange(60)
    return {
        "game_id": game_id,
        "game_date_est": date(2021, 12, 25) + timedelta(days=dice.randrange(14)),
        "season": dice.choice([2020, 2021, 2022, 2023]),
        "home_team_id": dice.choice([game_id % 5, game_id % 5, game_id % 5 + 1, 9]),
    }


def _generate_game_detail(dice):
    game_id = _choose_with_skew(dice, range(60))
    return {
        "game_id": game_id,
        "team_id": game_id % 5 + dice.randrange(3 if game_id % 7 == 0 else 2),
        "player_id": _choose_with_skew(dice, range(12)),
        "player_name": dice.choice(["Cy", "cy", ""]),
        "start_position": dice.choice(["F", "", None]),
        "comment_text": dice.choice(COMMENTS),
        "min_text": dice.choice(MINUTES),
        **{
            column: dice.choice([0, 1, 2] * 12 + [-1, 2**31 - 1])
            for column in BOX_SCORE_STAT_COLUMNS
        },
        "pts": dice.choice([0, 2, 9, 10, 10, 31, -2]),
    }


def _generate_dump_line(dice, line_id):
    row_generators = dict(
        zip(
            SOURCE_TABLES,
            [
                _generate_event,
                _generate_device,
                _generate_actor_film,
                _generate_game,
                _generate_game_detail,
                _generate_team,
            ],
        )
    )
    table_name = dice.choices(list(row_generators), weights=[12, 2, 6, 1, 6, 1])[0]
    row = _inject_nulls(dice, row_generators[table_name](dice))
    fields = [
        "\\N" if row[column] is None else str(row[column])
        for column in SOURCE_TABLES[table_name]
    ]
    if dice.random() < 0.5:
        fields[dice.randrange(len(fields))] = dice.choice(INVALID_FIELDS)
    line_text = dice.choices(
        ["\t".join(fields), "\t".join(fields[1:]), "", None], weights=[30, 1, 1, 1]
    )[0]
    target_table = dice.choices(
        [table_name, table_name.upper(), "", None], weights=[30, 1, 1, 1]
    )[0]
    return {"line_id": line_id, "target_table": target_table, "line_text": line_text}
