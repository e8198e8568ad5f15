"""Schemas of the raw tables, with columns in table order. All columns are nullable."""

from collections.abc import Mapping

# Integer statistics in a box-score row.
BOX_SCORE_STAT_COLUMNS = (
    "fgm",
    "fga",
    "fg3m",
    "fg3a",
    "ftm",
    "fta",
    "oreb",
    "dreb",
    "reb",
    "ast",
    "stl",
    "blk",
    "turnovers",
    "pf",
    "pts",
    "plus_minus",
)

# Source tables used to build the warehouse. A text delivery may contain rows for any of them.
SOURCE_TABLES = {
    "web_events": {
        "user_id": "bigint",
        "device_id": "bigint",
        "host": "string",
        "event_time": "timestamp_ntz",
        "url": "string",
        "received_at": "timestamp_ntz",
    },
    "devices": {"device_id": "bigint", "browser_type": "string", "os_type": "string"},
    "actor_films": {
        "actor": "string",
        "actorid": "string",
        "film": "string",
        "film_year": "int",
        "votes": "int",
        "rating": "double",
        "filmid": "string",
    },
    "games": {
        "game_id": "bigint",
        "game_date_est": "date",
        "season": "int",
        "home_team_id": "bigint",
    },
    "game_details": {
        "game_id": "bigint",
        "team_id": "bigint",
        "player_id": "bigint",
        "player_name": "string",
        "start_position": "string",
        "comment_text": "string",
        "min_text": "string",
        **dict.fromkeys(BOX_SCORE_STAT_COLUMNS, "int"),
    },
    "teams": {
        "team_id": "bigint",
        "city": "string",
        "nickname": "string",
        "arena": "string",
    },
}

# Tables imported from external systems.
IMPORT_TABLES = {
    "device_activity_import": {
        "user_id": "bigint",
        "device_activity_datelist": "string",
    },
    "actor_history_import": {
        "actorid": "string",
        "actor_name": "string",
        "quality_class": "string",
        "is_active": "boolean",
        "start_date": "int",
        "end_date": "int",
        "current_year": "int",
    },
    "dump_lines": {
        "line_id": "bigint",
        "target_table": "string",
        "line_text": "string",
    },
}

RAW_TABLES = SOURCE_TABLES | IMPORT_TABLES


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
