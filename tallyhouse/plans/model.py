"""Warehouse data model: schemas, constraints and storage settings for all tables."""

from tallyhouse.functions.tiers import QUALITY_TIERS
from tallyhouse.periods import FIRST_YEAR
from tallyhouse.sources.schemas import (
    BOX_SCORE_STAT_COLUMNS,
    IMPORT_TABLES,
    SOURCE_TABLES,
)
from tallyhouse.sources.tables import TableSpec

_UNKNOWN_TIER = f"quality_class NOT IN {tuple(QUALITY_TIERS)}"

# Films

ACTORS = TableSpec(
    "actors",
    {
        "actorid": "string",
        "actor": "string",
        "films": "array<struct<film:string,votes:int,rating:double,filmid:string>>",
        "quality_class": "string",
        "current_year": "int",
        "is_active": "boolean",
    },
    period="current_year",
    key=("actorid", "current_year"),
    not_null=("actorid", "actor", "current_year"),
    checks={"unknown_tier": _UNKNOWN_TIER},
    bucket_by="actorid",
    compression="zstd",
)

_HISTORY_NOT_NULL = ("actor_name", "start_date", "current_year")
_HISTORY_CHECKS = {
    "unknown_tier": _UNKNOWN_TIER,
    f"start_before_{FIRST_YEAR}": f"start_date < {FIRST_YEAR}",
    "end_before_start": "end_date < start_date",
    "load_before_start": "current_year < start_date",
}

ACTORS_HISTORY = TableSpec(
    "actors_history_scd",
    IMPORT_TABLES["actor_history_import"],
    period="current_year",
    key=("actorid", "start_date", "current_year"),
    not_null=_HISTORY_NOT_NULL,
    checks=_HISTORY_CHECKS,
)

IMPORTED_HISTORY = TableSpec(
    "imported_actor_history",
    {
        name: data_type
        for name, data_type in ACTORS_HISTORY.columns.items()
        if name != "actor_name"
    },
    period="current_year",
)
IMPORTED_HISTORY_QUARANTINE = TableSpec(
    "imported_actor_history_quarantine", ACTORS_HISTORY.columns, period="current_year"
)
CHECKED_HISTORY = TableSpec("checked_actor_history", ACTORS_HISTORY.columns)
CHECKED_HISTORY_QUARANTINE = TableSpec(
    "checked_actor_history_quarantine",
    {**ACTORS_HISTORY.columns, "broken_rules": "array<string>"},
)

# Basketball games

GAME_LINES = TableSpec(
    "game_lines",
    {**SOURCE_TABLES["game_details"], "change_type": "string"},
    key=("game_id", "team_id", "player_id"),
)

GAME_FACT = TableSpec(
    "fct_game_details",
    {
        "game_id": "bigint",
        "dim_game_date": "date",
        "dim_season": "int",
        "dim_team_id": "bigint",
        "dim_player_id": "bigint",
        "dim_player_name": "string",
        "dim_player_start_position": "string",
        "dim_is_playing_at_home": "boolean",
        "dim_did_not_play": "boolean",
        "dim_did_not_dress": "boolean",
        "dim_not_with_team": "boolean",
        "m_minutes": "double",
        **{f"m_{stat}": "int" for stat in BOX_SCORE_STAT_COLUMNS},
        # Raw strings the flags and minutes are parsed from, kept to rank this row against later revisions.
        "source_comment": "string",
        "source_minutes": "string",
    },
    period="dim_season",
    key=("game_id", "dim_team_id", "dim_player_id"),
    not_null=("game_id", "dim_game_date", "dim_team_id", "dim_player_id"),
    few_periods=True,
    compression="zstd",
)
GAME_FACT_QUARANTINE = TableSpec(
    "fct_game_details_quarantine", {**SOURCE_TABLES["game_details"], "reason": "string"}
)
GAME_FACT_DUPLICATES = TableSpec(
    "fct_game_details_repeated_keys",
    {
        "dim_game_date": "date",
        "dim_team_id": "bigint",
        "dim_player_id": "bigint",
        "cnt": "bigint",
    },
)

PLAYERS = TableSpec(
    "players_cumulated",
    {
        "player_id": "bigint",
        "seasons": "array<struct<season:int,games_played:bigint,pts:bigint,reb:bigint,ast:bigint>>",
        "current_season": "int",
        "is_active": "boolean",
        "seasons_idle": "int",
    },
    period="current_season",
    key=("player_id", "current_season"),
    not_null=("player_id", "current_season"),
    bucket_by="player_id",
)

# Web activity

HIT_COLUMNS = {
    name: data_type
    for name, data_type in SOURCE_TABLES["web_events"].items()
    if name != "received_at"
}

WEB_HITS = TableSpec(
    "web_hits",
    {**HIT_COLUMNS, "event_date": "date"},
    period="event_date",
    key=tuple(HIT_COLUMNS),
    compression="zstd",
)
WEB_HITS_QUARANTINE = TableSpec("web_hits_quarantine", SOURCE_TABLES["web_events"])

EVENT_FACT = TableSpec(
    "fct_web_events",
    {
        **WEB_HITS.columns,
        "first_received_at": "timestamp_ntz",
        "copies": "bigint",
        "browser_type": "string",
    },
    period="event_date",
    key=WEB_HITS.key,
    not_null=("event_time",),
)
EVENT_FACT_QUARANTINE = TableSpec(
    "fct_web_events_quarantine", SOURCE_TABLES["web_events"]
)

USERS = TableSpec(
    "users_cumulated",
    {"user_id": "bigint", "dates_active": "array<date>", "user_current_date": "date"},
    period="user_current_date",
    key=("user_id", "user_current_date"),
    not_null=("user_id", "dates_active", "user_current_date"),
    bucket_by="user_id",
)
# A user's current date list is the union of dates_active across their rows in this table.
USER_DATE_LOG = TableSpec(
    "user_date_log", {"user_id": "bigint", "dates_active": "array<date>"}
)

USER_BITMAPS = TableSpec(
    "user_bitmaps",
    {"user_id": "bigint", "activity_bits": "bigint", "as_of_date": "date"},
    period="as_of_date",
    key=("user_id", "as_of_date"),
    bucket_by="user_id",
)

USER_DEVICES = TableSpec(
    "user_devices_cumulated",
    {"user_id": "bigint", "device_activity_datelist": "map<string,array<date>>"},
    key=("user_id",),
    not_null=("user_id",),
    bucket_by="user_id",
)
USER_DEVICES_QUARANTINE = TableSpec(
    "user_devices_quarantine",
    {**IMPORT_TABLES["device_activity_import"], "reason": "string"},
)

HOSTS = TableSpec(
    "hosts_cumulated",
    {
        "host_name": "string",
        "host_activity_datelist": "array<date>",
        "check_current_date": "date",
    },
    period="check_current_date",
    key=("host_name", "check_current_date"),
    not_null=("host_name", "host_activity_datelist", "check_current_date"),
    bucket_by="host_name",
)

HOST_MONTHS = TableSpec(
    "host_activity_reduced",
    {
        "host_name": "string",
        "month_start": "date",
        "hit_array": "array<int>",
        "unique_visitors_array": "array<int>",
    },
    period="month_start",
    key=("host_name", "month_start"),
    not_null=("host_name", "month_start"),
    checks={"unequal_arrays": "size(hit_array) != size(unique_visitors_array)"},
    bucket_by="host_name",
)

HOST_VISITORS = TableSpec(
    "host_daily_visitors",
    {"host_name": "string", "visit_date": "date", "user_id": "bigint"},
    period="visit_date",
)
HOST_SKETCHES = TableSpec(
    "host_daily_sketches",
    {
        "host_name": "string",
        "visit_date": "date",
        "hits": "bigint",
        "visitors": "binary",
    },
    period="visit_date",
    key=("host_name", "visit_date"),
)
HOST_DAILY_CLOSE = TableSpec(
    "host_daily_close",
    {
        "host_name": "string",
        "visit_date": "date",
        "hits": "bigint",
        "anonymous_hits": "bigint",
        "late_hits": "bigint",
        "month_start": "date",
    },
    period="month_start",
    key=("host_name", "visit_date"),
)
LATE_EVENTS = TableSpec("late_web_events", SOURCE_TABLES["web_events"])

# The seven tables populated by a full build.
CORE_TABLES = (
    ACTORS,
    ACTORS_HISTORY,
    GAME_FACT,
    USERS,
    HOSTS,
    USER_DEVICES,
    HOST_MONTHS,
)

# Text file ingestion

RESTORED_TABLES = {
    name: TableSpec(
        f"restored_{name}", {"line_id": "bigint", **columns}, key=("line_id",)
    )
    for name, columns in SOURCE_TABLES.items()
}

_REJECTED_LINE_SCHEMA = {
    **IMPORT_TABLES["dump_lines"],
    "status": "string",
    "bad_column": "string",
}
RESTORE_QUARANTINE = TableSpec("restore_quarantine", _REJECTED_LINE_SCHEMA)
EVENT_FILES_QUARANTINE = TableSpec("event_files_quarantine", _REJECTED_LINE_SCHEMA)
CORRECTIONS_QUARANTINE = TableSpec("game_corrections_quarantine", _REJECTED_LINE_SCHEMA)
DELIVERY_QUARANTINE = TableSpec("delivery_quarantine", _REJECTED_LINE_SCHEMA)

# Amendments to the raw tables: delivered rows and user erasures

DELIVERED_ROWS = {
    name: TableSpec(
        f"delivered_{name}",
        {"delivery": "int", "line_id": "bigint", **SOURCE_TABLES[name]},
    )
    for name in ("actor_films", "game_details", "games", "web_events", "devices")
}
ERASED_USERS = TableSpec(
    "erased_users", {"user_id": "bigint", "erasure": "int"}, key=("user_id",)
)

# Files no longer referenced by a table. They were written by an earlier run, so only their owner may delete them.
SUPERSEDED_FILES = TableSpec(
    "superseded_files", {"table_name": "string", "path": "string"}
)
