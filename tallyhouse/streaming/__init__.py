"""Structured Streaming jobs that incrementally update warehouse tables from file sources.

The exported jobs process the new data in a raw table and then stop. The underlying functions accept
any streaming DataFrame and can run continuously.
"""

from tallyhouse.streaming.activity import stream_user_date_lists, stream_user_devices
from tallyhouse.streaming.games import stream_game_fact
from tallyhouse.streaming.traffic import (
    stream_event_dedupe,
    stream_host_activity_reduced,
    stream_host_daily_close,
)

__all__ = [
    "stream_event_dedupe",
    "stream_game_fact",
    "stream_host_activity_reduced",
    "stream_host_daily_close",
    "stream_user_date_lists",
    "stream_user_devices",
]
