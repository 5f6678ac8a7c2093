"""Readers and writers of the weather tables."""

from weatherlens.sources.readers import (
    read_city_mapping,
    read_feed,
    read_feed_stream,
    read_observations,
    require_columns,
)
from weatherlens.sources.sinks import query, register_table, write_daily

__all__ = [
    "query",
    "read_city_mapping",
    "read_feed",
    "read_feed_stream",
    "read_observations",
    "register_table",
    "require_columns",
    "write_daily",
]
