"""Readers for the export layouts and the headerless CSV sink."""

from freightflow.sources.readers import (
    read_city_tonnage,
    read_extra_coords,
    read_flows,
    read_gazetteer,
    read_station_dim,
    read_station_review,
    read_waybills,
    read_waybills_compact,
    table_path,
)
from freightflow.sources.sinks import write_csv

__all__ = [
    "read_city_tonnage",
    "read_extra_coords",
    "read_flows",
    "read_gazetteer",
    "read_station_dim",
    "read_station_review",
    "read_waybills",
    "read_waybills_compact",
    "table_path",
    "write_csv",
]
