"""Fixed, positional layouts of the freight datasets.

The exports are positional: a file's n-th field is always the same
attribute.  Raw layouts are all text so that dirty values survive the read
and are typed later by explicit rules; hand-off layouts written by the jobs
themselves carry their types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


def _double(*names: str) -> list[StructField]:
    return [StructField(n, DoubleType(), True) for n in names]


WAYBILL_TEXT_COLUMNS = (
    "id",
    "ticket_no",
    "work_date",
    "commodity",
    "commodity_code",
    "origin_bureau",
    "origin_station",
    "dest_bureau",
    "dest_station",
    "shipper",
    "is_turnkey",
)
MEASURES = ("wagons", "tons", "revenue")

# The 14-column waybill export, every field as text.
WAYBILLS_RAW = StructType(_text(*WAYBILL_TEXT_COLUMNS, *MEASURES))

# The 12-column compact export: no ticket number and no working date.
WAYBILLS_COMPACT_RAW = StructType(
    [f for f in WAYBILLS_RAW.fields if f.name not in ("ticket_no", "work_date")]
)

# Gazetteer: station, five descriptive columns, city, lng, lat.
GAZETTEER = StructType(
    _text("station", "telegraph_code", "pinyin_code", "station_class", "bureau", "province", "city")
    + _double("lng", "lat")
)

# Hand-reviewed station list.
STATION_REVIEW = StructType(_text("station", "bureau", "city"))

# Hand-supplied coordinates, stored latitude first.
EXTRA_COORDS = StructType(_text("city") + _double("lat", "lng"))

# Station dimension as written by the dimension build: the city's coordinates.
STATION_DIM = StructType(_text("city", "station") + _double("lng", "lat"))

# City-to-city flows, the 11-column hand-off layout.
FLOWS = StructType(
    _text("commodity", "commodity_code", "origin_city")
    + _double("origin_lng", "origin_lat")
    + _text("dest_city")
    + _double("dest_lng", "dest_lat")
    + _text("is_turnkey")
    + [StructField("wagons", IntegerType(), True)]
    + _double("tons")
)

# Flows with the working date appended, the 12-column export layout.
FLOWS_DATED = StructType(FLOWS.fields + _text("work_date"))

# Per-city tonnage as written by the city tonnage reports.
CITY_TONNAGE = StructType(
    _text("city")
    + _double("lng", "lat")
    + [StructField("wagons", LongType(), True)]
    + _double("tons", "revenue")
)
