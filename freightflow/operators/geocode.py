"""Placing waybill stations in cities.

Three matching conventions exist and each is kept as its own operator:

* gazetteer matching: the waybill key (one direction suffix dropped)
  against the gazetteer key (one 站 dropped), giving station coordinates;
* station-dimension matching: the waybill key against the reviewed
  station names, giving the city's coordinates;
* raw matching: the raw waybill names against the deduplicated dimension,
  used to build city-to-city flows.

Unmatched waybills drop silently in every convention; ``geocode_funnel``
and the audits in ``freightflow.operators.audits`` show the loss.

Both ends of a waybill are handled in one pass: ``waybill_ends`` expands
each row into an origin row and a destination row, so the fact table is
scanned once and joined once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightflow.functions.stations import gazetteer_key, station_key
from freightflow.operators.joins import bounded_broadcast, fits_broadcast, lookup_join

SIDES = ("origin", "dest")


def with_station_keys(waybills: DataFrame) -> DataFrame:
    """Add ``origin_key`` and ``dest_key``: each station name less one suffix."""
    return waybills.withColumns(
        {"origin_key": station_key("origin_station"), "dest_key": station_key("dest_station")}
    )


def waybill_ends(
    waybills: DataFrame, carry: Sequence[str] = (), with_bureau: bool = False
) -> DataFrame:
    """One row per waybill end: side ('origin' or 'dest'), station, and the ``carry`` columns.

    ``with_bureau`` also carries the end's bureau as ``bureau``.  The
    expansion is a generator in the scan's stage; nothing is shuffled.
    """
    ends = []
    for side in SIDES:
        fields = [F.lit(side).alias("side"), F.col(f"{side}_station").alias("station")]
        if with_bureau:
            fields.append(F.col(f"{side}_bureau").alias("bureau"))
        ends.append(F.struct(*fields))
    return waybills.select(F.inline(F.array(*ends)), *carry)


def gazetteer_stations(gazetteer: DataFrame) -> DataFrame:
    """Gazetteer rows as (station, city, lng, lat) with one final 站 or quote dropped."""
    return gazetteer.select(
        gazetteer_key("station").alias("station"), "city", "lng", "lat"
    )


def city_centroids(gazetteer: DataFrame) -> DataFrame:
    """Plain mean of lng and lat over all of a city's gazetteer rows (repeats count)."""
    return gazetteer.groupBy("city").agg(
        F.avg("lng").alias("lng"), F.avg("lat").alias("lat")
    )


def geocode_by_gazetteer(waybills: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Match each waybill end's key to gazetteer keys; one row per match.

    Columns: side, id, station (raw), station_key, city, lng, lat (the
    gazetteer station's own coordinates).  A station listed twice in the
    gazetteer repeats the waybill.
    """
    stations = gazetteer_stations(gazetteer).select(
        F.col("station").alias("gazetteer_key"), "city", "lng", "lat"
    )
    ends = waybill_ends(waybills, carry=["id"]).withColumn("station_key", station_key("station"))
    return lookup_join(ends, stations, ["station_key"], ["gazetteer_key"]).select(
        "side", "id", "station", "station_key", "city", "lng", "lat"
    )


def city_traffic(
    typed_waybills: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Outbound and inbound totals and averages per gazetteer city, with the city's centroid.

    Columns: side, city, total_wagons, total_tons, total_revenue,
    avg_wagons, avg_tons, avg_revenue, lng, lat.  Measures are aggregated
    over joined rows, so a station listed twice counts its waybills twice.
    """
    stations = gazetteer_stations(gazetteer).select(
        F.col("station").alias("gazetteer_key"), "city"
    )
    ends = waybill_ends(typed_waybills, carry=["id", "wagons", "tons", "revenue"]).withColumn(
        "station_key", station_key("station")
    )
    per_city = (
        lookup_join(ends, stations, ["station_key"], ["gazetteer_key"])
        .groupBy("side", "city")
        .agg(
            F.sum("wagons").alias("total_wagons"),
            F.sum("tons").alias("total_tons"),
            F.sum("revenue").alias("total_revenue"),
            F.avg("wagons").alias("avg_wagons"),
            F.avg("tons").alias("avg_tons"),
            F.avg("revenue").alias("avg_revenue"),
        )
    )
    return with_city_coords(per_city, city_centroids(gazetteer)).select(
        "side",
        "city",
        "total_wagons",
        "total_tons",
        "total_revenue",
        "avg_wagons",
        "avg_tons",
        "avg_revenue",
        "lng",
        "lat",
    )


def with_city_coords(stats: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add each city's centroid (lng, lat) to a per-city aggregate; cities without one drop."""
    return stats.join(bounded_broadcast(centroids.select("city", "lng", "lat")), "city")


def geocode_by_dim(waybills: DataFrame, dim: DataFrame, carry: Sequence[str] = ("id",)) -> DataFrame:
    """Match each waybill end's key to station-dimension names; one row per match.

    Columns: side, station (raw), station_key, the ``carry`` columns, and the
    dimension row's city, lng, lat.  The dimension is used as given, so a
    repeated dimension row repeats the waybill.  ``carry`` should include
    the waybill id, which keeps the rows of a hot station apart if the join
    ever has to shuffle.
    """
    stations = dim.select(F.col("station").alias("dim_station"), "city", "lng", "lat")
    ends = waybill_ends(waybills, carry=list(carry)).withColumn(
        "station_key", station_key("station")
    )
    return lookup_join(ends, stations, ["station_key"], ["dim_station"]).drop("dim_station")


def city_tonnage(typed_waybills: DataFrame, dim: DataFrame) -> DataFrame:
    """Wagons, tons and revenue per side and (city, lng, lat) of the matched dimension rows.

    Columns: side, city, lng, lat, wagons, tons, revenue.  NULL coordinates
    group together; repeated rows and repeated matches count each time.
    """
    matched = geocode_by_dim(typed_waybills, dim, carry=("id", "wagons", "tons", "revenue"))
    return matched.groupBy("side", "city", "lng", "lat").agg(
        F.sum("wagons").alias("wagons"),
        F.sum("tons").alias("tons"),
        F.sum("revenue").alias("revenue"),
    )


def city_throughput(tonnage: DataFrame) -> DataFrame:
    """Outbound plus inbound totals per city, with the mean of its coordinate rows.

    Freight within one city is counted at both ends, on purpose: this is
    freight handled, not freight moved.
    """
    return tonnage.groupBy("city").agg(
        F.sum("wagons").alias("wagons"),
        F.sum("tons").alias("tons"),
        F.sum("revenue").alias("revenue"),
        F.avg("lng").alias("lng"),
        F.avg("lat").alias("lat"),
    )


def shipment_points(typed_waybills: DataFrame, dim: DataFrame) -> DataFrame:
    """One located point per matched waybill end: side, station key, measures, lng, lat."""
    matched = geocode_by_dim(typed_waybills, dim, carry=("id", "wagons", "tons", "revenue"))
    return matched.select(
        "side", F.col("station_key").alias("station"), "wagons", "tons", "revenue", "lng", "lat"
    )


def geocode_both_ends(typed_waybills: DataFrame, dim: DataFrame) -> DataFrame:
    """Place both ends of each waybill by raw station name; both ends must match.

    ``dim`` should already be deduplicated.  A station under two cities or
    two coordinate rows multiplies the waybill.  Returns the flows layout:
    commodity, commodity_code, origin_city, origin_lng, origin_lat,
    dest_city, dest_lng, dest_lat, is_turnkey, wagons, tons, work_date.
    """
    return project_flows(placed_waybills(typed_waybills, dim), with_date="work_date" in typed_waybills.columns)


def placed_waybills(typed_waybills: DataFrame, dim: DataFrame) -> DataFrame:
    """The rows of ``geocode_both_ends`` with every column of the waybills, shipper and revenue included."""
    stations = dim.select("station", "city", "lng", "lat")
    origin = stations.select(
        F.col("station").alias("o_station"),
        F.col("city").alias("origin_city"),
        F.col("lng").alias("origin_lng"),
        F.col("lat").alias("origin_lat"),
    )
    dest = stations.select(
        F.col("station").alias("d_station"),
        F.col("city").alias("dest_city"),
        F.col("lng").alias("dest_lng"),
        F.col("lat").alias("dest_lat"),
    )
    w = typed_waybills
    small = fits_broadcast(stations)
    placed = lookup_join(
        lookup_join(w, origin, ["origin_station"], ["o_station"], small=small),
        dest,
        ["dest_station"],
        ["d_station"],
        small=small,
    )
    return placed.drop("o_station", "d_station")


# The flows layout: goods, both placed ends, the flag and the two measures
# kept for lanes; the working date is appended when the export has one.
FLOW_COLUMNS = (
    "commodity",
    "commodity_code",
    "origin_city",
    "origin_lng",
    "origin_lat",
    "dest_city",
    "dest_lng",
    "dest_lat",
    "is_turnkey",
    "wagons",
    "tons",
)


def project_flows(geocoded: DataFrame, with_date: bool = True) -> DataFrame:
    """Project two-ended geocoded waybills to the flows layout.

    Ids, stations, bureaus, shipper and revenue are dropped; ``work_date``
    is kept as the last column when ``with_date`` is set.
    """
    cols = list(FLOW_COLUMNS) + (["work_date"] if with_date else [])
    return geocoded.select(*cols)


def geocode_funnel(waybills: DataFrame, dim: DataFrame) -> DataFrame:
    """Row counts of the raw two-ended matching: read, origin_matched, both_matched.

    Rather than materialising the joins, each waybill looks up how many
    dimension rows carry its origin and destination names; the stage counts
    are sums of those multiplicities, in one pass over the waybills.
    """
    per_station = dim.groupBy("station").agg(F.count(F.lit(1)).alias("matches"))
    o = per_station.select(F.col("station").alias("o_station"), F.col("matches").alias("o_matches"))
    d = per_station.select(F.col("station").alias("d_station"), F.col("matches").alias("d_matches"))
    # The id travels along so that a fallback salt can split a hot station.
    w = waybills.select("id", "origin_station", "dest_station")
    small = fits_broadcast(per_station)
    looked_up = lookup_join(
        lookup_join(w, o, ["origin_station"], ["o_station"], "left", small=small),
        d,
        ["dest_station"],
        ["d_station"],
        "left",
        small=small,
    )
    counts = looked_up.agg(
        F.count(F.lit(1)).alias("read"),
        F.coalesce(F.sum("o_matches"), F.lit(0)).alias("origin_matched"),
        F.coalesce(F.sum(F.col("o_matches") * F.col("d_matches")), F.lit(0)).alias(
            "both_matched"
        ),
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("n"))
                    for s in ("read", "origin_matched", "both_matched")
                ]
            )
        )
    )
