"""Placing waybills in cities: station keys, city reports, the station dimension, flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightflow.operators import curation, geocode
from freightflow.operators.ranking import top_n
from freightflow.plans.tables import (
    CITY_COORDS_SQL,
    CITY_TONNAGE_SQL,
    FLOWS_SQL,
    STATION_DIM_SQL,
    TYPED_COMPACT_SQL,
    TYPED_WAYBILLS_SQL,
    FreightTables,
    gazetteer_key_sql,
    waybill_key_sql,
)
from freightflow.sources.sinks import write_csv


def _ends_sql(source: str, carry: str) -> str:
    return (
        f"SELECT 'origin' AS side, origin_station AS station, {carry} FROM ({source}) "
        f"UNION ALL SELECT 'dest', dest_station, {carry} FROM ({source})"
    )


# DuckDB statements of the same results.
STATION_NAME_KEYS_SQL = (
    f"SELECT id, origin_station, dest_station, {waybill_key_sql('origin_station')} AS origin_key, "
    f"{waybill_key_sql('dest_station')} AS dest_key FROM waybills"
)
GEOCODE_BY_GAZETTEER_SQL = (
    f"WITH e AS ({_ends_sql('SELECT * FROM waybills', 'id')}) "
    f"SELECT e.side, e.id, e.station, {waybill_key_sql('e.station')} AS station_key, g.city, g.lng, g.lat "
    f"FROM e JOIN gazetteer g ON {gazetteer_key_sql('g.station')} = {waybill_key_sql('e.station')}"
)
CITY_TRAFFIC_REPORTS_SQL = (
    f"WITH e AS ({_ends_sql(TYPED_WAYBILLS_SQL, 'wagons, tons, revenue')}), "
    "c AS (SELECT city, avg(lng) AS lng, avg(lat) AS lat FROM gazetteer GROUP BY city), "
    "t AS (SELECT e.side, g.city, sum(wagons)::BIGINT AS total_wagons, sum(tons) AS total_tons, "
    "sum(revenue) AS total_revenue, avg(wagons) AS avg_wagons, avg(tons) AS avg_tons, "
    "avg(revenue) AS avg_revenue FROM e JOIN gazetteer g "
    f"ON {gazetteer_key_sql('g.station')} = {waybill_key_sql('e.station')} GROUP BY e.side, g.city) "
    "SELECT t.*, c.lng, c.lat FROM t JOIN c ON t.city = c.city"
)
CITY_CENTROIDS_SQL = "SELECT city, avg(lng) AS lng, avg(lat) AS lat FROM gazetteer GROUP BY city"
COMPLETE_CITY_COORDS_SQL = CITY_COORDS_SQL
STATION_DIMENSION_BUILD_SQL = STATION_DIM_SQL
GEOCODE_BY_STATION_DIM_SQL = (
    f"WITH e AS ({_ends_sql('SELECT * FROM waybills_compact', 'id')}), d AS ({STATION_DIM_SQL}) "
    f"SELECT e.side, e.id, e.station, {waybill_key_sql('e.station')} AS station_key, d.city, d.lng, d.lat "
    f"FROM e JOIN d ON d.station = {waybill_key_sql('e.station')}"
)
SHIPMENT_POINTS_SQL = (
    f"WITH e AS ({_ends_sql(TYPED_COMPACT_SQL, 'wagons, tons, revenue')}), d AS ({STATION_DIM_SQL}) "
    f"SELECT e.side, {waybill_key_sql('e.station')} AS station, e.wagons, e.tons, e.revenue, d.lng, d.lat "
    f"FROM e JOIN d ON d.station = {waybill_key_sql('e.station')}"
)
CITY_TONNAGE_REPORTS_SQL = CITY_TONNAGE_SQL
CITY_THROUGHPUT_SQL = (
    f"SELECT city, sum(wagons)::BIGINT AS wagons, sum(tons) AS tons, sum(revenue) AS revenue, "
    f"avg(lng) AS lng, avg(lat) AS lat FROM ({CITY_TONNAGE_SQL}) GROUP BY city"
)
TOP_OUTBOUND_CITIES_SQL = (
    "SELECT * FROM (SELECT (row_number() OVER (ORDER BY tons DESC NULLS LAST, city ASC NULLS FIRST, "
    "lng ASC NULLS FIRST, lat ASC NULLS FIRST))::INTEGER AS rank, city, lng, lat, wagons, tons, revenue "
    f"FROM ({CITY_TONNAGE_SQL}) WHERE side = 'origin') WHERE rank <= 20"
)
GEOCODE_FUNNEL_SQL = (
    f"WITH d AS (SELECT DISTINCT * FROM ({STATION_DIM_SQL})) "
    "SELECT 'read' AS stage, count(*) AS n FROM waybills "
    "UNION ALL SELECT 'origin_matched', count(*) FROM waybills w JOIN d ON w.origin_station = d.station "
    f"UNION ALL SELECT 'both_matched', count(*) FROM ({FLOWS_SQL})"
)
GEOCODED_FLOWS_EXPORT_SQL = FLOWS_SQL


def station_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every waybill's id, raw stations and their keys (one direction suffix dropped)."""
    w = geocode.with_station_keys(FreightTables.of(spark, data_dir).waybills())
    return w.select("id", "origin_station", "dest_station", "origin_key", "dest_key")


def geocode_by_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waybill ends matched to gazetteer stations: side, id, station, station_key, city, lng, lat."""
    t = FreightTables.of(spark, data_dir)
    return geocode.geocode_by_gazetteer(t.waybills(), t.gazetteer())


def city_traffic_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Outbound and inbound totals and averages per gazetteer city, with its centroid.

    With ``out_dir`` four headerless CSV reports are written -
    ``outbound_totals``, ``inbound_totals``, ``outbound_averages`` and
    ``inbound_averages`` - each sorted by its revenue figure descending.
    """
    t = FreightTables.of(spark, data_dir)
    traffic = geocode.city_traffic(t.typed_waybills(), t.gazetteer())
    if out_dir:
        cached = traffic.cache()
        try:
            for side, label in (("origin", "outbound"), ("dest", "inbound")):
                rows = cached.filter(F.col("side") == side)
                for kind, cols in (
                    ("totals", ["total_wagons", "total_tons", "total_revenue"]),
                    ("averages", ["avg_wagons", "avg_tons", "avg_revenue"]),
                ):
                    write_csv(
                        rows.select("city", *cols, "lng", "lat"),
                        f"{out_dir}/{label}_{kind}",
                        order_by=[F.col(cols[2]).desc_nulls_last(), F.col("city").asc()],
                    )
        finally:
            cached.unpersist()
    return traffic


def city_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean lng and lat of each gazetteer city."""
    return geocode.city_centroids(FreightTables.of(spark, data_dir).gazetteer())


def complete_city_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gazetteer centroids plus hand-supplied city coordinates, neither overriding the other."""
    return FreightTables.of(spark, data_dir).city_coords()


def station_dimension_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The station dimension: each reviewed station with its city's coordinate rows.

    With ``out_dir`` the dimension is written as headerless CSV (city,
    station, lng, lat) to ``station_dim`` and the assigned cities without
    usable coordinates to ``cities_missing_coords``, for hand completion.
    """
    t = FreightTables.of(spark, data_dir)
    dim = t.station_dim()
    if out_dir:
        write_csv(dim, f"{out_dir}/station_dim", single_file=False)
        write_csv(
            curation.cities_missing_coords(t.assigned_stations(), t.city_coords()),
            f"{out_dir}/cities_missing_coords",
            order_by=["city"],
        )
    return dim


def geocode_by_station_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact-export waybill ends matched to the station dimension by key."""
    t = FreightTables.of(spark, data_dir)
    return geocode.geocode_by_dim(t.waybills_compact(), t.station_dim()).select(
        "side", "id", "station", "station_key", "city", "lng", "lat"
    )


def shipment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One located, measured point per matched compact-export waybill end."""
    t = FreightTables.of(spark, data_dir)
    return geocode.shipment_points(t.typed_compact(), t.station_dim())


def _city_tonnage(t: FreightTables) -> DataFrame:
    return geocode.city_tonnage(t.typed_compact(), t.station_dim())


def outbound_city_tonnage(t: FreightTables) -> DataFrame:
    """Outbound rows of the city tonnage report: city, lng, lat, wagons, tons, revenue."""
    return (
        _city_tonnage(t)
        .filter(F.col("side") == "origin")
        .select("city", "lng", "lat", "wagons", "tons", "revenue")
    )


def inbound_city_tonnage(t: FreightTables) -> DataFrame:
    """Inbound rows of the city tonnage report: city, lng, lat, wagons, tons, revenue."""
    return (
        _city_tonnage(t)
        .filter(F.col("side") == "dest")
        .select("city", "lng", "lat", "wagons", "tons", "revenue")
    )


def city_tonnage_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Wagons, tons and revenue per side and (city, lng, lat) from the compact export.

    With ``out_dir`` the outbound and inbound tables are written as
    headerless CSV (city, lng, lat, wagons, tons, revenue), each sorted by
    tons descending.
    """
    tonnage = _city_tonnage(FreightTables.of(spark, data_dir))
    if out_dir:
        cached = tonnage.cache()
        try:
            for side, label in (("origin", "outbound"), ("dest", "inbound")):
                write_csv(
                    cached.filter(F.col("side") == side).select(
                        "city", "lng", "lat", "wagons", "tons", "revenue"
                    ),
                    f"{out_dir}/{label}",
                    order_by=[F.col("tons").desc_nulls_last(), "city", "lng", "lat"],
                )
        finally:
            cached.unpersist()
    return tonnage


def city_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbound plus inbound freight per city, with the mean of its coordinate rows."""
    return geocode.city_throughput(_city_tonnage(FreightTables.of(spark, data_dir)))


def top_outbound_cities(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` cities sending the most tons, numbered ``rank``."""
    out = outbound_city_tonnage(FreightTables.of(spark, data_dir))
    return top_n(
        out,
        [
            F.col("tons").desc_nulls_last(),
            F.col("city").asc_nulls_first(),
            F.col("lng").asc_nulls_first(),
            F.col("lat").asc_nulls_first(),
        ],
        n,
    )


def geocode_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, rows after matching origins, rows after matching both ends."""
    t = FreightTables.of(spark, data_dir)
    return geocode.geocode_funnel(t.waybills(), t.station_dim_distinct())


def flows(t: FreightTables) -> DataFrame:
    """City-to-city flows: both waybill ends placed by raw name in the deduplicated dimension."""
    return geocode.geocode_both_ends(t.typed_waybills(), t.station_dim_distinct())


def geocoded_flows_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, single_file: bool = False
) -> DataFrame:
    """City-to-city flows with coordinates and working date (the 12-column flows layout).

    With ``out_dir`` the flows are written as headerless CSV to ``flows``,
    one part file per partition in one folder (``single_file`` writes one
    file, for small runs only: it sends every flow through one task), and
    the matching funnel to ``funnel``.
    """
    t = FreightTables.of(spark, data_dir)
    result = flows(t)
    if out_dir:
        write_csv(result, f"{out_dir}/flows", single_file=single_file)
        write_csv(
            geocode.geocode_funnel(t.waybills(), t.station_dim_distinct()), f"{out_dir}/funnel"
        )
    return result
