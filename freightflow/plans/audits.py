"""Audits of the station lists and the waybill exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightflow.operators import audits, curation
from freightflow.plans.tables import (
    CITY_COORDS_SQL,
    STATION_DIM_SQL,
    TYPED_WAYBILLS_SQL,
    FreightTables,
    gazetteer_key_sql,
    waybill_key_sql,
)
from freightflow.sources.sinks import write_csv

# DuckDB statements of the same results.
CITIES_MISSING_COORDS_SQL = (
    "SELECT DISTINCT coalesce(a.city, c.city) AS city, c.lat, c.lng "
    "FROM (SELECT city FROM station_review WHERE city IS NOT NULL) a "
    f"FULL OUTER JOIN ({CITY_COORDS_SQL}) c ON a.city = c.city WHERE c.lat IS NULL"
)
COMBINED_STATION_LIST_SQL = (
    f"SELECT {gazetteer_key_sql('station')} AS station, city, lng, lat FROM gazetteer "
    f"UNION ALL SELECT station, city, lng, lat FROM ({STATION_DIM_SQL})"
)
STATION_DIM_DUPLICATES_SQL = (
    f"SELECT city, station, count(*) AS n FROM (SELECT DISTINCT * FROM ({STATION_DIM_SQL})) "
    "GROUP BY city, station"
)
STATION_DIM_DUPLICATE_SUMMARY_SQL = (
    "SELECT count(*) AS rows, count(DISTINCT (city, station)) AS pairs "
    f"FROM (SELECT DISTINCT * FROM ({STATION_DIM_SQL}))"
)
STATION_MATCH_CHECKLIST_SQL = (
    "WITH e AS (SELECT origin_station AS station, origin_bureau AS bureau FROM waybills "
    "UNION ALL SELECT dest_station, dest_bureau FROM waybills) "
    "SELECT DISTINCT e.station, e.bureau, g.city FROM e LEFT JOIN gazetteer g "
    f"ON {gazetteer_key_sql('g.station')} = {waybill_key_sql('e.station')} WHERE e.station IS NOT NULL"
)
UNMATCHED_STATION_TRAFFIC_SQL = (
    f"WITH w AS ({TYPED_WAYBILLS_SQL}), d AS ({STATION_DIM_SQL}), "
    "e AS (SELECT 'origin' AS side, origin_station AS station, tons FROM w "
    "UNION ALL SELECT 'dest', dest_station, tons FROM w) "
    "SELECT side, station, count(*) AS waybills, sum(tons) AS tons FROM e "
    "WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.station = e.station) GROUP BY side, station"
)
STATION_KEY_COLLISIONS_SQL = (
    "WITH e AS (SELECT origin_station AS s FROM waybills UNION ALL SELECT dest_station FROM waybills), "
    f"n AS (SELECT s AS raw_station, {waybill_key_sql('s')} AS station_key, count(*) AS waybills "
    "FROM e WHERE s IS NOT NULL GROUP BY s) "
    "SELECT station_key, raw_station, waybills FROM n WHERE station_key IN "
    "(SELECT station_key FROM n GROUP BY station_key HAVING count(*) >= 2)"
)
REPEATED_WAYBILL_IDS_SQL = (
    "WITH r AS (SELECT id, count(*) AS rows FROM waybills GROUP BY id HAVING count(*) > 1), "
    "u AS (SELECT id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM waybills) GROUP BY id) "
    "SELECT r.id, r.rows, u.distinct_rows FROM r JOIN u ON r.id = u.id"
)


def cities_missing_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed cities without a usable coordinate row: (city, lat, lng)."""
    t = FreightTables.of(spark, data_dir)
    return curation.cities_missing_coords(t.assigned_stations(), t.city_coords())


def combined_station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised gazetteer stations and dimension stations in one list, by column name."""
    t = FreightTables.of(spark, data_dir)
    return curation.all_stations(t.gazetteer(), t.station_dim())


def station_dim_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rows per (city, station) of the deduplicated dimension, as n.

    With ``out_dir`` the counts are written largest first to ``counts`` and
    the one-row summary (total rows against distinct pairs) to ``summary``.
    """
    dim = FreightTables.of(spark, data_dir).station_dim()
    counts = curation.station_duplicates(dim)
    if out_dir:
        write_csv(counts, f"{out_dir}/counts", order_by=[F.col("n").desc(), "city", "station"])
        write_csv(curation.station_duplicate_summary(dim), f"{out_dir}/summary")
    return counts


def station_dim_duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: rows of the deduplicated station dimension and its distinct (city, station) pairs.

    Equal numbers mean no station has two coordinate rows.
    """
    return curation.station_duplicate_summary(FreightTables.of(spark, data_dir).station_dim())


def station_match_checklist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Distinct (raw station, bureau, gazetteer city or NULL) over both waybill ends.

    With ``out_dir`` the checklist is written as one headerless CSV file,
    sorted by city with unmatched (NULL) cities first.
    """
    t = FreightTables.of(spark, data_dir)
    checklist = audits.station_match_checklist(t.waybills(), t.gazetteer())
    if out_dir:
        write_csv(
            checklist,
            f"{out_dir}/checklist",
            order_by=[F.col("city").asc_nulls_first(), "station", "bureau"],
        )
    return checklist


def unmatched_station_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waybills and tons per side and raw station that has no dimension row."""
    t = FreightTables.of(spark, data_dir)
    return audits.unmatched_station_traffic(t.typed_waybills(), t.station_dim())


def station_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw station names that share their key with another raw name."""
    return audits.station_key_collisions(FreightTables.of(spark, data_dir).waybills())


def repeated_waybill_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on more than one waybill row, with their number of distinct whole rows."""
    return audits.repeated_waybill_ids(FreightTables.of(spark, data_dir).waybills())


def station_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gazetteer stations one typing error away from each unmatched waybill station name."""
    t = FreightTables.of(spark, data_dir)
    return audits.station_suggestions(t.waybills(), t.gazetteer(with_bureau=True))
