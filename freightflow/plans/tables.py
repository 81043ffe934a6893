"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightflow.operators.curation import (
    assigned_stations,
    complete_city_coords,
    dedupe_station_dim,
    station_dimension,
)
from freightflow.operators.geocode import city_centroids
from freightflow.operators.ingest import cast_measures
from freightflow.functions.parsing import (
    COMPACT_DATE,
    DASHED_DATE,
    DECIMAL_PATTERN,
    SLASHED_DATE,
    WAGONS_PATTERN,
)
from freightflow.session import materialize
from freightflow.sources import readers


class FreightTables:
    """The freight tables of one folder, read lazily.

    ``fmt`` is the storage format of the folder: ``parquet`` (files named
    ``<table>.parquet``) or ``csv`` (headerless folders named ``<table>``).
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self._station_dim: DataFrame | None = None

    @classmethod
    def of(cls, spark: SparkSession, source: "str | FreightTables") -> "FreightTables":
        """``source`` itself when it already is a ``FreightTables``, else the Parquet folder it names."""
        return source if isinstance(source, FreightTables) else cls(spark, source)

    def path(self, name: str) -> str:
        return readers.table_path(self.data_dir, name, self.fmt)

    def waybills(self) -> DataFrame:
        return readers.read_waybills(self.spark, self.path("waybills"), self.fmt)

    def waybills_compact(self) -> DataFrame:
        return readers.read_waybills_compact(self.spark, self.path("waybills_compact"), self.fmt)

    def gazetteer(self, with_bureau: bool = False) -> DataFrame:
        return readers.read_gazetteer(self.spark, self.path("gazetteer"), self.fmt, with_bureau)

    def station_review(self) -> DataFrame:
        return readers.read_station_review(self.spark, self.path("station_review"), self.fmt)

    def extra_coords(self) -> DataFrame:
        return readers.read_extra_coords(self.spark, self.path("extra_coords"), self.fmt)

    def typed_waybills(self) -> DataFrame:
        return cast_measures(self.waybills())

    def typed_compact(self) -> DataFrame:
        return cast_measures(self.waybills_compact())

    def city_coords(self) -> DataFrame:
        return complete_city_coords(city_centroids(self.gazetteer()), self.extra_coords())

    def assigned_stations(self) -> DataFrame:
        return assigned_stations(self.station_review())

    def station_dim(self) -> DataFrame:
        """The station dimension, built once per instance and checkpointed.

        It is small (reviewed stations times their city's coordinate rows)
        and a job joins it several times, so it is materialised once.
        """
        if self._station_dim is None:
            self._station_dim = materialize(
                station_dimension(self.station_review(), self.gazetteer(), self.extra_coords())
            )
        return self._station_dim

    def station_dim_distinct(self) -> DataFrame:
        return dedupe_station_dim(self.station_dim())


# DuckDB statements that state the same results as the jobs, over the input
# tables registered as views under their names.  The fragments below are
# common table expressions shared by the per-report statements in the other
# plan modules; each report's statement sits beside its job.

# Rule W (wagons) and rule D (tons, revenue) applied to a text column.
# The same patterns serve both engines: the JVM's and DuckDB's regular
# expressions agree on every construct used in them.
_W = WAGONS_PATTERN
_D = DECIMAL_PATTERN


def wagons_sql(col: str) -> str:
    """DuckDB form of rule W on a text column."""
    return (
        f"CASE WHEN regexp_matches({col}, '{_W}') "
        f"THEN TRY_CAST(regexp_extract({col}, '{_W}', 1) AS INTEGER) END"
    )


def decimal_sql(col: str) -> str:
    """DuckDB form of rule D on a text column."""
    return (
        f"CASE WHEN regexp_matches({col}, '{_D}') "
        f"THEN TRY_CAST(regexp_extract({col}, '{_D}', 1) AS DOUBLE) END"
    )


def _typed_sql(table: str, text_columns: str) -> str:
    return (
        f"SELECT {text_columns}, {wagons_sql('wagons')} AS wagons, {decimal_sql('tons')} AS tons, "
        f"{decimal_sql('revenue')} AS revenue FROM {table}"
    )


# The waybill export with its measures typed.
TYPED_WAYBILLS_SQL = _typed_sql(
    "waybills",
    "id, ticket_no, work_date, commodity, commodity_code, origin_bureau, origin_station, "
    "dest_bureau, dest_station, shipper, is_turnkey",
)

# The compact export with its measures typed.
TYPED_COMPACT_SQL = _typed_sql(
    "waybills_compact",
    "id, commodity, commodity_code, origin_bureau, origin_station, dest_bureau, dest_station, "
    "shipper, is_turnkey",
)


def work_day_sql(col: str) -> str:
    """DuckDB form of the working day of a text column."""

    def form(pattern: str) -> str:
        ymd = (
            f"regexp_extract({col}, '{pattern}', 1) || '-' || lpad(regexp_extract({col}, '{pattern}', 2), 2, '0') "
            f"|| '-' || lpad(regexp_extract({col}, '{pattern}', 3), 2, '0')"
        )
        return f"CASE WHEN regexp_matches({col}, '{pattern}') THEN TRY_CAST({ymd} AS DATE) END"

    return (
        "coalesce("
        + ", ".join(form(p) for p in (DASHED_DATE, COMPACT_DATE, SLASHED_DATE))
        + ")"
    )


def waybill_key_sql(col: str) -> str:
    """DuckDB form of the waybill station key: one final direction, border, quote or comma dropped."""
    return f"regexp_replace({col}, '[东西南北境'',]$', '')"


def gazetteer_key_sql(col: str) -> str:
    """DuckDB form of the gazetteer key: one final 站 or quote dropped."""
    return f"regexp_replace({col}, '[站'']$', '')"


# City coordinate rows: gazetteer centroids plus hand-supplied rows.
CITY_COORDS_SQL = (
    "SELECT city, avg(lng) AS lng, avg(lat) AS lat FROM gazetteer GROUP BY city "
    "UNION ALL SELECT city, lng, lat FROM extra_coords"
)

# The station dimension: every reviewed station with a city, once per coordinate row of its city.
STATION_DIM_SQL = (
    f"SELECT r.city, r.station, c.lng, c.lat FROM station_review r "
    f"JOIN ({CITY_COORDS_SQL}) c ON r.city = c.city WHERE r.city IS NOT NULL"
)

# City-to-city flows: raw station names matched against the deduplicated dimension.
FLOWS_SQL = (
    f"WITH w AS ({TYPED_WAYBILLS_SQL}), d AS (SELECT DISTINCT * FROM ({STATION_DIM_SQL})) "
    "SELECT w.commodity, w.commodity_code, o.city AS origin_city, o.lng AS origin_lng, "
    "o.lat AS origin_lat, t.city AS dest_city, t.lng AS dest_lng, t.lat AS dest_lat, "
    "w.is_turnkey, w.wagons, w.tons, w.work_date "
    "FROM w JOIN d o ON w.origin_station = o.station JOIN d t ON w.dest_station = t.station"
)

# Tons per directed city-to-city lane.
LANES_SQL = (
    f"SELECT origin_city, dest_city, sum(tons) AS tons FROM ({FLOWS_SQL}) GROUP BY origin_city, dest_city"
)

# City tonnage per side and (city, lng, lat) of the compact export through the dimension.
CITY_TONNAGE_SQL = (
    f"WITH w AS ({TYPED_COMPACT_SQL}), d AS ({STATION_DIM_SQL}), "
    f"ends AS (SELECT 'origin' AS side, {waybill_key_sql('origin_station')} AS k, wagons, tons, revenue FROM w "
    f"UNION ALL SELECT 'dest', {waybill_key_sql('dest_station')}, wagons, tons, revenue FROM w) "
    "SELECT side, d.city, d.lng, d.lat, sum(wagons)::BIGINT AS wagons, sum(tons) AS tons, "
    "sum(revenue) AS revenue FROM ends JOIN d ON ends.k = d.station GROUP BY side, d.city, d.lng, d.lat"
)

# Distinct located city points of the dimension.
LOCATED_POINTS_SQL = (
    f"SELECT DISTINCT city, lng, lat FROM ({STATION_DIM_SQL}) WHERE lng IS NOT NULL AND lat IS NOT NULL"
)


def haversine_sql(lng1: str, lat1: str, lng2: str, lat2: str) -> str:
    """DuckDB form of the rounded haversine distance in metres."""
    h = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin(radians({lng2} - {lng1}) / 2), 2))"
    )
    return f"(floor(2 * 6378137.0 * asin(sqrt(least({h}, 1.0))) * 10000 + 0.5) / 10000)"


# Ordered pairs of located points closer than 100 km, by brute force.
RADIUS_PAIRS_SQL = (
    f"WITH p AS ({LOCATED_POINTS_SQL}), d AS (SELECT a.city AS center, a.lng AS center_lng, "
    "a.lat AS center_lat, b.city, b.lng AS city_lng, b.lat AS city_lat, "
    f"{haversine_sql('a.lng', 'a.lat', 'b.lng', 'b.lat')} AS distance_m FROM p a, p b) "
    "SELECT * FROM d WHERE distance_m < 100000"
)

# Neighbourhood pairs whose centre has more than one member.
CITY_GROUPS_SQL = (
    f"WITH pairs AS ({RADIUS_PAIRS_SQL}) SELECT center, city FROM pairs "
    "WHERE center IN (SELECT center FROM pairs GROUP BY center HAVING count(*) > 1)"
)
