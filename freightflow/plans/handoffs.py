"""Hand-offs between jobs as headerless CSV files, and reading them back.

Jobs hand their results to later jobs as headerless CSV, the exchange
format of the exports.  These jobs write a result to a fresh folder below
the session's shared folder (``spark.checkpoint.dir``) and read it back by
position with the consumer's layout, which also cuts the lineage: the
reader depends on the files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightflow.plans.geocoding import flows, outbound_city_tonnage
from freightflow.plans.tables import CITY_TONNAGE_SQL, FLOWS_SQL, STATION_DIM_SQL, FreightTables
from freightflow.session import new_run_dir
from freightflow.sources import readers
from freightflow.sources.sinks import write_csv

# DuckDB statements of the same results: a round trip returns what was written.
FLOWS_CSV_ROUNDTRIP_SQL = (
    "SELECT commodity, commodity_code, origin_city, origin_lng, origin_lat, dest_city, dest_lng, "
    f"dest_lat, is_turnkey, wagons, tons FROM ({FLOWS_SQL})"
)
STATION_DIM_RELOAD_SQL = STATION_DIM_SQL
CITY_TONNAGE_RELOAD_SQL = (
    f"SELECT city, wagons, tons, revenue, lng, lat FROM ({CITY_TONNAGE_SQL}) WHERE side = 'origin'"
)


def flows_csv_roundtrip(
    spark: SparkSession, data_dir: str, target: str | None = None, single_file: bool = False
) -> DataFrame:
    """Write the 12-column flows as headerless CSV and read them back in 11 columns.

    Flows are fact-sized, so by default every partition writes its own part
    file into the one target folder, which the reader takes back as one
    table; ``single_file`` forces one file for small hand-offs.  The write
    fails if ``target`` already exists.  The trailing working date is
    dropped by the 11-column layout on the way back in.
    """
    target = target or new_run_dir(spark, "flows_csv_roundtrip")
    write_csv(flows(FreightTables.of(spark, data_dir)), target, single_file=single_file)
    return readers.read_flows(spark, target, with_date=False, fmt="csv")


def station_dim_reload(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the station dimension as CSV part files and read the folder back."""
    target = target or new_run_dir(spark, "station_dim_reload")
    write_csv(FreightTables.of(spark, data_dir).station_dim(), target, single_file=False)
    return readers.read_station_dim(spark, target, fmt="csv")


def city_tonnage_reload(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write outbound city tonnage as one CSV file and reload it reordered for clustering."""
    target = target or new_run_dir(spark, "city_tonnage_reload")
    write_csv(outbound_city_tonnage(FreightTables.of(spark, data_dir)), target, single_file=True)
    return readers.read_city_tonnage(spark, target, fmt="csv")
