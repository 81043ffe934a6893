"""Reading and typing the raw exports and reference lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightflow.operators.curation import assigned_stations
from freightflow.operators.geocode import gazetteer_stations as _gazetteer_stations
from freightflow.functions.parsing import BLANK_PATTERN
from freightflow.operators.ingest import (
    agreed_lines,
    cast_measures,
    clean_fields,
    line_counts,
    lines_by_id,
    measure_rejects,
)
from freightflow.operators.ingest import measure_outliers as _measure_outliers
from freightflow.operators.joins import lookup_join
from freightflow.plans.tables import (
    TYPED_COMPACT_SQL,
    TYPED_WAYBILLS_SQL,
    FreightTables,
    decimal_sql,
    gazetteer_key_sql,
    wagons_sql,
    work_day_sql,
)
from freightflow.session import materialize

# DuckDB statements of the same results.
WAYBILL_INGEST_SQL = TYPED_WAYBILLS_SQL
COMPACT_WAYBILL_INGEST_SQL = TYPED_COMPACT_SQL
MEASURE_PARSE_REJECTS_SQL = " UNION ALL ".join(
    f"SELECT id, '{m}' AS measure, {m} AS raw_text FROM waybills "
    f"WHERE {m} IS NOT NULL AND NOT regexp_matches({m}, '{BLANK_PATTERN}') "
    f"AND ({parse(m)}) IS NULL"
    for m, parse in (("wagons", wagons_sql), ("tons", decimal_sql), ("revenue", decimal_sql))
)
MEASURE_OUTLIERS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS export, id, '{m}' AS measure, {m} AS raw_text, {decimal_sql(m)} AS value, "
    f"{wagons_sql('wagons')} AS wagons, "
    f"{limit}::DOUBLE * CASE WHEN {wagons_sql('wagons')} >= 1 THEN {wagons_sql('wagons')} ELSE 100 END "
    f"AS plausible_max FROM {table} WHERE abs(value) > plausible_max"
    for table in ("waybills", "waybills_compact")
    for m, limit in (("tons", 200), ("revenue", 100_000))
)
GAZETTEER_STATIONS_SQL = (
    f"SELECT {gazetteer_key_sql('station')} AS station, city, lng, lat FROM gazetteer"
)
REVIEWED_STATION_CITIES_SQL = "SELECT station, city FROM station_review WHERE city IS NOT NULL"
SUPPLEMENTARY_CITY_COORDS_SQL = "SELECT city, lng, lat FROM extra_coords"
# Texts without white space at their ends; chr(39) is the stray quote of station names.
_EDGES = "' ' || chr(9) || chr(10) || chr(13)"


def _tidy_sql(col: str) -> str:
    text = f"trim({col}, {_EDGES})"
    if col.endswith("_station"):
        text = f"rtrim({text}, {_EDGES} || chr(39) || ',')"
    elif col.endswith("_bureau"):
        text = f"regexp_replace({text}, '铁路局$', '局')"
    elif col == "is_turnkey":
        text = f"upper({text})"
    return f"nullif({text}, '') AS {col}"


_CLEANED_SQL = (
    f"SELECT id, {_tidy_sql('ticket_no')}, {work_day_sql('day_text')} AS work_day, "
    + ", ".join(
        _tidy_sql(c)
        for c in (
            "commodity",
            "commodity_code",
            "origin_bureau",
            "origin_station",
            "dest_bureau",
            "dest_station",
            "shipper",
            "is_turnkey",
        )
    )
    + f", {wagons_sql('wagons')} AS wagons, {decimal_sql('tons')} AS tons, {decimal_sql('revenue')} AS revenue "
    f"FROM (SELECT *, trim(work_date, {_EDGES}) AS day_text FROM waybills)"
)
CLEAN_WAYBILL_TABLE_SQL = (
    f"SELECT * FROM (SELECT DISTINCT * FROM ({_CLEANED_SQL})) QUALIFY count(*) OVER (PARTITION BY id) = 1"
)


def waybill_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 14-column waybill export with wagons, tons and revenue typed.

    Every row is kept; unparsable measures are NULL.  With ``out_dir`` the
    typed table is also written there as Parquet.
    """
    typed = FreightTables.of(spark, data_dir).typed_waybills()
    if out_dir:
        typed.write.mode("errorifexists").parquet(f"{out_dir}/typed_waybills")
    return typed


def compact_waybill_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12-column compact export with its measures typed."""
    return FreightTables.of(spark, data_dir).typed_compact()


def measure_parse_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure texts that are present but unparsable: id, measure, raw_text.

    With ``out_dir`` the rejects are written as a quarantine table next to
    the typed waybill table, which keeps every row with NULL in place of each
    reject.
    """
    raw = FreightTables.of(spark, data_dir).waybills()
    rejects = measure_rejects(raw)
    if out_dir:
        rejects.write.mode("errorifexists").parquet(f"{out_dir}/measure_rejects")
        cast_measures(raw).write.mode("errorifexists").parquet(f"{out_dir}/typed_waybills")
    return rejects


def measure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of both exports whose tons or revenue are implausible for their wagons.

    One mistyped line can outweigh a whole city's traffic.  The lines are only
    reported; every other report still counts them.
    """
    t = FreightTables.of(spark, data_dir)
    exports = {"waybills": t.waybills(), "waybills_compact": t.waybills_compact()}
    first, second = (
        _measure_outliers(rows).select(F.lit(name).alias("export"), "*") for name, rows in exports.items()
    )
    return first.unionByName(second)


def gazetteer_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gazetteer as (station, city, lng, lat), one final 站 or quote stripped from names."""
    return _gazetteer_stations(FreightTables.of(spark, data_dir).gazetteer())


def reviewed_station_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """(station, city) of every reviewed station that has a city."""
    return assigned_stations(FreightTables.of(spark, data_dir).station_review())


def supplementary_city_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-supplied city coordinates as city, lng, lat."""
    return FreightTables.of(spark, data_dir).extra_coords()


def clean_waybill_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The reporting table: one cleaned and typed row per waybill id.

    Repeated lines count once.  Ids whose lines differ after cleaning are left
    out, since nothing tells which line is right.  With ``out_dir`` the table is
    written to ``waybills`` by month of the working day, the raw lines of the
    ids left out to ``quarantine``, and the numbers of lines read, repeated,
    quarantined and kept to ``counts``; the cleaned lines are computed once.
    """
    raw = FreightTables.of(spark, data_dir).waybills()
    by_id = lines_by_id(clean_fields(raw))
    if out_dir:
        by_id = materialize(by_id)
        clean = agreed_lines(by_id).withColumn("month", F.trunc("work_day", "month"))
        # Files of similar size, whatever the traffic of a month.
        clean.hint("rebalance", "month").write.partitionBy("month").parquet(f"{out_dir}/waybills")
        conflicts = by_id.where("conflict").select(F.col("id").alias("conflicting"))
        lookup_join(raw, conflicts, ["id"], ["conflicting"], "left_semi").write.parquet(f"{out_dir}/quarantine")
        line_counts(by_id).write.parquet(f"{out_dir}/counts")
    return agreed_lines(by_id)
