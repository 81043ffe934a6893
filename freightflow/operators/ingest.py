"""Typing of the raw waybill exports and quarantine of unparsable measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightflow.functions.parsing import is_blank, parse_decimal, parse_wagons, parse_work_day

# Largest plausible tons and revenue of a wagon, and the wagons of the longest train.
TONS_PER_WAGON = 200
REVENUE_PER_WAGON = 100_000
LONGEST_TRAIN = 100

# Spaces, tabs and line breaks, which keyed texts carry at their ends.
EDGES = " \t\r\n"


def cast_measures(waybills: DataFrame) -> DataFrame:
    """Type wagons by rule W and tons and revenue by rule D; bad text becomes NULL.

    Every other column passes through unchanged and in place, and every
    row is kept.
    """
    return waybills.withColumns(
        {
            "wagons": parse_wagons("wagons"),
            "tons": parse_decimal("tons"),
            "revenue": parse_decimal("revenue"),
        }
    )


def measure_rejects(waybills: DataFrame) -> DataFrame:
    """One row per measure text that is present, not blank, and does not parse.

    Columns: id, measure ('wagons', 'tons' or 'revenue') and raw_text, the
    text exactly as exported.  The typed table keeps NULL for these values,
    so the rejects reconcile typed totals with the raw export.  One pass over
    the raw rows; no shuffle.
    """
    checks = [
        ("wagons", parse_wagons("wagons")),
        ("tons", parse_decimal("tons")),
        ("revenue", parse_decimal("revenue")),
    ]
    candidates = F.array(
        *[
            F.struct(
                F.lit(name).alias("measure"),
                F.col(name).alias("raw_text"),
                (F.col(name).isNotNull() & ~is_blank(name) & parsed.isNull()).alias("rejected"),
            )
            for name, parsed in checks
        ]
    )
    return (
        waybills.select("id", F.inline(candidates))
        .filter(F.col("rejected"))
        .select("id", "measure", "raw_text")
    )


def measure_outliers(
    waybills: DataFrame,
    tons_per_wagon: float = TONS_PER_WAGON,
    revenue_per_wagon: float = REVENUE_PER_WAGON,
    longest_train: int = LONGEST_TRAIN,
) -> DataFrame:
    """One row per tons or revenue value that is implausible for the line's wagons.

    A value counts without its sign and may be as large as the limit per
    wagon times the wagons; a line without readable wagons is taken as the
    longest train.  One pass over the raw rows; no shuffle.
    """
    wagons = parse_wagons("wagons")
    train = F.when(wagons >= 1, wagons).otherwise(longest_train)
    values = F.array(
        *[
            F.struct(
                F.lit(name).alias("measure"),
                F.col(name).alias("raw_text"),
                parse_decimal(name).alias("value"),
                wagons.alias("wagons"),
                (train * F.lit(float(limit))).alias("plausible_max"),
            )
            for name, limit in (("tons", tons_per_wagon), ("revenue", revenue_per_wagon))
        ]
    )
    return waybills.select("id", F.inline(values)).filter(F.abs("value") > F.col("plausible_max"))


def is_plausible(measure: str, per_wagon: float, longest_train: int = LONGEST_TRAIN) -> Column:
    """Whether a typed measure is within the limit that ``measure_outliers`` sets; NULL if it is missing."""
    train = F.when(F.col("wagons") >= 1, F.col("wagons")).otherwise(longest_train)
    return F.abs(measure) <= train * F.lit(float(per_wagon))


def tidy(name: str) -> Column:
    """The text of a waybill column without its blemishes, as ``clean_fields`` describes them."""
    text = F.btrim(F.col(name), F.lit(EDGES))
    if name.endswith("station"):
        text = F.rtrim(text, F.lit(EDGES + "',"))
    elif name.endswith("bureau"):
        text = F.regexp_replace(text, r"铁路局\z", "局")
    elif name == "is_turnkey":
        text = F.upper(text)
    return F.nullif(text, F.lit("")).alias(name)


def clean_fields(waybills: DataFrame) -> DataFrame:
    """Tidy the texts of raw waybills and type their date and measures.

    Texts lose white space at both ends, and station names also a stray quote
    or comma at the end.  Bureaus take their short form (局 for 铁路局), the
    turnkey flag is upper case, and a text with nothing left is NULL.  The id
    stays as it is.
    """

    ends = ("origin_bureau", "origin_station", "dest_bureau", "dest_station")
    return waybills.select(
        "id",
        tidy("ticket_no"),
        parse_work_day(F.btrim(F.col("work_date"), F.lit(EDGES))).alias("work_day"),
        *(tidy(name) for name in ("commodity", "commodity_code", *ends, "shipper", "is_turnkey")),
        parse_wagons("wagons").alias("wagons"),
        parse_decimal("tons").alias("tons"),
        parse_decimal("revenue").alias("revenue"),
    )


def lines_by_id(cleaned: DataFrame) -> DataFrame:
    """One row per id: how many lines it has, one of them, and whether others differ from it.

    The smallest and the largest line of an id are equal exactly when all are,
    so a single aggregation, combined before the shuffle, finds repeats and
    conflicts alike, also for an id with very many lines.
    """
    line = F.struct(*[c for c in cleaned.columns if c != "id"])
    return (
        cleaned.groupBy("id")
        .agg(F.count(F.lit(1)).alias("lines"), F.min(line).alias("line"), F.max(line).alias("last"))
        .select("id", "lines", "line", (~F.col("line").eqNullSafe(F.col("last"))).alias("conflict"))
    )


def agreed_lines(by_id: DataFrame) -> DataFrame:
    """The cleaned line of every id whose lines agree."""
    return by_id.where(~F.col("conflict")).select("id", "line.*")


def line_counts(by_id: DataFrame) -> DataFrame:
    """One row: lines read, repeats removed, lines quarantined and lines kept; the last three add up to the first."""

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    conflict = F.col("conflict")
    return by_id.agg(
        total(F.col("lines")).alias("read"),
        total(F.when(~conflict, F.col("lines") - 1)).alias("repeats"),
        total(F.when(conflict, F.col("lines"))).alias("quarantined"),
        total(F.when(~conflict, F.lit(1))).alias("kept"),
    )
