"""Data-quality audits of the waybill exports against the reference lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightflow.functions.stations import gazetteer_key, station_key
from freightflow.operators.geocode import gazetteer_stations, waybill_ends
from freightflow.operators.ingest import EDGES, tidy
from freightflow.operators.joins import bounded_broadcast, lookup_join
from freightflow.session import materialize


def row_fingerprint(df: DataFrame) -> Column:
    """SHA-256 of a row's JSON encoding: equal exactly when the rows are equal.

    The JSON of a fixed-schema struct leaves NULL fields out, so a NULL and
    an empty text encode differently, and two NULLs encode alike.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)


def repeated_waybill_ids(waybills: DataFrame) -> DataFrame:
    """Ids on more than one row: rows, and distinct whole rows among them.

    ``distinct_rows = 1`` means exact repeats; more means re-keyed lines.
    Each row is reduced to (id, fingerprint of the whole row), so only thin
    rows are shuffled: first per (id, fingerprint), which collapses exact
    repeats before the shuffle, then per id.  One scan, no join, and a hot
    id costs no more than a cold one because both aggregates combine
    map-side.
    """
    per_variant = (
        waybills.select("id", row_fingerprint(waybills).alias("fingerprint"))
        .groupBy("id", "fingerprint")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_variant.groupBy("id")
        .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("rows") > 1)
    )


def station_key_collisions(waybills: DataFrame) -> DataFrame:
    """Raw station names whose key is shared by another raw name.

    Columns: station_key, raw_station, waybills (waybill ends carrying the
    name, both sides counted).  The ends are aggregated to distinct names
    first, so the window that counts names per key runs over the (small)
    name list, not over waybills.
    """
    names = (
        waybill_ends(waybills)
        .filter(F.col("station").isNotNull())
        .groupBy(F.col("station").alias("raw_station"))
        .agg(F.count(F.lit(1)).alias("waybills"))
        .withColumn("station_key", station_key("raw_station"))
    )
    per_key = Window.partitionBy("station_key")
    return (
        names.withColumn("names", F.count(F.lit(1)).over(per_key))
        .filter(F.col("names") >= 2)
        .select("station_key", "raw_station", "waybills")
    )


def unmatched_station_traffic(typed_waybills: DataFrame, dim: DataFrame) -> DataFrame:
    """Waybill ends whose raw station matches no dimension station, per side and station.

    NULL stations never match and form their own group.  Columns: side,
    station, waybills, tons.
    """
    known = dim.select(F.col("station").alias("dim_station")).distinct()
    ends = waybill_ends(typed_waybills, carry=["id", "tons"])
    lost = lookup_join(ends, known, ["station"], ["dim_station"], "left_anti")
    return lost.groupBy("side", "station").agg(
        F.count(F.lit(1)).alias("waybills"), F.sum("tons").alias("tons")
    )


def station_match_checklist(waybills: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Distinct (raw station, bureau, gazetteer city) over both ends; city NULL when unmatched.

    Rows with a NULL station drop.  This is the list a reviewer completes by
    hand to build the reviewed station list.
    """
    stations = gazetteer_stations(gazetteer).select(F.col("station").alias("gazetteer_key"), "city")
    ends = (
        waybill_ends(waybills, with_bureau=True)
        .filter(F.col("station").isNotNull())
        .select("station", "bureau")
        .distinct()
        .withColumn("station_key", station_key("station"))
    )
    return (
        lookup_join(ends, stations, ["station_key"], ["gazetteer_key"], "left")
        .select("station", "bureau", "city")
        .distinct()
    )


def _one_deleted(text: Column) -> Column:
    """The text and all that is left of it after deleting one character.

    Two texts within one edit of each other share at least one of these.
    """
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))),
    )
    return F.array_distinct(F.concat(F.array(text), F.when(text != "", shorter).otherwise(F.array(F.lit("")))))


def station_suggestions(waybills: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Gazetteer stations within one edit of each waybill station name that matches none.

    ``gazetteer`` has station, city and bureau.  Columns: station (the name as
    keyed), suggestion, city, edits, waybill_ends (how often the name stands on
    either end) and same_bureau (how many of these ends lie in a bureau of the
    suggested station).  A name without a suggestion has one row with NULLs.
    """
    listed = gazetteer.select(gazetteer_key("station").alias("suggestion"), "city", "bureau").distinct()
    keys = listed.select(F.col("suggestion").alias("gazetteer_key")).distinct()
    by_bureau = (
        waybill_ends(waybills, with_bureau=True)
        .where("station IS NOT NULL")
        .groupBy("station", "bureau")
        .agg(F.count(F.lit(1)).alias("ends"))
        .withColumn("station_key", station_key("station"))
    )
    # A few names stay of all waybills: count them once for both uses.
    lost = materialize(
        lookup_join(by_bureau, keys, ["station_key"], ["gazetteer_key"], "left_anti").select(
            "station", tidy("bureau"), "ends"
        )
    )
    names = lost.groupBy("station").agg(F.sum("ends").alias("waybill_ends"))
    trimmed = F.btrim(F.col("station"), F.lit(EDGES))
    variants = names.select("station", trimmed.alias("trimmed"), F.explode(_one_deleted(trimmed)).alias("variant"))
    known = keys.select("gazetteer_key", F.explode(_one_deleted(F.col("gazetteer_key"))).alias("known"))
    near = (
        lookup_join(variants, known, ["variant"], ["known"])
        .select("station", F.col("gazetteer_key").alias("suggestion"), F.levenshtein("trimmed", "gazetteer_key").alias("edits"))
        .where("edits <= 1")
        .distinct()
        .join(bounded_broadcast(listed.select("suggestion", "city").distinct()), "suggestion")
    )
    agreeing = (
        near.join(lost, "station")
        .join(bounded_broadcast(listed.where("bureau IS NOT NULL")), ["suggestion", "city", "bureau"])
        .groupBy("station", "suggestion", "city")
        .agg(F.sum("ends").alias("same_bureau"))
    )
    return (
        names.join(near, "station", "left")
        .join(agreeing, ["station", "suggestion", "city"], "left")
        .select(
            "station",
            "suggestion",
            "city",
            "edits",
            "waybill_ends",
            F.coalesce("same_bureau", F.lit(0)).alias("same_bureau"),
        )
    )
