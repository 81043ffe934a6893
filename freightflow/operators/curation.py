"""Building and auditing the station dimension.

The station dimension gives every reviewed station the coordinates of its
city.  City coordinates come from two sources that never override each
other: the gazetteer centroid of the city, and rows supplied by hand for
cities the gazetteer lacks.  A city can therefore have more than one
coordinate row, and a station then appears once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightflow.operators.geocode import city_centroids, gazetteer_stations
from freightflow.operators.joins import bounded_broadcast


def assigned_stations(review: DataFrame) -> DataFrame:
    """(station, city) of every review row with a city; repeats stay."""
    return review.filter(F.col("city").isNotNull()).select("station", "city")


def complete_city_coords(centroids: DataFrame, extra_coords: DataFrame) -> DataFrame:
    """All centroid rows plus all hand-supplied rows, as (city, lng, lat)."""
    return centroids.select("city", "lng", "lat").unionByName(
        extra_coords.select("city", "lng", "lat")
    )


def build_station_dim(assigned: DataFrame, coords: DataFrame) -> DataFrame:
    """Each assigned station once per coordinate row of its city: (city, station, lng, lat).

    Cities are compared exactly; stations of cities with no coordinate row
    drop (``cities_missing_coords`` lists them).
    """
    return assigned.join(bounded_broadcast(coords), "city").select("city", "station", "lng", "lat")


def station_dimension(review: DataFrame, gazetteer: DataFrame, extra_coords: DataFrame) -> DataFrame:
    """The station dimension from its three reference inputs."""
    coords = complete_city_coords(city_centroids(gazetteer), extra_coords)
    return build_station_dim(assigned_stations(review), coords)


def dedupe_station_dim(dim: DataFrame) -> DataFrame:
    """The dimension with exact repeated rows removed."""
    return dim.distinct()


def cities_missing_coords(assigned: DataFrame, coords: DataFrame) -> DataFrame:
    """Distinct (city, lat, lng) with no usable latitude.

    Two kinds of gap: assigned cities with no coordinate row at all (lat and
    lng NULL), and coordinate rows whose latitude is NULL (with their lng).
    This is the anti-join reading of a full outer join filtered on a NULL
    latitude.
    """
    no_row = (
        assigned.select("city")
        .distinct()
        .join(coords.select("city"), "city", "left_anti")
        .select("city", F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lng"))
    )
    null_lat = coords.filter(F.col("lat").isNull()).select("city", "lat", "lng")
    return no_row.unionByName(null_lat).distinct()


def all_stations(gazetteer: DataFrame, dim: DataFrame) -> DataFrame:
    """Normalised gazetteer stations and dimension stations in one list, matched by name."""
    cols = ["station", "city", "lng", "lat"]
    return gazetteer_stations(gazetteer).select(*cols).unionByName(dim.select(*cols))


def station_duplicates(dim: DataFrame) -> DataFrame:
    """Rows per (city, station) of the deduplicated dimension, as n."""
    return dedupe_station_dim(dim).groupBy("city", "station").agg(F.count(F.lit(1)).alias("n"))


def station_duplicate_summary(dim: DataFrame) -> DataFrame:
    """One row: total deduplicated rows and distinct (city, station) pairs.

    Equal numbers mean no station has two coordinate rows.
    """
    return station_duplicates(dim).agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("pairs")
    )
