"""City-to-city lanes: the edge list of the freight graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightflow.operators.geocode import FLOW_COLUMNS as FLOW_FIELDS
from freightflow.operators.spatial import with_distance
from freightflow.functions.parsing import parse_work_day
from freightflow.operators.joins import bounded_broadcast
from freightflow.operators.ranking import top_n

# The dated flows layout: the flow columns with the working date appended.
FLOW_COLUMNS = (*FLOW_FIELDS, "work_date")


def lane_totals(flows: DataFrame) -> DataFrame:
    """Tons per directed (origin_city, dest_city); same-city lanes stay."""
    return flows.groupBy("origin_city", "dest_city").agg(F.sum("tons").alias("tons"))


def light_lanes(lanes: DataFrame, threshold: float = 300_000) -> DataFrame:
    """Lanes with tons strictly below ``threshold``, the candidates for pooling."""
    return lanes.filter(F.col("tons") < threshold)


def heavy_lanes(lanes: DataFrame, threshold: float = 300_000) -> DataFrame:
    """Lanes with tons strictly above ``threshold``, heaviest first, numbered ``rank``."""
    heavy = lanes.filter(F.col("tons") > threshold)
    # Numbering needs one ordered partition.  Heavy lanes are a subset of
    # the lanes, at most one per ordered pair of cities, however many
    # waybills there are, so that partition stays small.
    order = Window.orderBy(F.col("tons").desc(), F.col("origin_city").asc(), F.col("dest_city").asc())
    return heavy.select(
        F.row_number().over(order).alias("rank"), "origin_city", "dest_city", "tons"
    )


def top_lanes(lanes: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` heaviest lanes (NULL tons last), ties by origin then destination."""
    return top_n(
        lanes,
        [
            F.col("tons").desc_nulls_last(),
            F.col("origin_city").asc_nulls_first(),
            F.col("dest_city").asc_nulls_first(),
        ],
        n,
    )


def lanes_by_origin(lanes: DataFrame, n: int = 10_000) -> DataFrame:
    """The first ``n`` lanes in origin then destination order, numbered ``position``."""
    return top_n(
        lanes,
        [F.col("origin_city").asc_nulls_first(), F.col("dest_city").asc_nulls_first()],
        n,
        number_col="position",
    )


def lookup_flows(
    flows: DataFrame,
    commodity: str | None = None,
    origin_city: str | None = None,
    dest_city: str | None = None,
) -> DataFrame:
    """Flows that equal every given value exactly (no trimming or case folding)."""
    given = {"commodity": commodity, "origin_city": origin_city, "dest_city": dest_city}
    for column, value in given.items():
        if value is not None:
            flows = flows.filter(F.col(column) == value)
    return flows


def flows_by_turnkey(flows: DataFrame, n: int = 1_000) -> DataFrame:
    """The first ``n`` flows by turnkey flag (NULL first), ties by every other column."""
    order = [F.col("is_turnkey").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in FLOW_COLUMNS if c != "is_turnkey"
    ]
    return top_n(flows, order, n, number_col="position")


def commodity_lane_totals(flows: DataFrame) -> DataFrame:
    """Flows, wagons and tons per (commodity, origin_city, dest_city)."""
    return flows.groupBy("commodity", "origin_city", "dest_city").agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum("wagons").alias("wagons"),
        F.sum("tons").alias("tons"),
    )


def dated_lane_totals(flows: DataFrame) -> DataFrame:
    """Flows and tons per (work_day, origin_city, dest_city); unreadable dates form a NULL day."""
    return (
        flows.withColumn("work_day", parse_work_day("work_date"))
        .groupBy("work_day", "origin_city", "dest_city")
        .agg(F.count(F.lit(1)).alias("flows"), F.sum("tons").alias("tons"))
    )


def monthly_lane_totals(flows: DataFrame) -> DataFrame:
    """Flows and tons per (month, origin_city, dest_city); unreadable dates form a NULL month."""
    return (
        flows.withColumn("month", F.trunc(parse_work_day("work_date"), "month"))
        .groupBy("month", "origin_city", "dest_city")
        .agg(F.count(F.lit(1)).alias("flows"), F.sum("tons").alias("tons"))
    )


def city_points(dim: DataFrame) -> DataFrame:
    """Distinct (city, lng, lat) of the station dimension, NULL coordinates included."""
    return dim.select("city", "lng", "lat").distinct()


def located_points(dim: DataFrame) -> DataFrame:
    """Distinct (city, lng, lat) with both coordinates present."""
    return city_points(dim).filter(F.col("lng").isNotNull() & F.col("lat").isNotNull())


def with_origin_coords(lanes: DataFrame, points: DataFrame) -> DataFrame:
    """Each lane once per coordinate row of its origin city, as origin_lng, origin_lat."""
    p = bounded_broadcast(
        points.select(
            F.col("city").alias("origin_city"),
            F.col("lng").alias("origin_lng"),
            F.col("lat").alias("origin_lat"),
        )
    )
    return lanes.join(p, "origin_city").select(
        "origin_city", "dest_city", "tons", "origin_lng", "origin_lat"
    )


def lane_distances(lanes: DataFrame, points: DataFrame) -> DataFrame:
    """Each lane with both ends' coordinates and its great-circle length ``distance_m``."""
    p = bounded_broadcast(points.select("city", "lng", "lat"))
    o = p.select(
        F.col("city").alias("origin_city"),
        F.col("lng").alias("origin_lng"),
        F.col("lat").alias("origin_lat"),
    )
    d = p.select(
        F.col("city").alias("dest_city"),
        F.col("lng").alias("dest_lng"),
        F.col("lat").alias("dest_lat"),
    )
    placed = lanes.join(o, "origin_city").join(d, "dest_city").select(
        "origin_city", "dest_city", "tons", "origin_lng", "origin_lat", "dest_lng", "dest_lat"
    )
    return with_distance(placed, "origin_lng", "origin_lat", "dest_lng", "dest_lat")


def unusual_months(totals: DataFrame, before: int = 6, spreads: float = 3, least_tons: float = 3_000) -> DataFrame:
    """Months in which a lane carried far more or less than in the ``before`` months before.

    ``totals`` has month, origin_city, dest_city, flows and tons, the month
    never NULL.  The calendar runs from the first to the last month of the
    table, and months without flows count as zero on every lane.  A month is
    unusual if its tons differ from the mean by more than ``spreads`` standard
    deviations and by more than ``least_tons``; both are compared to a
    thousandth of a ton.  The first ``before`` months are not judged.
    """
    lane = ["origin_city", "dest_city"]
    first, last = totals.agg(F.min("month"), F.max("month")).first()
    months = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month")))
    calendar = totals.select(*lane).distinct().withColumn("month", months)
    recent = Window.partitionBy(*lane).orderBy("month").rowsBetween(-before, -1)
    judged = (
        calendar.join(totals, ["month", *lane], "left")
        .na.fill(0, ["flows", "tons"])
        .withColumn("known", F.count("month").over(recent))
        .withColumn("usual_tons", F.avg("tons").over(recent))
        .withColumn("spread", F.stddev_pop("tons").over(recent))
        .withColumn("change", F.col("tons") - F.col("usual_tons"))
    )
    size = F.round(F.abs("change"), 3)
    return judged.where(
        (F.col("known") == before) & (size > F.round(F.col("spread") * spreads, 3)) & (size > least_tons)
    ).select("month", *lane, "flows", "tons", "usual_tons", "change")
