"""Distances along the position reports of vehicles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
POINT = ("time", "lat", "lon")


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two places given in degrees; NULL if one is."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return F.when(chord.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))))


def distances(points: DataFrame) -> DataFrame:
    """``tid, points, km``: position reports of each vehicle, and the sum of the distances between neighbours in time.

    ``points`` has ``tid``, latitude ``lan``, longitude ``len`` and ``time`` (``HHmmss``) of one day, as text.  Reports with
    anything else in them are ignored; those of one second go by latitude and longitude.

    A vehicle's minutes are summed on their own.  Then the last place of each minute is joined to the first of
    the next, so even a vehicle that reports all the time is never put in order as a whole.
    """
    degrees = lambda c, most: F.when(F.col(c).rlike(r"^-?[0-9]+(\.[0-9]+)?\z") & F.col(c).try_cast("double").between(-most, most), F.col(c).try_cast("double"))
    clock = F.when(F.col("time").rlike(r"^([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"), F.col("time"))
    read = points.select("tid", clock.alias("time"), degrees("lan", 90).alias("lat"), degrees("len", 180).alias("lon")).dropna(subset=list(POINT))
    # A repeated report adds no distance, so each place and second is one row from here on.
    places = read.groupBy("tid", *POINT).agg(F.count(F.lit(1)).alias("points")).withColumn("_minute", F.substring("time", 1, 4))
    place = F.struct(*POINT)

    def step(keys: list[str], start: str, end: str) -> Column:
        """Kilometres from the ``end`` of the row before to this row's ``start``."""
        before = F.lag(end).over(Window.partitionBy(*keys).orderBy(start))
        return F.coalesce(great_circle_km(before["lat"], before["lon"], F.col(start)["lat"], F.col(start)["lon"]), F.lit(0.0))

    steps = places.withColumn("_at", place)
    minutes = steps.withColumn("km", step(["tid", "_minute"], "_at", "_at")).groupBy("tid", "_minute").agg(
        F.sum("points").alias("points"), F.sum("km").alias("km"), F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    return minutes.withColumn("_gap", step(["tid"], "_first", "_last")).groupBy("tid").agg(
        F.sum("points").alias("points"), F.sum(F.col("km") + F.col("_gap")).alias("km"))
