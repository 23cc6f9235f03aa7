"""Where and when stops happen: incidents at one place, tiles of the stop map, and stops by daylight.

Rows of one place and time, of one tile, or of one quarter of an hour are
counted together before anything else, so a busy place is only a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INCIDENT_GAP = "10 minutes"
ZOOMS = (5, 16)          # least and greatest zoom of the stop map
MAP_LATITUDE = 85.05     # web map tiles end here
SUNSET, DUSK = -0.833, -6.0  # altitude of the sun, in degrees, above which it is light and below which it is dark
VEHICLE_STOP = "Person and Vehicle search"


def arrests() -> Column:
    return F.count(F.when(F.trim("outcome") == "Arrest", 1)).alias("arrests")


def stop_incidents(stg: DataFrame, gap: str = INCIDENT_GAP) -> DataFrame:
    """Searches that one force made at one street point, each at most ``gap`` after the one before it, as one incident.

    Searches without a time or a street point are left out.
    """
    moments = stg.where("search_date IS NOT NULL AND street_id IS NOT NULL").groupBy(
        "force_name", "street_id", "search_date").agg(F.count(F.lit(1)).alias("searches"), arrests())
    return moments.groupBy("force_name", "street_id", F.session_window("search_date", gap)).agg(
        F.min("search_date").alias("started"), F.max("search_date").alias("ended"),
        F.sum("searches").alias("searches"), F.sum("arrests").alias("arrests")).drop("session_window")


def stop_map_tiles(stg: DataFrame, zooms: tuple[int, int] = ZOOMS) -> DataFrame:
    """Stops, arrests and mean position per web map tile, for every zoom from the first of ``zooms`` to the last.

    Stops are counted in the smallest tiles. A larger tile is the sum of those in it.
    """
    least, most = zooms
    placed = stg.where((F.col("lon") >= -180) & (F.col("lon") < 180) & (F.abs("lat") <= MAP_LATITUDE))
    north = F.radians("lat")
    tile = lambda share: F.floor(F.lit(2.0 ** most) * share).cast("int")
    smallest = placed.groupBy(
        tile((F.col("lon") + 180) / 360).alias("_x"),
        tile((1 - F.ln(F.tan(north) + 1 / F.cos(north)) / F.pi()) / 2).alias("_y"),
    ).agg(F.count(F.lit(1)).alias("stops"), arrests(), F.sum("lon").alias("_lon"), F.sum("lat").alias("_lat"))
    zoomed = smallest.withColumn("zoom", F.explode(F.sequence(F.lit(least), F.lit(most))))
    return zoomed.groupBy(
        "zoom", F.expr(f"shiftright(_x, {most} - zoom)").alias("x"), F.expr(f"shiftright(_y, {most} - zoom)").alias("y"),
    ).agg(F.sum("stops").alias("stops"), F.sum("arrests").alias("arrests"),
          (F.sum("_lon") / F.sum("stops")).alias("marker_lon"), (F.sum("_lat") / F.sum("stops")).alias("marker_lat"))


def sun_altitude(moment: Column, lat: Column, lon: Column) -> Column:
    """Degrees of the sun above the horizon at a ``timestamp``, to within about half a degree."""
    seconds = F.unix_micros(moment) / 1e6
    day = F.dayofyear(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int")))
    hour = F.pmod(seconds, F.lit(86400.0)) / 3600
    season = F.radians(360.0 * (day - 81) / 365)
    tilt = F.radians(23.45 * F.sin(season))
    minutes_ahead = 9.87 * F.sin(2 * season) - 7.53 * F.cos(season) - 1.5 * F.sin(season)
    turn = F.radians(15 * (hour - 12) + lon + minutes_ahead / 4)
    height = F.sin(F.radians(lat)) * F.sin(tilt) + F.cos(F.radians(lat)) * F.cos(tilt) * F.cos(turn)
    return F.degrees(F.asin(F.least(F.greatest(height, F.lit(-1.0)), F.lit(1.0))))


def daylight_disparity(stg: DataFrame) -> DataFrame:
    """Whether a group's share of vehicle stops is larger in daylight than in darkness at the same time of day.

    ``stg`` has the stop's ``datetime`` text beside the staged columns; only
    stops whose time has a UTC offset can be set against the sun. Each group is
    compared with the White group within every quarter of an hour, and the
    odds ratios are pooled by the method of Mantel and Haenszel. A ratio over 1
    means more stops when people can be seen.
    """
    known = stg.where((F.col("search_type") == VEHICLE_STOP) & F.col("ode").isNotNull() & F.col("lat").isNotNull()
                      & F.col("lon").isNotNull() & F.col("datetime").rlike(r"T.*(Z|[+-]\d\d(:?\d\d)?)\s*$"))
    sun = sun_altitude(F.col("datetime").cast("timestamp"), F.col("lat"), F.col("lon"))
    quarter = F.hour("search_date") * 4 + F.floor(F.minute("search_date") / 15)
    counts = known.select("ode", quarter.alias("quarter"), sun.alias("sun")).groupBy("quarter", "ode").agg(
        F.count(F.when(F.col("sun") > SUNSET, 1)).alias("light"), F.count(F.when(F.col("sun") < DUSK, 1)).alias("dark"))
    # At most one row per quarter and group is left.
    white = lambda name: F.coalesce(F.max(F.when(F.col("ode") == "White", F.col(name))).over(Window.partitionBy("quarter")), F.lit(0))
    pairs = counts.withColumns({"white_light": white("light"), "white_dark": white("dark")}).where(
        "ode != 'White' AND light + dark > 0").withColumn("n", F.expr("light + dark + white_light + white_dark"))
    return pairs.groupBy("ode").agg(
        F.sum("light").alias("light"), F.sum("dark").alias("dark"),
        F.try_divide(F.sum(F.expr("light * white_dark / n")), F.sum(F.expr("dark * white_light / n"))).alias("daylight_ratio"))
