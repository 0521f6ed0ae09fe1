"""Monitor sites as places: a directory, the site nearest to a sensor, shared series and levels between sites."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.operators.curate import coordinates, coordinates_sql
from airshed.operators.models import collocated_site_groups
from airshed.operators.series import SERIES_BY_CODE_SQL, series_values
from airshed.schemas import SITE_KEY
from airshed.session import checkpointed

EARTH_RADIUS_KM = 6371.0

#: Text columns of the site directory.
SITE_NAMES = ["state_name", "county_name", "city_name", "local_site_name", "address"]

#: The search halves space this many times from one level of cells to the next.
LEVELS = (2, 5, 8, 11)


def site_directory(daily: DataFrame) -> DataFrame:
    """One row per site with the most frequent value of each descriptive column.

    Ties go to the smallest text or number; null if the site has no value.
    ``rows`` counts the site's rows.  Every row is read once: its columns become
    (column, value) pairs, which partial aggregation counts before the shuffle.
    """
    latitude, longitude = coordinates()
    entries = [F.struct(F.lit(name).alias("name"), F.col(name).alias("text"), F.lit(None).cast("double").alias("number"))
               for name in SITE_NAMES]
    entries += [F.struct(F.lit(name).alias("name"), F.lit(None).cast("string").alias("text"), value.alias("number"))
                for name, value in (("latitude", latitude), ("longitude", longitude))]
    entries.append(F.struct(F.lit("rows").alias("name"), F.lit(None).cast("string").alias("text"),
                            F.lit(None).cast("double").alias("number")))
    pairs = daily.select(*SITE_KEY, F.inline(F.array(*entries)))
    counted = pairs.groupBy(*SITE_KEY, "name", "text", "number").agg(F.count("*").alias("times"))
    given = F.col("text").isNotNull() | F.col("number").isNotNull()
    value = F.struct((-F.col("times")).alias("order"), "text", "number")

    def most_frequent(name: str) -> Column:
        return F.min(F.when((F.col("name") == name) & given, value))

    return counted.groupBy(*SITE_KEY).agg(
        *(most_frequent(name).getField("text").alias(name) for name in SITE_NAMES),
        *(most_frequent(name).getField("number").alias(name) for name in ("latitude", "longitude")),
        F.max(F.when(F.col("name") == "rows", F.col("times"))).alias("rows"))


def _mode_sql(column: str, order: str) -> str:
    return f"""SELECT {', '.join(SITE_KEY)}, {column} AS value FROM (
      SELECT *, row_number() OVER (PARTITION BY {', '.join(SITE_KEY)} ORDER BY n DESC, {order}) AS r
      FROM (SELECT {', '.join(SITE_KEY)}, {column}, count(*) AS n FROM d WHERE {column} IS NOT NULL GROUP BY ALL))
    WHERE r = 1"""


# DuckDB: the most frequent value of each column, one subquery for each.
SITE_DIRECTORY_SQL = f"""
WITH d AS (SELECT * REPLACE ({coordinates_sql('latitude')} AS latitude, {coordinates_sql('longitude')} AS longitude)
           FROM daily_summary)
SELECT s.*, {', '.join(f'{c}.value AS {c}' for c in [*SITE_NAMES, 'latitude', 'longitude'])}, rows
FROM (SELECT {', '.join(SITE_KEY)} FROM d GROUP BY ALL) s
JOIN (SELECT {', '.join(SITE_KEY)}, count(*) AS rows FROM d GROUP BY ALL) n USING ({', '.join(SITE_KEY)})
""" + "".join(
    f"LEFT JOIN ({_mode_sql(c, c + (' COLLATE "binary"' if c in SITE_NAMES else ''))}) {c} USING ({', '.join(SITE_KEY)})\n"
    for c in [*SITE_NAMES, "latitude", "longitude"])


# -- the nearest site -----------------------------------------------------------
def _point() -> list[Column]:
    """A position on the unit sphere, where places on either side of the 180th meridian are close."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def _cell(bits: int) -> Column:
    """The cube of side 2 / 2**bits that holds the point, as one number."""
    parts = [F.floor((F.col(axis) + 1) * float(1 << (bits - 1))) for axis in "xyz"]
    return parts[0] * (1 << 2 * (bits + 1)) + parts[1] * (1 << (bits + 1)) + parts[2]


def _centre(cell: Column, bits: int) -> list[Column]:
    size, mask = bits + 1, (1 << (bits + 1)) - 1
    places = [F.shiftright(cell, 2 * size), F.shiftright(cell, size).bitwiseAND(F.lit(mask)), cell.bitwiseAND(F.lit(mask))]
    return [(place + 0.5) / float(1 << (bits - 1)) - 1 for place in places]


def _chord(a: list[Column], b: list[Column]) -> Column:
    return F.sqrt(reduce(lambda x, y: x + y, ((p - q) * (p - q) for p, q in zip(a, b))))


def nearest_sites(places: DataFrame, sites: DataFrame) -> DataFrame:
    """Each of ``places`` (``location_id``, ``latitude``, ``longitude``) with its nearest site and ``distance_km``.

    ``sites`` has the site key and a position.  Distances are great-circle
    distances; ties go to the smallest site key.  There is no row for a place if
    there are no sites.

    Space is cut into cubes, level by level.  A place looks at those cubes only
    that could hold a nearer site than the best cube is certain to hold, so it
    meets few sites, near or far, and never all of them.
    """
    # Sites at one position are equally far from everywhere: the smallest key stands for them.
    spots = sites.groupBy("latitude", "longitude").agg(F.min(F.struct(*SITE_KEY)).alias("site"))
    spots = spots.select("latitude", "longitude", "site", *_point())
    # One row per position and per place, kept because every level reads them.
    spots = checkpointed(spots.select("*", *(_cell(bits).alias(f"cell{bits}") for bits in LEVELS)))
    own = checkpointed(places.select("location_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                                     *_point()))
    coarse = [row[0] for row in spots.select(f"cell{LEVELS[0]}").distinct().collect()]  # 125 cubes at most
    found = own.withColumn("cell", F.explode(F.lit(coarse).cast("array<long>")))
    for bits, finer in zip(LEVELS, (*LEVELS[1:], None)):
        half = 3 ** 0.5 / (1 << bits)  # half a cube's diagonal
        to_centre = _chord([F.col(axis) for axis in "xyz"], _centre(F.col("cell"), bits))
        measured = found.withColumn("to_centre", to_centre)
        reach = measured.groupBy("location_id").agg((F.min("to_centre") + 2 * half + 1e-9).alias("reach"))
        kept = measured.join(reach, "location_id").where(F.col("to_centre") <= F.col("reach")).drop("to_centre", "reach")
        if finer:
            inner = spots.select(F.col(f"cell{bits}").alias("cell"), F.col(f"cell{finer}").alias("inner")).distinct()
            found = kept.join(inner, "cell").drop("cell").withColumnRenamed("inner", "cell")
    near = kept.join(spots.select(F.col(f"cell{LEVELS[-1]}").alias("cell"), "latitude", "longitude", "site"), "cell")
    best = near.groupBy("location_id").agg(F.min(F.struct(_distance_km().alias("distance_km"), "site")).alias("best"))
    return best.select("location_id", "best.site.*", "best.distance_km")


def _distance_km() -> Column:
    lat, other = F.radians("lat"), F.radians("latitude")
    part = (F.pow(F.sin((other - lat) / 2), 2)
            + F.cos(lat) * F.cos(other) * F.pow(F.sin(F.radians(F.col("longitude") - F.col("lon")) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(part)))


def sensor_nearest_monitor(export: DataFrame, daily: DataFrame) -> DataFrame:
    """The monitor site nearest to each sensor location.

    A location lies at the mean of its rows' coordinates, a site at the least
    of its; coordinates that don't parse or are out of range don't count.
    """
    latitude, longitude = coordinates()
    places = export.groupBy("location_id").agg(F.avg(latitude).alias("latitude"), F.avg(longitude).alias("longitude"))
    return nearest_sites(places.where(_LOCATED), located_sites(daily))


_LOCATED = "latitude IS NOT NULL AND longitude IS NOT NULL"


def located_sites(daily: DataFrame) -> DataFrame:
    """The site key and position of every site that has one."""
    latitude, longitude = coordinates()
    return daily.groupBy(*SITE_KEY).agg(
        F.min(latitude).alias("latitude"), F.min(longitude).alias("longitude")).where(_LOCATED)


# DuckDB: every location against every site.
SENSOR_NEAREST_MONITOR_SQL = f"""
WITH p AS (SELECT location_id, avg({coordinates_sql('latitude')}) AS a, avg({coordinates_sql('longitude')}) AS o
           FROM sensor_export GROUP BY ALL),
s AS (SELECT {', '.join(SITE_KEY)}, min({coordinates_sql('latitude')}) AS sa, min({coordinates_sql('longitude')}) AS so
      FROM daily_summary GROUP BY ALL),
d AS (SELECT *, 2 * {EARTH_RADIUS_KM} * asin(least(1, sqrt(pow(sin(radians(sa - a) / 2), 2)
        + cos(radians(a)) * cos(radians(sa)) * pow(sin(radians(so - o) / 2), 2)))) AS distance_km
      FROM p, s WHERE a IS NOT NULL AND o IS NOT NULL AND sa IS NOT NULL AND so IS NOT NULL)
SELECT location_id, {', '.join(SITE_KEY)}, distance_km
FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY distance_km, {', '.join(SITE_KEY)}) AS r FROM d)
WHERE r = 1
"""


# -- levels between the sites ------------------------------------------------------
def cells_near(sites: DataFrame, radius_km: float) -> DataFrame:
    """``sites`` with each one-degree cell whose centre lies within the radius, and its ``distance_km``.

    The cells follow from a site's own position: rows of cells within the radius
    to north and south, and in each row the span of longitudes that the circle
    can reach there, around the 180th meridian if need be.
    """
    reach = radius_km / EARTH_RADIUS_KM
    degrees = math.degrees(reach)
    row = F.sequence(F.greatest(F.lit(-90), F.floor(F.col("latitude") - degrees - 0.5).cast("int")),
                     F.least(F.lit(89), F.ceil(F.col("latitude") + degrees - 0.5).cast("int")))
    rows = sites.withColumn("cell_lat", F.explode(row)).withColumn("lat", F.col("cell_lat") + 0.5)
    north = F.sin(F.radians(F.col("lat") - F.col("latitude")) / 2)
    part = ((math.sin(min(reach, math.pi) / 2) ** 2 - north * north)
            / (F.cos(F.radians("lat")) * F.greatest(F.cos(F.radians("latitude")), F.lit(1e-12))))
    span = F.degrees(2 * F.asin(F.sqrt(F.least(F.lit(1.0), F.greatest(F.lit(0.0), part)))))
    west = F.floor(F.col("longitude") - span - 0.5).cast("int")
    east = F.least(F.ceil(F.col("longitude") + span - 0.5).cast("int"), west + 359)  # once around at most
    cells = rows.withColumn("cell_lon", F.explode(F.sequence(west, east)))
    cells = cells.withColumn("cell_lon", F.pmod(F.col("cell_lon") + 180, F.lit(360)) - 180)
    return (cells.withColumn("lon", F.col("cell_lon") + 0.5).withColumn("distance_km", _distance_km())
            .where(F.col("distance_km") <= radius_km).drop("lat", "lon"))


def pollution_surface(daily: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """Yearly pollutant levels on a grid of one-degree cells, named by their south-west corner.

    A site's level is the mean of its daily values in a year.  A cell's estimate
    is the mean level of the sites within ``radius_km`` of its centre, weighted by
    1 / distance squared; sites on the centre itself decide alone.  Cells without
    a site in reach have no row.
    """
    levels = series_values(daily).groupBy(*SITE_KEY, "parameter_code", F.year("day").alias("year")).agg(
        F.avg("value").alias("level"))
    near = levels.join(cells_near(located_sites(daily), radius_km), SITE_KEY)
    at_centre = F.col("distance_km") == 0
    weight = F.when(~at_centre, 1 / (F.col("distance_km") * F.col("distance_km")))
    cells = near.groupBy("parameter_code", "year", "cell_lat", "cell_lon").agg(
        F.count("*").alias("sites"), F.avg(F.when(at_centre, F.col("level"))).alias("centre"),
        (F.sum(F.col("level") * weight) / F.sum(weight)).alias("around"),
        F.min("level").alias("least"), F.max("level").alias("most"))
    # Rounding must not carry an estimate out of the range of its levels.
    estimate = F.greatest("least", F.least("most", F.coalesce("centre", "around")))
    return cells.select("parameter_code", "year", "cell_lat", "cell_lon", "sites", estimate.alias("estimate"))


# DuckDB: every site against every cell.
POLLUTION_SURFACE_SQL = f"""
WITH s AS (SELECT {', '.join(SITE_KEY)}, min({coordinates_sql('latitude')}) AS a, min({coordinates_sql('longitude')}) AS o
           FROM daily_summary GROUP BY ALL),
l AS (SELECT {', '.join(SITE_KEY)}, parameter_code, CAST(year(day) AS INTEGER) AS year, avg(value) AS level
      FROM {SERIES_BY_CODE_SQL} GROUP BY ALL),
g AS (SELECT s.*, CAST(y AS INTEGER) AS cell_lat, CAST(x AS INTEGER) AS cell_lon,
        2 * {EARTH_RADIUS_KM} * asin(least(1, sqrt(pow(sin(radians(y + 0.5 - a) / 2), 2)
          + cos(radians(a)) * cos(radians(y + 0.5)) * pow(sin(radians(x + 0.5 - o) / 2), 2)))) AS km
      FROM s, range(-90, 90) t(y), range(-180, 180) u(x) WHERE a IS NOT NULL AND o IS NOT NULL)
SELECT parameter_code, year, cell_lat, cell_lon, count(*) AS sites,
  coalesce(avg(level) FILTER (WHERE km = 0), sum(level / (km * km)) FILTER (WHERE km > 0) / sum(1 / (km * km)) FILTER (WHERE km > 0))
    AS estimate
FROM l JOIN g USING ({', '.join(SITE_KEY)}) WHERE km <= 100 GROUP BY ALL
"""


# -- one series for a place with several ids ---------------------------------------
def collocated_series(daily: DataFrame, partner: DataFrame, radius: float = 0.01) -> DataFrame:
    """The daily series of places that both networks measure, perhaps under several site ids.

    Sites within ``radius`` degrees of each other, transitively, are one place;
    a site without a position is a place of its own.  ``value`` is the place's
    largest value of the day and ``sites`` the number of sites that gave one.
    """
    columns = [*SITE_KEY, "latitude", "longitude", "parameter_code", "date_local", "first_max_value"]
    rows = daily.select(columns).unionByName(partner.select(columns))
    groups = collocated_site_groups(rows, radius).select(*SITE_KEY, "group_id").distinct()
    placed = series_values(rows).join(groups, SITE_KEY, "left")
    return placed.groupBy(F.coalesce("group_id", F.concat(*SITE_KEY)).alias("group_id"), "parameter_code", "day").agg(
        F.max("value").alias("value"), F.count("*").alias("sites"))
