"""Places on the globe: nearest places and pairs that lie close together.

Positions are turned into points on a sphere around the origin. The straight
distance between two such points grows with the way along the surface, so the
nearest point is the same, and no case is needed for poles or the date line.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_METRES = 6_371_000.0


def has_position(lon: Column, lat: Column) -> Column:
    """Whether a device gave a position: both coordinates present, not 0, and on the globe."""
    valid = (F.abs(lon) <= 180) & (F.abs(lat) <= 90) & (lon != 0) & (lat != 0)
    return F.coalesce(valid, F.lit(False))


def point(lon: Column, lat: Column) -> Column:
    """The position as ``x``, ``y``, ``z`` in metres from the earth's centre."""
    lon, lat = F.radians(lon), F.radians(lat)
    return F.struct(
        (EARTH_METRES * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_METRES * F.cos(lat) * F.sin(lon)).alias("y"),
        (EARTH_METRES * F.sin(lat)).alias("z"),
    )


def straight(a: Column, b: Column) -> Column:
    """Straight distance between two points in metres."""
    return F.sqrt(sum(((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in ("y", "z")), (a["x"] - b["x"]) * (a["x"] - b["x"])))


def along_surface(a: Column, b: Column) -> Column:
    """Great-circle distance between two points in metres."""
    return 2 * EARTH_METRES * F.asin(F.least(straight(a, b) / (2 * EARTH_METRES), F.lit(1.0)))


def _cell(lon: Column, lat: Column, degrees: float) -> Column:
    return F.struct(F.floor(lon / degrees).alias("column"), F.floor(lat / degrees).alias("row"))


def nearest_places(positions: DataFrame, places: DataFrame, lon: str, lat: str, degrees: float = 0.01) -> DataFrame:
    """``cell`` and ``near`` for every grid cell in which a row of ``positions`` lies.

    ``near`` lists the ``places`` (``id``, ``lon``, ``lat``) that may be nearest to
    some point of the cell, as (``id``, ``at``). Positions outside the globe are
    left out. Each occupied cell is compared with all places, each position only
    with the few in its cell's list. Places are held as one array: they have to be
    few, such as the zones of a city.
    """
    cells = positions.where(has_position(F.col(lon), F.col(lat))).select(_cell(F.col(lon), F.col(lat), degrees).alias("cell")).distinct()
    listed = places.agg(F.collect_list(F.struct("id", point(F.col("lon"), F.col("lat")).alias("at")))).scalar()
    centre = point(*((F.col(f"cell.{side}") + 0.5) * degrees for side in ("column", "row")))
    # No point of a cell is further from its centre than this.
    reach = EARTH_METRES * math.radians(degrees) * math.sqrt(0.5) * 1.001
    ranged = cells.withColumn("middle", centre).withColumn("place", F.explode(listed))
    ranged = ranged.select("cell", "place", along_surface(F.col("middle"), F.col("place.at")).alias("metres"))
    closest = ranged.groupBy("cell").agg(
        F.min("metres").alias("least"), F.collect_list(F.struct("metres", "place")).alias("all")
    )
    possible = F.filter("all", lambda p: p["metres"] <= F.col("least") + 2 * reach)
    return closest.select("cell", F.transform(possible, lambda p: p["place"]).alias("near"))


def nearest_place(rows: DataFrame, places: DataFrame, lon: str, lat: str, into: str, degrees: float = 0.01) -> DataFrame:
    """``rows`` with ``into``: the id of the nearest of ``places``, the smaller id if two are equally near.

    NULL if the row has no position or there are no places.
    """
    cells = nearest_places(rows, places, lon, lat, degrees)
    here = point(F.col(lon), F.col(lat))
    ranked = F.transform("near", lambda p: F.struct(straight(here, p["at"]).alias("metres"), p["id"].alias("id")))
    cell = F.when(has_position(F.col(lon), F.col(lat)), _cell(F.col(lon), F.col(lat), degrees))
    found = rows.withColumn("cell", cell).join(cells, "cell", "left")
    return found.withColumn(into, F.array_min(ranked)["id"]).drop("cell", "near")
